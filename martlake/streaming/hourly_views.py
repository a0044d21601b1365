"""Streaming hourly implied views: distinct viewers and views per SKU and event hour.

Every favourite, cart addition and monitor-paid line is a view of its SKU by its user at its
time; a view is a distinct (user, SKU, time). The sources, the lateness bound and the exactly-once
output follow :mod:`martlake.streaming.hourly_activity`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.timecols import hour_start
from martlake.plans.monitor.hourly import cart_user_number
from martlake.session import scratch_path
from martlake.streaming.hourly_activity import (
    arrived_activity, current_hourly_activity, in_one_folder, start_updates, with_event_hour,
)

VIEW_COLUMNS = ["sku_id", "hour_dt", "view_uc", "view_pv"]
VIEW_SCHEMA = "sku_id bigint, hour_dt timestamp_ntz, view_uc bigint, view_pv bigint"


def view_stream(favors: DataFrame, carts: DataFrame, paid: DataFrame) -> DataFrame:
    """Implied views (numeric user or null, sku, view time, event hour) from the three streams."""
    def views(rows, time_col, user=F.col("user_id")):
        return with_event_hour(rows, time_col).select(
            user.alias("user_id"), "sku_id", F.col(time_col).alias("view_time"), "_event")

    return views(favors.where(F.col("is_cancel") == "0"), "create_time") \
        .unionByName(views(carts, "create_time", cart_user_number(F.col("user_id")))) \
        .unionByName(views(paid, "order_time"))


def hourly_views(views: DataFrame) -> DataFrame:
    """Per SKU and hour: distinct known viewers and distinct (user, time) views (stateful)."""
    # Each view is taken once as such and once, without its time, for its user.
    times = F.array(F.col("view_time"), F.lit(None).cast("timestamp_ntz"))
    hour = hour_start("view_time").alias("hour_dt")
    once = views.select("user_id", "sku_id", hour, "_event", F.explode(times).alias("time")) \
        .where(F.col("time").isNotNull() | F.col("user_id").isNotNull()) \
        .dropDuplicates(["user_id", "time", "sku_id", "hour_dt", "_event"])
    return once.groupBy("sku_id", "hour_dt", "_event").agg(
        F.count_if(F.col("time").isNull()).alias("view_uc"),
        F.count("time").alias("view_pv")).drop("_event")


def hourly_views_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None
                        ) -> DataFrame:
    """Stream the favourite, cart and order extracts of ``source_dir`` into hourly views.

    Progress and output live under ``store_dir`` (a fresh shared folder if None); running again
    with the same folder resumes from the saved progress.
    """
    store = (store_dir or scratch_path(spark, "hourly_views")).rstrip("/")
    folders, globs = in_one_folder(source_dir)
    views = view_stream(*arrived_activity(spark, folders, store, globs))
    start_updates(hourly_views(views), VIEW_COLUMNS, f"{store}/table",
                  f"{store}/progress").awaitTermination()
    return current_hourly_activity(spark, f"{store}/table", VIEW_COLUMNS, VIEW_SCHEMA)
