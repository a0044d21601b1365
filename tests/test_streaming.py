"""The streaming hourly tables: files arriving in two waves, with a restart in between, give
exactly the batch tables over all extract days, also for orders that arrive after their lines."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from martlake.plans.monitor import hourly
from martlake.sources.extracts import read_extract
from martlake.streaming import hourly_activity as ha

CUT = dt.date(2025, 10, 1)
LAST = dt.date(2025, 10, 16)


def batch_table(spark, source):
    return hourly.product_hour(
        hourly.favor_log(read_extract(spark, source, "favor_info"), None),
        hourly.cart_log(read_extract(spark, source, "cart_info"), None),
        hourly.paid_detail(read_extract(spark, source, "order_detail"),
                           read_extract(spark, source, "order_info"), None))


def test_stream_restart_equals_batch(spark, sf0001):
    """Half of the order headers arrive a wave after their lines."""
    root = tempfile.mkdtemp(prefix="run-stream-")
    landing = {t: os.path.join(root, "landing", t) for t in ha.SOURCES}
    store = os.path.join(root, "store")
    out = f"{store}/table"

    def land(condition, late):
        for t in ha.SOURCES:
            rows = read_extract(spark, sf0001, t)
            if t == "order_info":
                rows = rows.where(F.when(F.col("id") % 2 == 0, late).otherwise(condition))
            else:
                rows = rows.where(condition)
            rows.write.mode("append").parquet(landing[t])

    def run():
        return ha.hourly_activity_from_folders(spark, landing, store, max_files_per_trigger=3)

    day = F.coalesce("dt", F.lit(LAST))
    land(day < F.lit(CUT), day < F.lit(CUT - dt.timedelta(days=1)))
    first = run().count()
    ha.compact_hourly_activity(spark, out)
    assert run().count() == first  # a snapshot alone gives the same table
    land(day >= F.lit(CUT), day >= F.lit(CUT - dt.timedelta(days=1)))
    streamed = sorted(map(tuple, run().collect()))

    assert 0 < first < len(streamed)
    assert streamed == sorted(map(tuple, batch_table(spark, sf0001).collect()))

    # A further run with nothing new changes nothing; nor does compacting again.
    assert sorted(map(tuple, run().collect())) == streamed
    ha.compact_hourly_activity(spark, out)
    assert sorted(map(tuple, ha.current_hourly_activity(spark, out).collect())) == streamed


def test_stream_hours_do_not_depend_on_the_session_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # a half-hour offset
        streamed = ha.hourly_activity_stream(spark, sf0001, tempfile.mkdtemp(prefix="run-zone-"))
        got = sorted(map(tuple, streamed.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == sorted(map(tuple, batch_table(spark, sf0001).collect()))


def test_view_stream_equals_batch_views(spark, sf0001):
    from martlake.streaming import hourly_views as hv
    streamed = hv.hourly_views_stream(spark, sf0001, tempfile.mkdtemp(prefix="run-views-"))
    orders = read_extract(spark, sf0001, "order_info")
    views = hourly.implied_views(
        hourly.favor_log(read_extract(spark, sf0001, "favor_info"), None),
        hourly.cart_log(read_extract(spark, sf0001, "cart_info"), None),
        hourly.paid_detail(read_extract(spark, sf0001, "order_detail"), orders, None))
    batch = hourly.view_hour(views)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
