"""Daily merge of the accumulating order fact.

What is known of an order is the least of what its extract rows tell: its header, its first
successful payment and its first finish. So the rows may come in any order and more than once, and
the merged fact equals :func:`martlake.plans.warehouse.facts.trade_flow` over all extracts so far.

The stored table holds the fact by finish day, unfinished orders under ``9999-12-31``, and under
:data:`WAITING` what can't count yet: payments and finishes of orders without a header, and rows
whose time is still to come. A day's merge reads that table and the day's extracts, nothing else.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.numbers import money_or_zero
from martlake.functions.timecols import local_midnight_after
from martlake.plans.codes import OPEN_END, ORDER_FINISHED, PAYMENT_SUCCESS
from martlake.plans.warehouse.facts import TRADE_FLOW_COLUMNS
from martlake.session import scratch_path
from martlake.sinks.files import overwrite_dynamic
from martlake.sinks.versions import StateTable
from martlake.sources.extracts import as_date, filter_days, read_extract

EXTRACTS = ("order_info", "payment_info", "order_status_log")
# Partition of the rows that wait for their order or their day; no order finishes that early.
WAITING = _dt.date(1970, 1, 1)

_HEADER = ["order_time", "user_id", "province_id", "original_total_amount",
           "activity_reduce_amount", "coupon_reduce_amount", "total_amount"]
_PAYMENT = ["payment_time", "payment_id", "payment_amount"]
_KNOWN = ["order_id", *_HEADER, *_PAYMENT, "finish_time"]
# The fact, and the id of the payment that counts: of payments at one time the lowest id counts.
FLOW_STATE = (
    "order_id bigint, user_id bigint, province_id bigint, order_date_id date, "
    "order_time timestamp_ntz, payment_date_id date, payment_time timestamp_ntz, "
    "finish_date_id date, finish_time timestamp_ntz, original_total_amount decimal(16,2), "
    "activity_reduce_amount decimal(16,2), coupon_reduce_amount decimal(16,2), "
    "total_amount decimal(16,2), payment_amount decimal(16,2), part_dt date, payment_id bigint")
_STATE_COLUMNS = [*TRADE_FLOW_COLUMNS, "payment_id"]


def order_news(orders: DataFrame, payments: DataFrame, status_log: DataFrame) -> DataFrame:
    """One row for each order header, successful payment and finish that has a time, with its ``dt``."""
    headers = orders.withColumnsRenamed({"id": "order_id", "create_time": "order_time"})
    paid = payments.where((F.col("payment_status") == PAYMENT_SUCCESS)
                          & F.col("order_id").isNotNull()).select(
        "dt", "order_id", F.col("callback_time").alias("payment_time"), F.col("id").alias("payment_id"),
        F.col("total_amount").alias("payment_amount"))
    done = status_log.where((F.col("order_status") == ORDER_FINISHED)
                            & F.col("order_id").isNotNull()).select(
        "dt", "order_id", F.col("create_time").alias("finish_time"))
    news = headers.select("dt", "order_id", *_HEADER) \
        .unionByName(paid, allowMissingColumns=True).unionByName(done, allowMissingColumns=True)
    return news.where(F.coalesce("order_time", "payment_time", "finish_time").isNotNull())


def _combined(known: DataFrame) -> DataFrame:
    """One row for each order with the least of what ``known`` tells; ``before`` is its stored row."""
    def least(columns):
        return F.min(F.when(F.col(columns[0]).isNotNull(), F.struct(*columns)))

    one = known.groupBy("order_id").agg(
        least(_HEADER).alias("header"), least(_PAYMENT).alias("payment"),
        F.min("finish_time").alias("finish_time"), F.max("before").alias("before"))
    finished = F.to_date("finish_time")
    return one.select("order_id", "header.*", "payment.*", "finish_time", "before") \
        .withColumns({
            "order_date_id": F.to_date("order_time"), "payment_date_id": F.to_date("payment_time"),
            "finish_date_id": finished,
            "activity_reduce_amount": money_or_zero("activity_reduce_amount"),
            "coupon_reduce_amount": money_or_zero("coupon_reduce_amount"),
            "payment_amount": money_or_zero("payment_amount"),
            "part_dt": F.when(F.col("order_time").isNull(), F.lit(WAITING))
            .otherwise(F.coalesce(finished, F.lit(OPEN_END)))})


def _of(rows: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join with ``orders`` by order id; a header without an id is an order too."""
    ids = orders.select(F.col("order_id").alias("_id"))
    return rows.join(ids, F.col("order_id").eqNullSafe(F.col("_id")), how)


def _days(rows: DataFrame) -> set[_dt.date]:
    """The different ``part_dt``: days, so few."""
    return {r.part_dt for r in rows.select("part_dt").distinct().collect()}


def flow_table(spark: SparkSession, path: str) -> StateTable:
    return StateTable(spark, path, FLOW_STATE, "part_dt")


def merge_news(news: DataFrame, table: StateTable, day: _dt.date) -> list[str]:
    """Merge ``news`` into the fact in ``table`` as of ``day``; return the replaced partitions.

    Only partitions whose orders change are replaced, all at once, so a run that fails leaves the
    table as it was, and running a day again changes nothing.
    """
    # They are read for each step below, so they are kept for the length of the merge.
    news = news.select(*_KNOWN).unionByName(table.read([WAITING]).select(*_KNOWN)).persist()
    time = F.greatest("order_time", "payment_time", "finish_time")
    due = news.where(time < local_midnight_after(day))
    later = news.where(time >= local_midnight_after(day)).distinct()

    touched = due.select("order_id").distinct()
    fact = table.read().where(F.col("part_dt") != F.lit(WAITING))
    # Of the whole fact only order ids are read; then the partitions that hold touched orders.
    parts = _days(_of(fact, touched, "left_semi"))
    before = F.struct(*_STATE_COLUMNS)
    changed = _combined(
        _of(table.read(parts), touched, "left_semi").select(*_KNOWN, before.alias("before"))
        .unionByName(due.select(*_KNOWN), allowMissingColumns=True)) \
        .where(~F.col("before").eqNullSafe(before)).persist()
    moved = changed.select(F.explode(F.array("part_dt", "before.part_dt")).alias("part_dt"))
    replaced = _days(moved.where("part_dt IS NOT NULL")) - {WAITING}
    kept = _of(table.read(replaced), changed, "left_anti")
    rows = changed.select(*_STATE_COLUMNS).unionByName(kept).unionByName(
        later.withColumn("part_dt", F.lit(WAITING)), allowMissingColumns=True)
    names = table.replace(rows, replaced | {WAITING})
    changed.unpersist()
    news.unpersist()
    return names


def _extract_news(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return order_news(*(read_extract(spark, source_dir, name, start=first, end=last)
                        for name in EXTRACTS))


def first_load(spark: SparkSession, source_dir: str, path: str, day) -> list[str]:
    """Build the fact under ``path`` anew from all extracts up to ``day``."""
    table = flow_table(spark, path)
    if table.places:
        table.replace(table.empty)
    return merge_news(_extract_news(spark, source_dir, None, day), table, as_date(day))


def merge_day(spark: SparkSession, source_dir: str, path: str, day) -> list[str]:
    """Merge the extracts of ``day`` into the fact as of the day before under ``path``."""
    return merge_news(_extract_news(spark, source_dir, day, day), flow_table(spark, path),
                      as_date(day))


def merge_up_to(spark: SparkSession, source_dir: str, path: str, day) -> DataFrame:
    """Merge ``day`` into the fact under ``path`` and return it.

    If there is none yet, all days from the first extract on are merged, one after another. Their
    extracts are then dealt to one folder a day first, so that no merge reads the rows of other days.
    """
    day = first = as_date(day)
    table = flow_table(spark, path)
    if not table.places:
        days = [read_extract(spark, source_dir, name, end=day).agg(F.min("dt")).first()[0]
                for name in EXTRACTS]
        first = min([d for d in days if d is not None], default=day)
    news = _extract_news(spark, source_dir, first, day)
    if first < day:
        by_day = scratch_path(spark, "order_news")
        overwrite_dynamic(news, by_day, ["dt"])
        news = spark.read.schema(news.schema).orc(by_day)
    for ahead in range((day - first).days + 1):
        extract = first + _dt.timedelta(days=ahead)
        merge_news(filter_days(news, "dt", extract, extract), table, extract)
    return order_flow(table)


def order_flow(table: StateTable) -> DataFrame:
    """The accumulating order fact that ``table`` holds."""
    return table.read().where(F.col("part_dt") != F.lit(WAITING)).select(*TRADE_FLOW_COLUMNS)
