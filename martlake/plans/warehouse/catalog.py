"""The whole warehouse of one business date as catalog tables, layer by layer.

Dimensions and detail facts come from the extracts, paid lines from the stored order lines;
summaries and reports read the tables that were stored before them. Each table is written whole, so a
rerun leaves the same tables and the same catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.plans.codes import DEFAULT_DAY
from martlake.plans.warehouse import facts, jobs, reports, summaries
from martlake.session import scratch_path
from martlake.sinks.files import register_table, write_orc, write_tsv
from martlake.sources.extracts import as_date, read_extract

Tables = Iterator[tuple[str, str, DataFrame]]
Stored = Callable[[str], DataFrame]


def _dimensions_and_facts(spark: SparkSession, source: str, day, table: Stored) -> Tables:
    for job in (jobs.dim_sku_full, jobs.dim_user_zip_merge):
        yield "dim", job.__name__, job(spark, source, day=day)
    for job in (jobs.dim_coupon, jobs.dim_activity, jobs.dim_province, jobs.dim_promotion_pos,
                jobs.dim_promotion_refer, jobs.dim_date):
        yield "dim", job.__name__, job(spark, source)
    for job in (jobs.cart_snapshot, jobs.trade_flow_fact):
        yield "dwd", job.__name__, job(spark, source, day)
    for job in (jobs.cart_add_fact, jobs.order_detail_fact, jobs.coupon_used_fact,
                jobs.favor_add_fact, jobs.page_view_fact, jobs.user_register_fact,
                jobs.user_login_fact):
        yield "dwd", job.__name__, job(spark, source)
    yield "dwd", "payment_detail_fact", facts.paid_lines(
        table("order_detail_fact"), read_extract(spark, source, "payment_info"))


def _summaries(spark: SparkSession, source: str, day, table: Stored) -> Tables:
    skus = read_extract(spark, source, "sku_info")
    lines = table("order_detail_fact")
    views = table("page_view_fact")
    daily = {
        "user_sku_order_1d": summaries.user_sku_order_1d(lines, skus),
        "user_order_1d": summaries.user_order_1d(lines),
        "user_cart_add_1d": summaries.user_cart_add_1d(table("cart_add_fact")),
        "user_payment_1d": summaries.user_payment_1d(table("payment_detail_fact")),
        "province_order_1d": summaries.province_order_1d(lines),
        "user_coupon_used_1d": summaries.user_coupon_used_1d(table("coupon_used_fact"),
                                                             table("dim_coupon")),
        "sku_favor_add_1d": summaries.sku_favor_add_1d(table("favor_add_fact"), skus),
        "session_page_view_1d": summaries.session_page_view_1d(views),
        "visitor_page_view_1d": summaries.visitor_page_view_1d(views)}
    for name, rows in daily.items():
        yield "dws", name, rows
    users = read_extract(spark, source, "user_info", end=day)
    yield "dws", "user_sku_order_nd", summaries.user_sku_order_nd(table("user_sku_order_1d"), day)
    yield "dws", "province_order_nd", summaries.province_order_nd(table("province_order_1d"), day)
    yield "dws", "user_order_td", summaries.user_order_td(table("user_order_1d"), day)
    yield "dws", "user_login_td", summaries.user_login_td(users, table("user_login_fact"), day)


def _reports(spark: SparkSession, source: str, day, table: Stored) -> Tables:
    users = read_extract(spark, source, "user_info", end=day)
    logins = table("user_login_td")
    yield from (("ads", name, rows) for name, rows in {
        "traffic_by_channel": reports.traffic_by_channel(table("session_page_view_1d"), day),
        "page_path": reports.page_path(table("page_view_fact"), day),
        "user_change": reports.user_change(
            *summaries.user_login_td_pair(users, table("user_login_fact"), day), day),
        "user_retention": reports.user_retention(logins, day),
        "user_stats": reports.user_stats(logins, day),
        "user_action_funnel": reports.user_action_funnel(
            table("visitor_page_view_1d"), table("cart_add_fact"), table("user_order_1d"),
            table("user_payment_1d"), day),
        "new_order_users": reports.new_order_users(table("user_order_td"), day),
        "consecutive_order_users": reports.consecutive_order_users(table("user_order_1d"), day),
    }.items())


def warehouse_catalog(spark: SparkSession, source_dir: str, day=DEFAULT_DAY,
                      warehouse_dir: str | None = None, database: str = "shop") -> DataFrame:
    """Store and register every warehouse table for ``day``; list them with their row counts.

    Tables are ORC, by day where their rows have one; reports are tab-separated text. They lie under
    ``warehouse_dir`` (a fresh shared folder if None) and are registered in ``database``.
    """
    day = as_date(day)
    base = (warehouse_dir or scratch_path(spark, "catalog")).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    written: list[tuple[str, str]] = []

    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    def store(tables: Tables) -> None:
        for layer, name, rows in tables:
            path = f"{base}/{layer}/{name}"
            if layer == "ads":
                write_tsv(rows, path)
                register_table(spark, f"{database}.{name}", rows, path, fmt="tsv")
            else:
                by_day = ["date_id"] if layer != "dim" and "date_id" in rows.columns else []
                write_orc(rows.repartition(*by_day) if by_day else rows, path, by_day)
                register_table(spark, f"{database}.{name}", rows, path, by_day)
            written.append((layer, name))

    store(_dimensions_and_facts(spark, source_dir, day, table))
    store(_summaries(spark, source_dir, day, table))
    store(_reports(spark, source_dir, day, table))
    return reduce(DataFrame.unionByName, (table(name).agg(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count")) for layer, name in written))
