"""The daily warehouse load for business date D.

Raw extracts up to D → dimensions → detail facts → daily summaries → rolling and to-date
summaries → reports, each stored as ORC with Snappy (reports as tab-separated text).

Partition rules:

- Event-dated layers (facts, ``_1d``) are rebuilt only for the days that extract D touches
  (the creation days of its rows, late rows included). Those days are recomputed from every
  extract up to D, then replaced whole by a dynamic overwrite, so other days stay untouched
  and a rerun of D writes the same rows.
- Snapshot layers (``dim_sku``, cart snapshot, ``_nd``, ``_td``) replace exactly their D
  partition, even when it is empty.
- Reports replace their ``dt=D`` partition.
- The user history is merged: changed users' open rows close at D-1 and new versions open at
  D (only the open partition and the D-1 closed partition are written).
- The accumulating order fact is merged: only the open partition and the finish days that
  gain orders are rewritten (:mod:`martlake.plans.warehouse.order_flow`).
- Both merges update what they read, so they keep state tables
  (:mod:`martlake.sinks.versions`), whose partitions are replaced all at once.
- Daily summaries read the detail facts just stored rather than the raw extracts.

A first load (``full=True``) writes every event day up to D instead of only the touched ones,
so a new warehouse starts with complete history for the rolling and to-date layers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from martlake.functions.timecols import epoch_ms_in_local_days, local_time_from_epoch_ms
from martlake.operators.totals import moved_on, totals
from martlake.plans.codes import OPEN_END
from martlake.plans.warehouse import dimensions as dims
from martlake.plans.warehouse import facts, order_flow, reports, summaries
from martlake.session import cut_lineage
from martlake.sinks.files import overwrite_dynamic, overwrite_partition, register_table
from martlake.sinks.versions import StateTable
from martlake.sources.extracts import as_date, read_extract, read_lookup
from martlake.sources.schemas import HOLIDAYS


def days_touched(extract_rows: DataFrame, time_col: str = "create_time") -> DataFrame:
    """The distinct event days of one extract's rows (bounded by the calendar)."""
    return extract_rows.select(F.to_date(time_col).alias("date_id")).distinct()


def only_days(df: DataFrame, days: DataFrame, column: str = "date_id") -> DataFrame:
    """Rows whose ``column`` is among ``days``; a null day matches rows without one."""
    wanted = days.select(F.col("date_id").alias("_day"))
    return df.join(wanted, df[column].eqNullSafe(wanted["_day"]), "left_semi")


def day_range(days: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """First and last of a small set of days (one row comes back to the driver)."""
    row = days.agg(F.min("date_id").alias("a"), F.max("date_id").alias("b")).first()
    return row["a"], row["b"]


def in_days(column: str, first: _dt.date | None, last: _dt.date | None):
    """A plain time-range predicate (pushed to the scan) for local days ``first..last``."""
    if first is None:
        return F.lit(False)
    return (F.col(column) >= F.lit(first).cast("timestamp_ntz")) & (
        F.col(column) < F.lit(last + _dt.timedelta(days=1)).cast("timestamp_ntz"))


def full_product_dimension(spark: SparkSession, source_dir: str, day: _dt.date) -> DataFrame:
    """The product dimension of ``day`` with all names, from the catalogue and its lookups."""
    sources = ("spu_info", "base_category3", "base_category2", "base_category1", "base_trademark",
               "sku_attr_value", "sku_sale_attr_value")
    skus = read_extract(spark, source_dir, "sku_info", start=day, end=day)
    return dims.dim_sku_full(
        skus, *(read_lookup(spark, source_dir, name, day) for name in sources), day)


class DailyLoad:
    """Writes every layer for one business date under ``warehouse_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse_dir: str, day,
                 full: bool = False):
        self.spark = spark
        self.full = full
        self.source = source_dir
        self.base = warehouse_dir.rstrip("/")
        self.day = as_date(day)
        self.written: list[tuple[str, str]] = []

    def extract(self, name: str, start=None) -> DataFrame:
        return read_extract(self.spark, self.source, name, start=start, end=self.day)

    def view_log(self) -> DataFrame:
        """App log up to the day; rows without an extract day count by their own time."""
        log = read_extract(self.spark, self.source, "behavior_log")
        undated = F.col("dt").isNull() & epoch_ms_in_local_days("ts", None, self.day)
        return log.where((F.col("dt") <= F.lit(self.day)) | undated)

    def path(self, table: str) -> str:
        return f"{self.base}/{table}"

    def by_day(self, table: str, rows: DataFrame, touched: DataFrame,
               column: str = "date_id") -> None:
        kept = rows if self.full else only_days(rows, touched, column)
        overwrite_dynamic(kept, self.path(table), [column])
        self.written.append((table, column))

    def snapshot(self, table: str, rows: DataFrame, column: str = "dt", value=None) -> None:
        overwrite_partition(rows, self.path(table), column, value or self.day)
        self.written.append((table, f"{column}={value or self.day}"))

    def fact_days(self, table: str, touched: DataFrame) -> DataFrame:
        """A stored detail fact, limited to the touched days unless this is a first load."""
        rows = self.spark.read.orc(self.path(table))
        return rows if self.full else only_days(rows, touched)

    def load_user_history(self) -> None:
        """First load when the history is new (or starts on this day), else the daily merge."""
        path = self.path("dim_user_zip")
        history = user_history(self.spark, path)
        starts = None if self.full else history.read().agg(F.min("start_date")).first()[0]
        store = store_user_history_first_load if starts is None or starts >= self.day \
            else store_user_history_merge
        store(self.spark, self.source, path, self.day)
        self.written.append(("dim_user_zip", "end_date"))

    def load_trade_flow(self) -> None:
        """Rebuild on a first load; afterwards merge the day into the stored fact."""
        path = self.path("trade_flow_fact")
        new = self.full or not order_flow.flow_table(self.spark, path).places
        load = order_flow.first_load if new else order_flow.merge_day
        load(self.spark, self.source, path, self.day)
        self.written.append(("trade_flow_fact", "part_dt"))

    def stored(self, table: str) -> DataFrame | None:
        """A table as earlier loads left it; None if there is none."""
        try:
            return self.spark.read.orc(self.path(table))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def keep_before(self, table: str, touched: DataFrame) -> DataFrame | None:
        """The touched days of a daily table as the load of the day before left them.

        They are stored before this load replaces them, so that a rerun finds them too.
        """
        rows = self.stored(table)
        if rows is None:
            return None
        schema = StructType([*rows.schema.fields, StructField("loaded", DateType())])
        kept = StateTable(self.spark, self.path(f"{table}_before"), schema, "loaded")
        if not kept.was_replaced(self.day):
            kept.replace(only_days(rows, touched).withColumn("loaded", F.lit(self.day)), [self.day])
        return kept.read([self.day]).drop("loaded")

    def totals_to_date(self, previous: DataFrame | None, daily: DataFrame,
                       before: DataFrame | None, touched: DataFrame, sums: list[str]
                       ) -> tuple[DataFrame, DataFrame]:
        """Totals per user of ``daily`` up to this day and up to the day before.

        They move on from the totals that the load of the day before left in ``previous``, reading
        only the touched days; without these, all days are added up.
        """
        day, prev = F.lit(self.day), F.lit(self.day - _dt.timedelta(days=1))
        date = F.col("date_id")
        if previous is not None:
            previous = previous.where(F.col("dt") == prev)
        if self.full or before is None or previous is None or previous.isEmpty():
            return tuple(totals(daily.where(date <= last), "user_id", "date_id", sums)
                         for last in (day, prev))
        yesterday = moved_on(previous, before.where(date <= prev),
                             only_days(daily, touched).where(date <= prev),
                             daily.where(date <= prev), "user_id", "date_id", sums)
        today = moved_on(yesterday, daily.limit(0), daily.where(date == day), daily, "user_id",
                         "date_id", sums)
        return today, yesterday

    def run(self) -> DataFrame:
        d = self.day
        spark = self.spark
        detail, orders = self.extract("order_detail"), self.extract("order_info")
        payments = self.extract("payment_info")
        cart, favor = self.extract("cart_info"), self.extract("favor_info")
        users, skus, log = self.extract("user_info"), self.extract("sku_info"), \
            self.view_log()
        today = {name: read_extract(spark, self.source, name, start=d, end=d)
                 for name in ("order_detail", "payment_info", "cart_info", "favor_info")}

        # Dimensions
        self.snapshot("dim_sku", dims.dim_sku(skus, d))
        try:
            self.snapshot("dim_sku_full", full_product_dimension(spark, self.source, d))
        except AnalysisException as err:  # a shop without the lookup extracts has no such table
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
        self.snapshot("dim_date", dims.dim_date(dims.extract_day_bounds(orders),
                                                spark.createDataFrame([], HOLIDAYS)))
        self.load_user_history()

        # Detail facts, rebuilt for the days extract D touches. An incremental load reads only
        # the event-time range of those days from the history (a pushed range, not a full scan).
        line_days = days_touched(today["order_detail"])
        cart_days = days_touched(today["cart_info"])
        favor_days = days_touched(today["favor_info"])
        log_today = read_extract(spark, self.source, "behavior_log", start=d, end=d)
        log_days = log_today.select(F.to_date(local_time_from_epoch_ms("ts")).alias("date_id")) \
            .distinct()
        if not self.full:
            detail = detail.where(in_days("create_time", *day_range(line_days)))
            cart = cart.where(in_days("create_time", *day_range(cart_days)))
            favor = favor.where(in_days("create_time", *day_range(favor_days)))
            first, last = day_range(log_days)
            log = log.where(epoch_ms_in_local_days("ts", first, last) if first is not None
                            else F.lit(False))
        lines = facts.order_lines(detail, orders)
        self.by_day("order_detail_fact", lines, line_days)
        register_table(spark, "order_detail_fact", lines, self.path("order_detail_fact"),
                       ["date_id"])
        # Lines of a paid order can be created on any earlier day: read them whole, and cut
        # only the payments to the callback days extract D touches.
        pay_days = days_touched(today["payment_info"], "callback_time")
        pays = payments if self.full else payments.where(
            in_days("callback_time", *day_range(pay_days)) | F.col("callback_time").isNull())
        # A first load has just stored all lines and need not prepare them again.
        if self.full:
            pay_lines = facts.paid_lines(spark.read.orc(self.path("order_detail_fact")), pays)
        else:
            pay_lines = facts.payment_lines(self.extract("order_detail"), orders, pays, few=True)
        self.by_day("payment_detail_fact", pay_lines, pay_days)
        carts = facts.cart_adds(cart)
        self.by_day("cart_add_fact", carts, cart_days)
        favors = facts.favor_adds(favor)
        self.by_day("favor_add_fact", favors, favor_days)
        self.snapshot("cart_snapshot", facts.cart_snapshot(self.extract("cart_info"), d))
        self.load_trade_flow()

        views = facts.page_views(log)
        self.by_day("page_view_fact", views, log_days)
        logins = facts.user_logins(log)
        logins_before = self.keep_before("user_login_fact", log_days)
        if logins_before is not None:
            logins_before = summaries.login_days(logins_before)
        self.by_day("user_login_fact", logins, log_days)
        joined = days_touched(read_extract(spark, self.source, "user_info", start=d, end=d))
        self.by_day("user_register_fact", facts.user_registrations(users, self.view_log()), joined)

        # Daily summaries for the touched days read the detail facts just stored (copies
        # removed, headers joined) instead of recomputing them from the raw extracts; the
        # semi-join on the touched days prunes the fact partitions.
        lines = self.fact_days("order_detail_fact", line_days)
        pay_lines = self.fact_days("payment_detail_fact", pay_days)
        carts = self.fact_days("cart_add_fact", cart_days)
        favors = self.fact_days("favor_add_fact", favor_days)
        views = self.fact_days("page_view_fact", log_days)
        self.by_day("user_sku_order_1d", summaries.user_sku_order_1d(lines, skus), line_days)
        orders_before = self.keep_before("user_order_1d", line_days)
        self.by_day("user_order_1d", summaries.user_order_1d(lines), line_days)
        self.by_day("user_cart_add_1d", summaries.user_cart_add_1d(carts), cart_days)
        self.by_day("user_payment_1d", summaries.user_payment_1d(pay_lines), pay_days)
        self.by_day("province_order_1d", summaries.province_order_1d(lines), line_days)
        self.by_day("sku_favor_add_1d", summaries.sku_favor_add_1d(favors, skus), favor_days)
        self.by_day("session_page_view_1d", summaries.session_page_view_1d(views), log_days)
        self.by_day("visitor_page_view_1d", summaries.visitor_page_view_1d(views), log_days)

        # Rolling and to-date summaries read the stored daily layers
        stored = {t: spark.read.orc(self.path(t)) for t in
                  ("user_sku_order_1d", "province_order_1d", "user_order_1d")}
        self.snapshot("user_sku_order_nd",
                      summaries.user_sku_order_nd(stored["user_sku_order_1d"], d))
        self.snapshot("province_order_nd",
                      summaries.province_order_nd(stored["province_order_1d"], d))
        previous = self.stored("user_order_td")
        order_totals, _ = self.totals_to_date(
            None if previous is None else summaries.order_totals(previous),
            stored["user_order_1d"], orders_before, line_days, list(summaries.ORDER_TOTALS))
        order_td = summaries.order_td(order_totals)
        self.snapshot("user_order_td", order_td)
        stored_logins = summaries.login_days(spark.read.orc(self.path("user_login_fact")))
        logins_today, logins_yesterday = self.totals_to_date(
            self.stored("user_login_totals"), stored_logins,
            logins_before, log_days, ["login_count"])
        self.snapshot("user_login_totals", logins_today)
        login_td = summaries.login_td(summaries.registrations(users, d), logins_today)
        login_td_before = summaries.login_td(
            summaries.registrations(users, d - _dt.timedelta(days=1)), logins_yesterday)
        self.snapshot("user_login_td", login_td)

        # Reports, one dt partition each, as tab-separated text
        report_rows = {
            "ads_traffic_stats_by_channel": reports.traffic_by_channel(
                spark.read.orc(self.path("session_page_view_1d")), d),
            "ads_page_path": reports.page_path(spark.read.orc(self.path("page_view_fact")), d),
            "ads_user_change": reports.user_change(login_td, login_td_before, d),
            "ads_user_retention": reports.user_retention(login_td, d),
            "ads_user_stats": reports.user_stats(login_td, d),
            "ads_user_action": reports.user_action_funnel(
                spark.read.orc(self.path("visitor_page_view_1d")),
                spark.read.orc(self.path("cart_add_fact")),
                spark.read.orc(self.path("user_order_1d")),
                spark.read.orc(self.path("user_payment_1d")), d),
            "ads_new_order_user_stats": reports.new_order_users(order_td, d),
            "ads_order_continuously_user_count": reports.consecutive_order_users(
                spark.read.orc(self.path("user_order_1d")), d),
        }
        for table, rows in report_rows.items():
            overwrite_partition(rows, self.path(table), "dt", d, fmt="tsv")
            self.written.append((table, f"dt={d}"))

        return spark.createDataFrame(
            [(d, t, p, self.path(t)) for t, p in self.written],
            "business_date date, table_name string, partitions string, location string")


def warehouse_daily_load(spark: SparkSession, source_dir: str, warehouse_dir: str,
                         day, full: bool = False) -> DataFrame:
    """Load every layer for business date ``day``; returns one row per table written."""
    return DailyLoad(spark, source_dir, warehouse_dir, day, full).run()


def user_history(spark: SparkSession, path: str) -> StateTable:
    """The stored user history: open rows under ``9999-12-31``, others by the day they closed."""
    return StateTable(spark, path, dims.USER_HISTORY, "end_date")


def store_user_history_merge(spark: SparkSession, source_dir: str, path: str, day) -> list[str]:
    """Merge the user extract of ``day`` into the stored history under ``path``.

    The open rows and those closed at ``day - 1`` are replaced at once, so a version is never
    missing, and rerunning a day, also one that failed, gives the same table.
    """
    day = as_date(day)
    history = user_history(spark, path)
    closing = day - _dt.timedelta(days=1)
    open_rows, closed = dims.user_history_merge(
        history.read([closing, OPEN_END]),
        read_extract(spark, source_dir, "user_info", start=day, end=day), day)
    return history.replace(open_rows.unionByName(closed), [closing, OPEN_END])


def store_user_history_first_load(spark: SparkSession, source_dir: str, path: str,
                                  day) -> list[str]:
    """Start a user history at ``day``: every user's latest version, open from ``day``."""
    day = as_date(day)
    rows = dims.dim_user_first_load(read_extract(spark, source_dir, "user_info", end=day), day)
    return user_history(spark, path).replace(rows)


def store_traffic_backfill(spark: SparkSession, source_dir: str, report_path: str, first,
                           last) -> list[_dt.date]:
    """Store the channel traffic report for every day ``first..last`` as tab-separated text.

    The rows are computed in one pass from the extracts (never from the report folder) and
    checkpointed; the days that have rows are replaced by a dynamic overwrite and every day in
    the range without rows is replaced by an empty partition, so each stored day equals a fresh
    run for that day and reruns change nothing. Returns the days written.
    """
    from martlake.plans.warehouse import jobs

    first, last = as_date(first), as_date(last)
    rows = cut_lineage(jobs.traffic_report_backfill(spark, source_dir, first, last))
    present = {r.dt for r in rows.select("dt").distinct().collect()}  # at most one per day
    if present:
        overwrite_dynamic(rows, report_path, ["dt"], fmt="tsv")
    empty = rows.limit(0).drop("dt")
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day in days:
        if day not in present:
            overwrite_partition(empty, report_path, "dt", day, fmt="tsv")
    return days
