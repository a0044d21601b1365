"""Warehouse jobs over a folder of raw extracts.

Each function takes a session and the folder holding the extracts (one ``<name>.parquet`` per
table, a file or a ``dt=``-partitioned folder) and returns the job's result as a lazy DataFrame.
Writing is separate (:mod:`martlake.plans.warehouse.daily`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.timecols import epoch_ms_in_local_days
from martlake.plans.codes import DEFAULT_DAY, HISTORY_START
from martlake.plans.warehouse import daily
from martlake.plans.warehouse import dimensions as dims
from martlake.operators.rolling import HORIZONS
from martlake.plans.warehouse import app_log, facts, kpis, order_flow, reports, summaries
from martlake.plans.warehouse import orders as order_analyses
from martlake.session import scratch_path
from martlake.sinks.files import overwrite_dynamic
from martlake.sources.extracts import as_date, extract_path, read_extract, read_lookup, read_tsv
from martlake.sources.schemas import HOLIDAYS

# ---------------------------------------------------------------------------------------------
# Facts


def order_detail_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line detail fact: each line with its order's user and province and four amounts."""
    return facts.order_lines(read_extract(spark, source_dir, "order_detail"),
                             read_extract(spark, source_dir, "order_info"))


def payment_detail_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of orders with a successful payment, once per payment, dated by callback day."""
    return facts.payment_lines(read_extract(spark, source_dir, "order_detail"),
                               read_extract(spark, source_dir, "order_info"),
                               read_extract(spark, source_dir, "payment_info"))


def cart_add_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart-addition detail fact, one row per cart id, dated by creation day."""
    return facts.cart_adds(read_extract(spark, source_dir, "cart_info"))


def cart_snapshot(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Cart rows not yet ordered among the extracts up to ``day``."""
    day = as_date(day)
    return facts.cart_snapshot(read_extract(spark, source_dir, "cart_info", end=day), day)


def favor_add_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Favourite-addition detail fact, cancelled favourites included."""
    return facts.favor_adds(read_extract(spark, source_dir, "favor_info"))


def trade_flow_fact(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Accumulating order fact as of ``day`` (order, payment and finish milestones)."""
    day = as_date(day)
    return facts.trade_flow(read_extract(spark, source_dir, "order_info", end=day),
                            read_extract(spark, source_dir, "payment_info", end=day),
                            read_extract(spark, source_dir, "order_status_log", end=day), day)


def trade_flow_daily_merge(spark: SparkSession, source_dir: str, day=DEFAULT_DAY,
                           store_dir: str | None = None) -> DataFrame:
    """Merge the extracts of ``day`` into the order fact stored under ``store_dir`` and return it.

    A new store is first brought up to the day before, one extract day after another.
    """
    return order_flow.merge_up_to(spark, source_dir,
                                  store_dir or scratch_path(spark, "trade_flow_fact"), day)


def coupon_used_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupons used in payment, dated by their use."""
    uses = spark.read.parquet(extract_path(source_dir, "promotion_use"))
    return facts.coupon_uses(uses.where(F.col("source") == "coupon_use"))


def page_view_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The app log flattened to page views with local view time and day."""
    return facts.page_views(read_extract(spark, source_dir, "behavior_log"))


def user_register_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user with the device, channel and province of their register views."""
    return facts.user_registrations(read_extract(spark, source_dir, "user_info"),
                                    read_extract(spark, source_dir, "behavior_log"))


def user_login_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One login per session and local day: its earliest view with a user id."""
    return facts.user_logins(read_extract(spark, source_dir, "behavior_log"))


# ---------------------------------------------------------------------------------------------
# Dimensions


def dim_sku(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Catalogue snapshot of ``day``, one row per SKU."""
    day = as_date(day)
    return dims.dim_sku(read_extract(spark, source_dir, "sku_info", start=day, end=day), day)


def dim_sku_full(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Catalogue snapshot of ``day`` with family, category and brand names and attribute sets."""
    return daily.full_product_dimension(spark, source_dir, as_date(day))


def dim_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provinces with area code, ISO codes and region name."""
    return dims.dim_province(read_lookup(spark, source_dir, "base_province"),
                             read_lookup(spark, source_dir, "base_region"))


def dim_coupon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupons with decoded type and range and their rule text."""
    return dims.dim_coupon(read_lookup(spark, source_dir, "coupon_info"),
                           read_lookup(spark, source_dir, "base_dic"))


def dim_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion rules with their campaign, decoded type and rule text."""
    rules = read_lookup(spark, source_dir, "activity_rule").select(
        "id", "activity_id", "activity_type", "condition_amount", "condition_num",
        "benefit_amount", "benefit_discount", "benefit_level")
    return dims.dim_activity(rules, read_lookup(spark, source_dir, "activity_info"),
                             read_lookup(spark, source_dir, "base_dic"))


def dim_promotion_pos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advertising slots."""
    return dims.dim_promotion_pos(read_lookup(spark, source_dir, "promotion_pos"))


def dim_promotion_refer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing referral channels."""
    return dims.dim_promotion_refer(read_lookup(spark, source_dir, "promotion_refer"))


def user_pii_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    """User profiles with name, phone and email masked."""
    return dims.mask_users(read_extract(spark, source_dir, "user_info"))


def dim_user_zip_first_load(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """First load of the user history as of ``day``."""
    day = as_date(day)
    return dims.dim_user_first_load(read_extract(spark, source_dir, "user_info", end=day), day)


def dim_user_zip_merge(spark: SparkSession, source_dir: str, start=HISTORY_START,
                       day=DEFAULT_DAY) -> DataFrame:
    """User history from a first load at ``start`` and daily merges up to ``day``."""
    day = as_date(day)
    return dims.dim_user_history(read_extract(spark, source_dir, "user_info", end=day),
                                 as_date(start), day)


def dim_date(spark: SparkSession, source_dir: str, holidays_path: str | None = None,
             first=None, last=None) -> DataFrame:
    """Calendar over the order extract's days (or ``first..last``), holidays from TSV text."""
    if first is not None and last is not None:
        bounds = spark.createDataFrame([(as_date(first), as_date(last))],
                                       "first_day date, last_day date")
    else:
        bounds = dims.extract_day_bounds(read_extract(spark, source_dir, "order_info"))
    holidays = (read_tsv(spark, holidays_path, HOLIDAYS) if holidays_path
                else spark.createDataFrame([], HOLIDAYS))
    return dims.dim_date(bounds, holidays)


# ---------------------------------------------------------------------------------------------
# Summaries


def _created_in(df: DataFrame, column: str, first=None, last=None) -> DataFrame:
    """Rows whose ``column`` time falls on days ``first..last``: a range the scan can push."""
    if first is not None:
        df = df.where(F.col(column) >= F.lit(first).cast("timestamp_ntz"))
    if last is not None:
        df = df.where(F.col(column) < F.lit(last + _dt.timedelta(days=1)).cast("timestamp_ntz"))
    return df


def _lines(spark, source_dir, first=None, last=None):
    """Order lines created on days ``first..last`` (all when unbounded)."""
    detail = _created_in(read_extract(spark, source_dir, "order_detail"), "create_time", first, last)
    return facts.order_lines(detail, read_extract(spark, source_dir, "order_info"))


def _log(spark, source_dir, first=None, last=None):
    """The app log, cut to local days ``first..last`` by an epoch range the scan can push."""
    log = read_extract(spark, source_dir, "behavior_log")
    if first is None and last is None:
        return log
    return log.where(epoch_ms_in_local_days("ts", first, last))


def _views(spark, source_dir, first=None, last=None, dedupe=True):
    return facts.page_views(_log(spark, source_dir, first, last), dedupe)


def user_sku_order_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, user and SKU: order lines, units and amounts, with SKU keys."""
    return summaries.user_sku_order_1d(_lines(spark, source_dir),
                                       read_extract(spark, source_dir, "sku_info"))


def user_order_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and user: distinct orders, units and amounts."""
    return summaries.user_order_1d(_lines(spark, source_dir))


def user_cart_add_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and user text: cart additions and units."""
    return summaries.user_cart_add_1d(facts.cart_adds(read_extract(spark, source_dir, "cart_info")))


def user_coupon_used_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, user and coupon: uses, with the coupon's name, type and rule."""
    return summaries.user_coupon_used_1d(coupon_used_fact(spark, source_dir),
                                         dim_coupon(spark, source_dir))


def user_payment_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per callback day and paying user: paid orders, units and amount."""
    return summaries.user_payment_1d(payment_detail_fact(spark, source_dir))


def province_order_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and province: distinct orders and amounts."""
    return summaries.province_order_1d(_lines(spark, source_dir))


def sku_favor_add_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and SKU: favourites added, with SKU keys."""
    return summaries.sku_favor_add_1d(facts.favor_adds(read_extract(spark, source_dir, "favor_info")),
                                      read_extract(spark, source_dir, "sku_info"))


def session_page_view_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local day and session: dwell time and page count."""
    return summaries.session_page_view_1d(_views(spark, source_dir))


def visitor_page_view_1d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local day, device and page: dwell time and views."""
    return summaries.visitor_page_view_1d(_views(spark, source_dir))


def _last_30_days(day):
    return day - _dt.timedelta(days=max(HORIZONS) - 1), day


def user_sku_order_nd(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Per user and SKU: 7- and 30-day order measures as of ``day``."""
    day = as_date(day)
    daily_rows = summaries.user_sku_order_1d(_lines(spark, source_dir, *_last_30_days(day)),
                                             read_extract(spark, source_dir, "sku_info"))
    return summaries.user_sku_order_nd(daily_rows, day)


def province_order_nd(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Per province: 7- and 30-day orders and amounts as of ``day``."""
    day = as_date(day)
    daily_rows = summaries.province_order_1d(_lines(spark, source_dir, *_last_30_days(day)))
    return summaries.province_order_nd(daily_rows, day)


def user_order_td(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Per user: first and last order day and lifetime totals as of ``day``."""
    return summaries.user_order_td(user_order_1d(spark, source_dir), as_date(day))


def _login_td(spark, source_dir, day):
    logins = facts.user_logins(_log(spark, source_dir, last=day))
    return summaries.user_login_td(read_extract(spark, source_dir, "user_info", end=day),
                                   logins, day)


def user_login_td(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Per registered user: registration day, last login and login count as of ``day``."""
    return _login_td(spark, source_dir, as_date(day))


# ---------------------------------------------------------------------------------------------
# Reports


def _sessions(spark, source_dir, first=None, last=None):
    return summaries.session_page_view_1d(_views(spark, source_dir, first, last))


def traffic_by_channel(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Traffic per horizon and channel for ``day``."""
    day = as_date(day)
    first = day - _dt.timedelta(days=max(HORIZONS) - 1)
    return reports.traffic_by_channel(_sessions(spark, source_dir, first, day), day)


def traffic_report_backfill(spark: SparkSession, source_dir: str, first=HISTORY_START,
                            last=DEFAULT_DAY) -> DataFrame:
    """The traffic report for every day ``first..last``, in one pass."""
    first, last = as_date(first), as_date(last)
    sessions = _sessions(spark, source_dir, first - _dt.timedelta(days=max(HORIZONS) - 1), last)
    return reports.traffic_backfill(sessions, first, last)


def page_path(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Counts of moves between consecutive session steps on ``day``."""
    day = as_date(day)
    return reports.page_path(_views(spark, source_dir, day, day), day)


def user_change(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Churned and returning users for ``day``."""
    day = as_date(day)
    users = read_extract(spark, source_dir, "user_info", end=day)
    logins = facts.user_logins(_log(spark, source_dir, last=day))
    today, before = summaries.user_login_td_pair(users, logins, day)
    return reports.user_change(today, before, day)


def user_retention(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Retention of the past week's registration cohorts on ``day``."""
    day = as_date(day)
    return reports.user_retention(_login_td(spark, source_dir, day), day)


def user_stats(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Active and new users per horizon as of ``day``."""
    day = as_date(day)
    return reports.user_stats(_login_td(spark, source_dir, day), day)


def user_action_funnel(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """One-row funnel for ``day``: home, product page, cart, order, payment."""
    day = as_date(day)
    carts = _created_in(read_extract(spark, source_dir, "cart_info"), "create_time", day, day)
    payments = _created_in(read_extract(spark, source_dir, "payment_info"), "callback_time",
                           day, day)
    paid = facts.payment_lines(read_extract(spark, source_dir, "order_detail"),
                               read_extract(spark, source_dir, "order_info"), payments, few=True)
    return reports.user_action_funnel(
        # Only distinct devices are counted from page views, so repeats need no removal.
        _views(spark, source_dir, day, day, dedupe=False),
        facts.cart_adds(carts), summaries.user_order_1d(_lines(spark, source_dir, day, day)),
        summaries.user_payment_1d(paid), day)


def new_order_users(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Users whose first order falls inside each horizon as of ``day``."""
    day = as_date(day)
    return reports.new_order_users(user_order_td(spark, source_dir, day), day)


def consecutive_order_users(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Users who ordered on three consecutive days in the week up to ``day``."""
    day = as_date(day)
    week = _lines(spark, source_dir, day - _dt.timedelta(days=6), day)
    return reports.consecutive_order_users(summaries.user_order_1d(week), day)


# ---------------------------------------------------------------------------------------------
# The whole daily load


def warehouse_daily_load(spark: SparkSession, source_dir: str, day=DEFAULT_DAY,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Load every layer for ``day`` into ``warehouse_dir``.

    Without a folder, a fresh one under the shared checkpoint root gets a first (full) load.
    """
    target = warehouse_dir or scratch_path(spark, "warehouse")
    return daily.warehouse_daily_load(spark, source_dir, target, as_date(day),
                                      full=warehouse_dir is None)


def daily_visitor_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct devices and users per local day and channel."""
    return summaries.daily_visitor_estimate(_views(spark, source_dir, dedupe=False))


def trade_flow_cycle_times(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Order-to-payment and payment-to-finish times per finish day, as of ``day``."""
    return reports.trade_flow_cycle_times(trade_flow_fact(spark, source_dir, day))


def user_profile_as_of(spark: SparkSession, source_dir: str, on="2025-10-01",
                       start=HISTORY_START, day=DEFAULT_DAY) -> DataFrame:
    """Every user's masked profile as it was on ``on``, from the history built up to ``day``."""
    history = dims.dim_user_history(read_extract(spark, source_dir, "user_info", end=day),
                                    as_date(start), as_date(day))
    return dims.profiles_as_of(history, as_date(on))


# ---------------------------------------------------------------------------------------------
# Order analyses


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header, lines and successful payments do not agree."""
    return order_analyses.reconcile(*(read_extract(spark, source_dir, name) for name in
                                      ("order_info", "order_detail", "payment_info")))


def order_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with the channel and page that its buyer last viewed before ordering."""
    # Repeated views change nothing here, so they need no removal.
    return order_analyses.attribute_to_views(read_extract(spark, source_dir, "order_info"),
                                             _views(spark, source_dir, dedupe=False))


def promotion_cost_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each promotion and coupon cost: orders, buyers, sales and the share given away."""
    uses = spark.read.parquet(extract_path(source_dir, "promotion_use"))
    return order_analyses.promotion_costs(
        order_detail_fact(spark, source_dir),
        uses.where(F.col("source") == "order_detail_activity"),
        uses.where(F.col("source") == "order_detail_coupon"),
        read_lookup(spark, source_dir, "activity_info"), read_lookup(spark, source_dir, "coupon_info"))


def category_sales_report(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Orders, buyers, units and amount per category on all levels over each horizon."""
    day = as_date(day)
    return order_analyses.category_sales(_lines(spark, source_dir, *_last_30_days(day)),
                                         dim_sku_full(spark, source_dir, day), day)


# ---------------------------------------------------------------------------------------------
# Raw app log and key figures


def app_log_ingest(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse the raw log lines into page views stored by local day; see :mod:`.app_log`."""
    lines = spark.read.schema("line_id bigint, line string, dt date").parquet(
        extract_path(source_dir, "app_log_lines"))
    return app_log.ingest_app_log(lines, store_dir or scratch_path(spark, "app_log"))


def daily_kpi_history(spark: SparkSession, source_dir: str, first=HISTORY_START, last=DEFAULT_DAY,
                      store_dir: str | None = None) -> DataFrame:
    """Add the key figures of ``first..last`` to the stored history and return those days.

    The history is tab-separated text with one folder a day; other days keep their rows.
    """
    first, last = as_date(first), as_date(last)
    store = store_dir or scratch_path(spark, "daily_kpis")
    rows = kpis.daily_kpis(
        read_extract(spark, source_dir, "user_info"),
        facts.user_logins(_log(spark, source_dir, last=last)),
        _views(spark, source_dir, first, last, dedupe=False), cart_add_fact(spark, source_dir),
        _lines(spark, source_dir, first - _dt.timedelta(days=6), last),
        payment_detail_fact(spark, source_dir), first, last)
    overwrite_dynamic(rows, store, ["dt"], fmt="tsv")
    stored = spark.read.schema(kpis.KPI_HISTORY).option("sep", "\t").csv(store)
    return stored.where(F.col("dt").between(first, last)).select("dt", *kpis.KPIS)
