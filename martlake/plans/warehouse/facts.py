"""Detail facts: one row per business event, cleaned and keyed for the summaries.

Every builder takes DataFrames of raw extracts and returns a DataFrame with the fact's declared
columns. Repeated extract rows (copies with one id) count once. Dates of events are the local
calendar day of their own time, so a row that arrives in a later extract still lands on its day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numbers import MONEY, money_or_zero
from martlake.functions.timecols import local_midnight_after, local_time_from_epoch_ms
from martlake.operators.dedupe import distinct_rows, one_per_key
from martlake.plans.codes import OPEN_END, ORDER_FINISHED, PAYMENT_SUCCESS

# ---------------------------------------------------------------------------------------------
# Orders and payments


def order_lines(detail: DataFrame, orders: DataFrame) -> DataFrame:
    """Order-line fact: each line with its order's user and province and its four amounts.

    ``date_id`` is the line's own creation day. Original amount = ``sku_num × order_price``;
    null reductions read as 0; the given total passes through unchanged.
    """
    # Copies collapse map-side (partial aggregation) before any row is shuffled, so even a
    # line repeated across a third of the extract costs one row per task; a hot order in the
    # join that follows is split by AQE's skew handling.
    lines = one_per_key(
        detail.select("id", "order_id", "sku_id", "create_time", "sku_num", "order_price",
                      "split_activity_amount", "split_coupon_amount", "split_total_amount"),
        ["id"])
    headers = one_per_key(orders.select(F.col("id").alias("order_id"), "user_id", "province_id"),
                          ["order_id"])
    return (lines.join(headers, "order_id", "left")
            .select(
                "id", "order_id", "user_id", "sku_id", "province_id",
                F.to_date("create_time").alias("date_id"),
                "create_time", "sku_num",
                (F.col("sku_num") * F.col("order_price")).cast(MONEY).alias("split_original_amount"),
                money_or_zero("split_activity_amount").alias("split_activity_amount"),
                money_or_zero("split_coupon_amount").alias("split_coupon_amount"),
                F.col("split_total_amount").cast(MONEY).alias("split_total_amount")))


def successful_payments(payments: DataFrame, status: str | None = PAYMENT_SUCCESS) -> DataFrame:
    pays = payments if status is None else payments.where(F.col("payment_status") == status)
    return one_per_key(pays, ["id"])


def payment_lines(detail: DataFrame, orders: DataFrame, payments: DataFrame,
                  status: str | None = PAYMENT_SUCCESS, few: bool = False) -> DataFrame:
    """Successful-payment fact: every line of an order paired with each successful payment.

    The user is the paying user; ``date_id`` is the callback day (null when there is none).
    An order paid twice yields each of its lines twice. ``few`` tells that ``payments`` are a
    small part of the history: lines and headers are then cut to the paid orders first.
    """
    if few:
        paid = successful_payments(payments, status).select("order_id").distinct()
        detail = detail.join(paid, "order_id", "left_semi")
        orders = orders.join(paid.withColumnRenamed("order_id", "id"), "id", "left_semi")
    return paid_lines(order_lines(detail, orders), payments, status)


def paid_lines(lines: DataFrame, payments: DataFrame,
               status: str | None = PAYMENT_SUCCESS) -> DataFrame:
    """:func:`payment_lines` from the order-line fact, which may be a stored one."""
    pays = successful_payments(payments, status).select(
        "order_id", F.col("id").alias("payment_id"), F.col("user_id").alias("pay_user_id"),
        "payment_type", "callback_time")
    return (lines.join(pays, "order_id", "inner")
            .select(
                F.col("id").alias("order_detail_id"), "order_id",
                F.col("pay_user_id").alias("user_id"), "sku_id", "province_id", "payment_id",
                "payment_type", F.to_date("callback_time").alias("date_id"), "callback_time",
                "sku_num", "split_original_amount", "split_activity_amount", "split_coupon_amount",
                F.col("split_total_amount").alias("split_payment_amount")))


TRADE_FLOW_COLUMNS = [
    "order_id", "user_id", "province_id", "order_date_id", "order_time", "payment_date_id",
    "payment_time", "finish_date_id", "finish_time", "original_total_amount",
    "activity_reduce_amount", "coupon_reduce_amount", "total_amount", "payment_amount", "part_dt",
]


def _first_payments(payments: DataFrame, day: _dt.date) -> DataFrame:
    """Per order, its earliest successful callback up to ``day`` and that payment's amount."""
    pays = payments.where((F.col("payment_status") == PAYMENT_SUCCESS)
                          & (F.col("callback_time") < local_midnight_after(day)))
    return pays.groupBy("order_id").agg(
        F.min("callback_time").alias("payment_time"),
        F.min_by("total_amount", F.struct("callback_time", "id")).alias("payment_amount"))


def _first_finishes(status_log: DataFrame, day: _dt.date) -> DataFrame:
    done = status_log.where((F.col("order_status") == ORDER_FINISHED)
                            & (F.col("create_time") < local_midnight_after(day)))
    return done.groupBy("order_id").agg(F.min("create_time").alias("finish_time"))


def _trade_flow_rows(orders: DataFrame, first_pay: DataFrame, first_finish: DataFrame) -> DataFrame:
    return (orders.join(first_pay, "order_id", "left").join(first_finish, "order_id", "left")
            .select(
                "order_id", "user_id", "province_id",
                F.to_date("order_time").alias("order_date_id"), "order_time",
                F.to_date("payment_time").alias("payment_date_id"), "payment_time",
                F.to_date("finish_time").alias("finish_date_id"), "finish_time",
                "original_total_amount",
                money_or_zero("activity_reduce_amount").alias("activity_reduce_amount"),
                money_or_zero("coupon_reduce_amount").alias("coupon_reduce_amount"),
                "total_amount",
                money_or_zero("payment_amount").alias("payment_amount"),
                F.coalesce(F.to_date("finish_time"), F.lit(OPEN_END)).alias("part_dt")))


def _order_headers(orders: DataFrame, day: _dt.date) -> DataFrame:
    kept = orders.where(F.col("create_time") < local_midnight_after(day))
    return one_per_key(kept.select(
        F.col("id").alias("order_id"), "user_id", "province_id",
        F.col("create_time").alias("order_time"), "original_total_amount",
        "activity_reduce_amount", "coupon_reduce_amount", "total_amount"), ["order_id"])


def trade_flow(orders: DataFrame, payments: DataFrame, status_log: DataFrame,
               day: _dt.date) -> DataFrame:
    """Accumulating order fact as of ``day``: order, first successful payment and first finish.

    Inputs are expected cut to extracts ``dt <= day``; events after ``day`` never count.
    Unfinished orders carry ``part_dt = 9999-12-31``.
    """
    return _trade_flow_rows(_order_headers(orders, day), _first_payments(payments, day),
                            _first_finishes(status_log, day))


# ---------------------------------------------------------------------------------------------
# Carts and favourites


def cart_adds(cart: DataFrame) -> DataFrame:
    """Cart-addition fact, one row per cart id, dated by creation day; user text as given."""
    return one_per_key(cart.select("id", "user_id", "sku_id", "create_time", "sku_num"), ["id"]).select(
        "id", "user_id", "sku_id", F.to_date("create_time").alias("date_id"), "create_time",
        "sku_num")


def cart_snapshot(cart: DataFrame, day: _dt.date) -> DataFrame:
    """Cart rows not yet ordered (``is_ordered`` exactly '0') among extracts up to ``day``."""
    kept = cart.where((F.col("dt") <= F.lit(day)) & (F.col("is_ordered") == "0"))
    return one_per_key(kept.select("id", "user_id", "sku_id", "sku_name", "sku_num", "create_time"),
                       ["id"])


def favor_adds(favor: DataFrame) -> DataFrame:
    """Favourite-addition fact, one row per favourite id, cancelled ones kept."""
    return one_per_key(favor.select("id", "user_id", "sku_id", "create_time"), ["id"]).select(
        "id", "user_id", "sku_id", F.to_date("create_time").alias("date_id"), "create_time")


def coupon_uses(coupon_use: DataFrame) -> DataFrame:
    """Coupons used in payment: rows with a use time, dated by it."""
    used = one_per_key(coupon_use, ["id"]).where(F.col("used_time").isNotNull())
    return used.select("id", "coupon_id", "user_id", "order_id",
                       F.col("used_time").alias("payment_time"),
                       F.to_date("used_time").alias("date_id"))


# ---------------------------------------------------------------------------------------------
# App log


def distinct_log(log: DataFrame) -> DataFrame:
    """The app log with exact repeated rows counted once."""
    return distinct_rows(log)


PAGE_VIEW_COLUMNS = [
    "province_id", "brand", "channel", "model", "mid_id", "operate_system", "session_id",
    "user_id", "version_code", "page_id", "last_page_id", "page_item", "page_item_type",
    "from_pos_id", "from_pos_seq", "refer_id", "during_time", "view_time", "date_id",
]


def _device_fields():
    return [
        F.col("common.ar").alias("province_id"), F.col("common.ba").alias("brand"),
        F.col("common.ch").alias("channel"), F.col("common.md").alias("model"),
        F.col("common.mid").alias("mid_id"), F.col("common.os").alias("operate_system"),
        F.col("common.sid").alias("session_id"), F.col("common.uid").alias("user_id"),
        F.col("common.vc").alias("version_code"),
    ]


def page_views(log: DataFrame, dedupe: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Flatten the nested log into page views with GMT+8 local view time and day.

    Exact repeated rows count once. Consumers that only count distinct devices or users may
    pass ``dedupe=False`` and skip the full-row shuffle: repeats cannot change their result.
    Columns of the log named in ``also`` come first.
    """
    views = log.where(F.col("page").isNotNull())
    views = distinct_log(views) if dedupe else views
    view_time = local_time_from_epoch_ms("ts")
    return views.select(
        *also, *_device_fields(),
        F.col("page.page_id").alias("page_id"), F.col("page.last_page_id").alias("last_page_id"),
        F.col("page.item").alias("page_item"), F.col("page.item_type").alias("page_item_type"),
        F.col("page.from_pos_id").alias("from_pos_id"),
        F.col("page.from_pos_seq").alias("from_pos_seq"), F.col("page.refer_id").alias("refer_id"),
        F.col("page.during_time").alias("during_time"),
        view_time.alias("view_time"), F.to_date(view_time).alias("date_id"))


def user_registrations(users: DataFrame, log: DataFrame) -> DataFrame:
    """Every user with the device, channel and province of their register page views."""
    accounts = users.groupBy("id").agg(F.min("create_time").alias("create_time"))
    registers = distinct_log(log.where((F.col("page.page_id") == "register")
                                       & F.col("common.uid").isNotNull()))
    registers = registers.select(
        F.col("common.uid").alias("uid"), F.col("common.ch").alias("channel"),
        F.col("common.ar").alias("province_id"), F.col("common.vc").alias("version_code"),
        F.col("common.mid").alias("mid_id"), F.col("common.ba").alias("brand"),
        F.col("common.md").alias("model"), F.col("common.os").alias("operate_system"))
    joined = accounts.join(registers, accounts["id"].cast("string") == registers["uid"], "left")
    return joined.select(
        F.col("id").alias("user_id"), F.to_date("create_time").alias("date_id"), "create_time",
        "channel", "province_id", "version_code", "mid_id", "brand", "model", "operate_system")


def user_logins(log: DataFrame) -> DataFrame:
    """One login per session and local day: its earliest page view that carries a user id.

    Ties on time go to the smaller user text, then the smaller page id. Selected with an
    aggregation (combined map-side), so a long session is not sorted in one task.
    """
    views = log.where(F.col("page").isNotNull() & F.col("common.uid").isNotNull()
                      & ~F.col("common.uid").rlike(r"^\s*\z"))
    local = local_time_from_epoch_ms("ts")
    views = views.select(
        F.col("common.sid").alias("session_id"), F.to_date(local).alias("date_id"),
        F.struct(F.col("ts"), F.col("common.uid").alias("uid"),
                 F.col("page.page_id").alias("page_id")).alias("_order"),
        F.struct(F.col("common.uid").alias("user_id"), local.alias("login_time"),
                 F.col("common.ch").alias("channel"), F.col("common.ar").alias("province_id"),
                 F.col("common.vc").alias("version_code"), F.col("common.mid").alias("mid_id"),
                 F.col("common.ba").alias("brand"), F.col("common.md").alias("model"),
                 F.col("common.os").alias("operate_system")).alias("_login"))
    first = views.groupBy("session_id", "date_id").agg(F.min_by("_login", "_order").alias("_first"))
    return first.select("session_id", "date_id", "_first.*")
