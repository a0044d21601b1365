"""Daily (``_1d``), rolling (``_nd``) and to-date (``_td``) summaries.

Aggregations run before any lookup join, so the join sees one row per group instead of one per
event, and every aggregate is combined map-side before its shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numbers import sum_money
from martlake.functions.timecols import local_midnight_after
from martlake.operators.dedupe import latest_per_key
from martlake.operators.rolling import range_sums
from martlake.operators.totals import totals

SKU_FIELDS = ["sku_name", "spu_id", "category3_id", "tm_id"]


def sku_lookup(skus: DataFrame) -> DataFrame:
    """One row per SKU id from the latest catalogue extract that lists it."""
    latest = latest_per_key(skus.select("id", "dt", "operate_time", "create_time", *SKU_FIELDS),
                            ["id"], ["dt", "operate_time", "create_time"])
    return latest.select(F.col("id").alias("sku_id"), *SKU_FIELDS)


def _order_amounts(prefix: str = "", suffix: str = "_1d"):
    return [
        sum_money("split_original_amount").alias(f"order_original_amount{suffix}"),
        sum_money("split_activity_amount").alias(f"activity_reduce_amount{suffix}"),
        sum_money("split_coupon_amount").alias(f"coupon_reduce_amount{suffix}"),
        sum_money("split_total_amount").alias(f"order_total_amount{suffix}"),
    ]


def user_sku_order_1d(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Per day, user and SKU: order lines, units and the four amounts, with SKU keys."""
    daily = lines.groupBy("date_id", "user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("order_count_1d"), F.sum("sku_num").alias("order_num_1d"),
        *_order_amounts())
    return daily.join(sku_lookup(skus), "sku_id", "left").select(
        "date_id", "user_id", "sku_id", *SKU_FIELDS, "order_count_1d", "order_num_1d",
        "order_original_amount_1d", "activity_reduce_amount_1d", "coupon_reduce_amount_1d",
        "order_total_amount_1d")


def user_order_1d(lines: DataFrame) -> DataFrame:
    """Per day and user: distinct orders, units and the four amounts."""
    return lines.groupBy("date_id", "user_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"), *_order_amounts())


def user_cart_add_1d(carts: DataFrame) -> DataFrame:
    """Per day and user text (untrimmed): cart additions and units."""
    return carts.groupBy("date_id", "user_id").agg(
        F.count(F.lit(1)).alias("cart_add_count_1d"), F.sum("sku_num").alias("cart_add_num_1d"))


def user_payment_1d(pay_lines: DataFrame) -> DataFrame:
    """Per callback day and paying user: distinct paid orders, units and amount."""
    return (pay_lines.where(F.col("date_id").isNotNull())
            .groupBy("date_id", "user_id").agg(
                F.count_distinct("order_id").alias("payment_count_1d"),
                F.sum("sku_num").alias("payment_num_1d"),
                sum_money("split_payment_amount").alias("payment_amount_1d")))


def province_order_1d(lines: DataFrame) -> DataFrame:
    """Per day and province: distinct orders and the four amounts."""
    return lines.groupBy("date_id", "province_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"), *_order_amounts())


def sku_favor_add_1d(favors: DataFrame, skus: DataFrame) -> DataFrame:
    """Per day and SKU: favourites added, with SKU keys."""
    daily = favors.groupBy("date_id", "sku_id").agg(F.count(F.lit(1)).alias("favor_add_count_1d"))
    return daily.join(sku_lookup(skus), "sku_id", "left").select(
        "date_id", "sku_id", *SKU_FIELDS, "favor_add_count_1d")


def user_coupon_used_1d(uses: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per day, user and coupon: uses, with coupon name, type and rule text."""
    daily = uses.groupBy("date_id", "user_id", "coupon_id").agg(
        F.count(F.lit(1)).alias("used_count_1d"))
    names = coupons.select(F.col("id").alias("coupon_id"), "coupon_name", "coupon_type_code",
                           "coupon_type_name", "benefit_rule")
    return daily.join(names, "coupon_id", "left").select(
        "date_id", "user_id", "coupon_id", "coupon_name", "coupon_type_code", "coupon_type_name",
        "benefit_rule", "used_count_1d")


SESSION_KEYS = ["date_id", "session_id", "mid_id", "brand", "model", "operate_system",
                "version_code", "channel"]


def session_page_view_1d(views: DataFrame) -> DataFrame:
    """Per local day and session (with device, version, channel): dwell time and pages."""
    return views.groupBy(*SESSION_KEYS).agg(
        F.sum(F.coalesce("during_time", F.lit(0))).alias("during_time_1d"),
        F.count(F.lit(1)).alias("page_count_1d"))


VISITOR_KEYS = ["date_id", "mid_id", "brand", "model", "operate_system", "page_id"]


def visitor_page_view_1d(views: DataFrame) -> DataFrame:
    """Per local day, device and page: dwell time and views."""
    return views.groupBy(*VISITOR_KEYS).agg(
        F.sum(F.coalesce("during_time", F.lit(0))).alias("during_time_1d"),
        F.count(F.lit(1)).alias("view_count_1d"))


def user_sku_order_nd(user_sku_1d: DataFrame, day: _dt.date) -> DataFrame:
    """Per user and SKU: the six order measures over the last 7 and 30 days up to ``day``.

    SKU keys depend only on the SKU id, so they ride along as group keys instead of a re-join.
    """
    measures = {
        "order_count_1d": "order_count", "order_num_1d": "order_num",
        "order_original_amount_1d": "order_original_amount",
        "activity_reduce_amount_1d": "activity_reduce_amount",
        "coupon_reduce_amount_1d": "coupon_reduce_amount",
        "order_total_amount_1d": "order_total_amount",
    }
    return range_sums(user_sku_1d, ["user_id", "sku_id", *SKU_FIELDS], "date_id", day, measures)


def province_order_nd(province_1d: DataFrame, day: _dt.date) -> DataFrame:
    """Per province: orders and the four amounts over the last 7 and 30 days up to ``day``."""
    measures = {
        "order_count_1d": "order_count",
        "order_original_amount_1d": "order_original_amount",
        "activity_reduce_amount_1d": "activity_reduce_amount",
        "coupon_reduce_amount_1d": "coupon_reduce_amount",
        "order_total_amount_1d": "order_total_amount",
    }
    return range_sums(province_1d, ["province_id"], "date_id", day, measures)


# Daily measures of a user's orders and their names to date.
ORDER_TOTALS = {
    "order_count_1d": "order_count_td", "order_num_1d": "order_num_td",
    "order_original_amount_1d": "original_amount_td",
    "activity_reduce_amount_1d": "activity_reduce_amount_td",
    "coupon_reduce_amount_1d": "coupon_reduce_amount_td",
    "order_total_amount_1d": "total_amount_td"}


def user_order_td(user_1d: DataFrame, day: _dt.date) -> DataFrame:
    """Per user: first and last order day, lifetime orders, units and amounts up to ``day``."""
    return order_td(totals(user_1d.where(F.col("date_id") <= F.lit(day)), "user_id", "date_id",
                           list(ORDER_TOTALS)))


_ORDER_TD = {"first_day": "order_date_first", "last_day": "order_date_last", **ORDER_TOTALS}


def order_td(rows: DataFrame) -> DataFrame:
    """Name the totals of :data:`ORDER_TOTALS` as the to-date summary does."""
    return rows.withColumnsRenamed(_ORDER_TD)


def order_totals(td: DataFrame) -> DataFrame:
    """The totals of a to-date summary, named as :func:`order_td` takes them."""
    return td.withColumnsRenamed({new: old for old, new in _ORDER_TD.items()})


def registrations(users: DataFrame, day: _dt.date) -> DataFrame:
    """Users registered up to ``day`` with their registration day."""
    return (users.where((F.col("dt") <= F.lit(day))
                        & (F.col("create_time") < local_midnight_after(day)))
            .groupBy("id").agg(F.to_date(F.min("create_time")).alias("login_date_first")))


def login_days(logins: DataFrame) -> DataFrame:
    """Logins as rows that :func:`martlake.operators.totals.totals` adds up."""
    return logins.select("user_id", "date_id", F.lit(1).cast("bigint").alias("login_count"))


def login_td(registered: DataFrame, login_totals: DataFrame) -> DataFrame:
    """Per registered user: registration day, last login day and login count.

    A user who never logged in counts one login on the registration day.
    """
    joined = registered.join(login_totals, F.col("id").cast("string") == F.col("user_id"), "left")
    return joined.select(
        F.col("id").alias("user_id"), "login_date_first",
        F.coalesce("last_day", "login_date_first").alias("login_date_last"),
        F.coalesce("login_count", F.lit(1).cast("bigint")).alias("login_count_td"))


def user_login_td(users: DataFrame, logins: DataFrame, day: _dt.date) -> DataFrame:
    """:func:`login_td` as of ``day``."""
    seen = login_days(logins.where(F.col("date_id") <= F.lit(day)))
    return login_td(registrations(users, day), totals(seen, "user_id", "date_id", ["login_count"]))


def daily_visitor_estimate(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct devices and users per local day and channel (HLL sketches).

    Sketches merge map-side, so a channel or a kiosk device holding a large share of the log
    costs no more than any other. Small groups stay in the sketch's exact list mode; large ones
    use 2^14 buckets (relative standard error about 0.8 %).
    """
    def estimate(column: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("bigint")

    return views.groupBy("date_id", "channel").agg(
        estimate("mid_id").alias("device_estimate"), estimate("user_id").alias("user_estimate"))


def user_login_td_pair(users: DataFrame, logins: DataFrame,
                       day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """:func:`user_login_td` as of ``day`` and as of the day before, from one pass.

    One aggregation per source computes both days' values, and both results derive from the
    same joined frame, so the user extract and the logins are each scanned and shuffled once.
    """
    prev = day - _dt.timedelta(days=1)
    registered = users.where(F.col("dt") <= F.lit(day)).groupBy("id").agg(
        F.min(F.when(F.col("create_time") < local_midnight_after(day), F.col("create_time")))
        .alias("_reg"),
        F.min(F.when((F.col("dt") <= F.lit(prev))
                     & (F.col("create_time") < local_midnight_after(prev)), F.col("create_time")))
        .alias("_reg_prev"))
    on_or_before_prev = F.col("date_id") <= F.lit(prev)
    seen = logins.where(F.col("date_id") <= F.lit(day)).groupBy("user_id").agg(
        F.max("date_id").alias("_last"), F.count(F.lit(1)).alias("_count"),
        F.max(F.when(on_or_before_prev, F.col("date_id"))).alias("_last_prev"),
        F.count_if(on_or_before_prev).alias("_count_prev"))
    joined = registered.join(seen, registered["id"].cast("string") == seen["user_id"], "left")

    def as_of(reg: str, last: str, count: str) -> DataFrame:
        first = F.to_date(F.col(reg))
        logins_seen = F.when(F.col(count) > 0, F.col(count))
        return joined.where(F.col(reg).isNotNull()).select(
            F.col("id").alias("user_id"), first.alias("login_date_first"),
            F.coalesce(F.col(last), first).alias("login_date_last"),
            F.coalesce(logins_seen, F.lit(1).cast("bigint")).alias("login_count_td"))

    return as_of("_reg", "_last", "_count"), as_of("_reg_prev", "_last_prev", "_count_prev")
