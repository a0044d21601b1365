"""Order analyses across tables: reconciliation, attribution, promotion costs, category sales."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.numbers import MONEY, ratio_half_up, sum_money
from martlake.functions.timecols import hour_start
from martlake.operators.dedupe import one_per_key
from martlake.operators.rolling import HORIZONS
from martlake.plans.warehouse.facts import successful_payments


def reconcile(orders: DataFrame, detail: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose header, lines and successful payments do not agree.

    Each table is summed up per order before they meet, so no order's lines meet its payments.
    """
    def amounts(rows: DataFrame, order: str, amount: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(order).alias("order_id")).agg(
            sum_money(amount).alias(name), F.count(F.lit(1)).alias("n"))

    header = amounts(one_per_key(orders.select("id", "total_amount"), ["id"]), "id",
                     "total_amount", "header_amount")
    lines = amounts(one_per_key(detail.select("id", "order_id", "split_total_amount"), ["id"]),
                    "order_id", "split_total_amount", "line_amount")
    paid = amounts(successful_payments(payments), "order_id", "total_amount", "paid_amount") \
        .withColumnRenamed("n", "payment_count")
    both = header.drop("n").unionByName(lines.drop("n"), allowMissingColumns=True) \
        .unionByName(paid, allowMissingColumns=True)
    figures = both.groupBy("order_id").agg(
        *(F.max(c).alias(c) for c in ("header_amount", "line_amount", "paid_amount")),
        F.coalesce(F.max("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"))
    agrees = (F.col("header_amount") == F.col("line_amount")) \
        & (F.col("paid_amount").isNull() | (F.col("paid_amount") == F.col("header_amount")))
    return figures.where(~F.coalesce(agrees, F.lit(False)))


def _nulls_last(*columns: str) -> list[Column]:
    """Fields of a struct that sorts by ``columns`` with nulls after every value."""
    return [field for c in columns for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]


def attribute_to_views(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Every order with the page view its buyer last had at or before ordering.

    Views and orders meet within a buyer's hour; the last view of earlier hours comes from one row
    per buyer and hour. So even a buyer with a large share of the log is spread over many tasks.
    Of several views at the latest time, the least session, channel and page id wins.
    """
    touch = F.struct(F.col("view_time").alias("touch_time"),
                     *_nulls_last("session_id", "channel", "page_id"))
    views = views.where(F.col("user_id").isNotNull()).groupBy("user_id", "view_time").agg(
        F.min(touch).alias("touch"))
    orders = one_per_key(orders.select("id", "user_id", "create_time", "total_amount"), ["id"])
    order = F.struct(F.col("id").alias("order_id"), "user_id", F.col("create_time").alias("order_time"),
                     "total_amount")
    events = views.select(F.col("user_id").alias("who"), F.col("view_time").alias("time"), "touch") \
        .unionByName(orders.select(F.col("user_id").cast("string").alias("who"),
                                   F.col("create_time").alias("time"), order.alias("order")),
                     allowMissingColumns=True).withColumn("hour", hour_start("time"))
    hours = events.groupBy("who", "hour").agg(F.max("touch").alias("last"))
    before = Window.partitionBy("who").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("who", "hour", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    # Views at the time of the order itself count, whichever row comes first.
    until = Window.partitionBy("who", "hour").orderBy("time") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("within", F.last("touch", ignorenulls=True).over(until)) \
        .where(F.col("order").isNotNull())
    return placed.join(hours, ["who", "hour"], "left").select(
        "order.*", F.coalesce("within", "earlier").alias("touch")).select(
        "order_id", "user_id", "order_time", "total_amount", "touch.touch_time",
        "touch.session_id", "touch.channel", "touch.page_id")


def promotion_costs(lines: DataFrame, line_activities: DataFrame, line_coupons: DataFrame,
                    activities: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per promotion and per coupon: orders, buyers, sales and the share given away."""
    def kind(uses: DataFrame, infos: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        promo = [F.lit(name).alias("promo_kind"), F.col(f"{name}_id").alias("promo_id")]
        carried = uses.where(F.col(f"{name}_id").isNotNull()).select(
            F.col("order_detail_id").alias("id"), *promo)
        names = infos.select(promo[0], F.col("id").alias("promo_id"),
                             F.col(f"{name}_name").alias("promo_name"))
        return carried.distinct(), names.distinct()

    activity, activity_names = kind(line_activities, activities, "activity")
    coupon, coupon_names = kind(line_coupons, coupons, "coupon")
    given = F.when(F.col("promo_kind") == "activity", F.col("split_activity_amount")) \
        .otherwise(F.col("split_coupon_amount"))
    costs = lines.join(activity.unionByName(coupon), "id").groupBy("promo_kind", "promo_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("user_count"),
        sum_money("split_original_amount").alias("original_amount"),
        sum_money(given).alias("reduce_amount"))
    return costs.join(activity_names.unionByName(coupon_names), ["promo_kind", "promo_id"], "left") \
        .select("promo_kind", "promo_id", "promo_name", "order_count", "user_count",
                "original_amount", "reduce_amount",
                ratio_half_up("reduce_amount", "original_amount", 4, scale=2)
                .cast("decimal(16,4)").alias("reduce_rate"))


def category_sales(lines: DataFrame, products: DataFrame, day: _dt.date) -> DataFrame:
    """Sales per category of each level over every horizon up to ``day``.

    Lines are summed up per category and order first, with one sum for every horizon. Lines of
    unknown products or broken category chains form a category of their own, without id.
    """
    first = {n: F.lit(day - _dt.timedelta(days=n - 1)) for n in HORIZONS}
    levels = F.array(*(F.struct(
        F.lit(n).alias("category_level"), F.col(f"category{n}_id").alias("category_id"),
        F.col(f"category{n}_name").alias("category_name")) for n in (1, 2, 3)))
    known = products.select(F.col("id").alias("sku_id"), F.inline(levels))
    unknown = F.array(*(F.struct(F.lit(n).alias("category_level")) for n in (1, 2, 3)))
    recent = lines.where((F.col("date_id") >= first[max(HORIZONS)])
                         & (F.col("date_id") <= F.lit(day)))
    spread = recent.select("sku_id", "order_id", "user_id", "date_id", "sku_num",
                           "split_total_amount", F.inline(unknown)) \
        .join(known, ["sku_id", "category_level"], "left")

    def inside(n: int, column: str) -> Column:
        return F.when(F.col("date_id") >= first[n], F.col(column))

    sums = F.array(*(F.struct(
        F.lit(n).alias("recent_days"), F.count(inside(n, "date_id")).alias("lines"),
        F.sum(inside(n, "sku_num")).alias("order_num"),
        F.sum(inside(n, "split_total_amount")).alias("total_amount")) for n in HORIZONS))
    by_order = spread.groupBy("category_level", "category_id", "order_id", "user_id").agg(
        F.max("category_name").alias("category_name"), sums.alias("sums"))
    return by_order.select("*", F.inline("sums")).where("lines > 0") \
        .groupBy("recent_days", "category_level", "category_id").agg(
            F.max("category_name").alias("category_name"), F.count("order_id").alias("order_count"),
            F.count_distinct("user_id").alias("user_count"), F.sum("order_num").alias("order_num"),
            F.sum("total_amount").cast(MONEY).alias("total_amount")) \
        .select(F.lit(day).alias("dt"), "recent_days", "category_level", "category_id",
                "category_name", "order_count", "user_count", "order_num", "total_amount")
