"""Hourly SKU activity and conversion for one extract day.

Rows are chosen by the extract day (``dt = X``), never by their own times. Distinct user counts
are computed in two aggregation steps (per SKU-hour-kind-user, then per SKU-hour) so Spark
never expands rows once per distinct aggregate and every step combines map-side. A hot SKU
(one SKU on a large share of lines) is spread over hours and users before the second step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from martlake.functions.numbers import MONEY, RATE, ratio_half_up
from martlake.functions.timecols import hour_start
from martlake.operators.dedupe import latest_per_key, one_per_key
from martlake.plans.codes import ORDER_CREATED


def _on_day(df: DataFrame, day: _dt.date | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == F.lit(day))


def favor_log(favor: DataFrame, day: _dt.date | None) -> DataFrame:
    """Active favourites (``is_cancel`` exactly '0') of extract ``day`` (all days if None)."""
    rows = _on_day(favor, day).where(F.col("is_cancel") == "0")
    return one_per_key(rows.select("id", "user_id", "sku_id", "spu_id", "create_time"), ["id"])


def cart_log(cart: DataFrame, day: _dt.date | None) -> DataFrame:
    """Cart additions of extract ``day``; the user stays text as given."""
    return one_per_key(_on_day(cart, day).select("id", "user_id", "sku_id", "sku_num",
                                                 "create_time"), ["id"])


def paid_detail(detail: DataFrame, orders: DataFrame, day: _dt.date | None,
                status: str = ORDER_CREATED) -> DataFrame:
    """Lines of extract ``day`` whose order (any extract) is in ``status`` (counted as paid).

    Time is the order's creation time.
    """
    lines = one_per_key(_on_day(detail, day).select(
        "id", "order_id", "sku_id", "sku_num", "order_price", "split_total_amount"), ["id"])
    heads = one_per_key(orders.where(F.col("order_status") == status).select(
        F.col("id").alias("order_id"), "user_id", F.col("create_time").alias("order_time")),
        ["order_id"])
    return lines.join(heads, "order_id", "inner").select(
        "id", "order_id", "user_id", "sku_id", "sku_num", "order_price",
        F.col("split_total_amount").alias("pay_amount"), F.col("order_time").alias("create_time"))


def cart_user_number(user_text: Column) -> Column:
    """Cart user text as a number: trimmed, optional sign and digits fitting a bigint; else null."""
    trimmed = F.trim(user_text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast(LongType()))


def implied_views(favors: DataFrame, carts: DataFrame, paid: DataFrame,
                  earliest: bool = False) -> DataFrame:
    """Every favourite, cart addition and paid line counts as one view.

    By default each distinct (user, sku, time) is a view; with ``earliest`` only the first
    time per user and SKU counts (one view per user and SKU).
    """
    rows = (favors.select("user_id", "sku_id", F.col("create_time").alias("view_time"))
            .unionByName(carts.select(cart_user_number(F.col("user_id")).alias("user_id"), "sku_id",
                                      F.col("create_time").alias("view_time")))
            .unionByName(paid.select("user_id", "sku_id", F.col("create_time").alias("view_time"))))
    if earliest:
        rows = rows.groupBy("user_id", "sku_id").agg(F.min("view_time").alias("view_time"))
    return rows.distinct().withColumn("pv", F.lit(1))


def _activity_rows(favors: DataFrame, carts: DataFrame, paid: DataFrame) -> DataFrame:
    """Tagged union of the three inputs: kind, user identity (text), sku, hour, measures."""
    zero_money = F.lit(0).cast(MONEY)
    return (favors.select(F.lit("favor").alias("kind"), F.col("user_id").cast("string").alias("who"),
                          "sku_id", hour_start("create_time").alias("hour_dt"),
                          F.lit(0).cast("bigint").alias("units"), zero_money.alias("amount"))
            .unionByName(carts.select(F.lit("cart").alias("kind"), F.col("user_id").alias("who"),
                                      "sku_id", hour_start("create_time").alias("hour_dt"),
                                      F.col("sku_num").alias("units"), zero_money.alias("amount")))
            .unionByName(paid.select(F.lit("pay").alias("kind"),
                                     F.col("user_id").cast("string").alias("who"), "sku_id",
                                     hour_start("create_time").alias("hour_dt"),
                                     F.col("sku_num").alias("units"),
                                     F.col("pay_amount").alias("amount"))))


def _per_user(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "kind", "who").agg(
        F.count(F.lit(1)).alias("rows_"), F.sum("units").alias("units"),
        F.sum("amount").alias("amount"))


def _per_group(per_user: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    def users(kind: str) -> Column:
        return F.count_if((F.col("kind") == kind) & F.col("who").isNotNull())

    def total(kind: str, column: str, dtype) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))),
                          F.lit(0)).cast(dtype)

    return per_user.groupBy(*keys).agg(
        users("favor").alias("favor_uc"), users("cart").alias("cart_uc"),
        total("cart", "units", "bigint").alias("cart_num"), users("pay").alias("pay_uc"),
        total("pay", "units", "bigint").alias("pay_num"),
        total("pay", "amount", MONEY).alias("pay_amt"), *more)


def product_hour(favors: DataFrame, carts: DataFrame, paid: DataFrame) -> DataFrame:
    """Per SKU and hour: distinct users who favourited, carted, paid; units and amount."""
    keys = ["sku_id", "hour_dt"]
    return _per_group(_per_user(_activity_rows(favors, carts, paid), keys), keys)


def view_hour(views: DataFrame) -> DataFrame:
    """Per SKU and hour: distinct viewers and implied views."""
    return views.groupBy("sku_id", hour_start("view_time").alias("hour_dt")).agg(
        F.count_distinct("user_id").alias("view_uc"), F.count(F.lit(1)).alias("view_pv"))


def sku_catalogue(skus: DataFrame) -> DataFrame:
    """One row per SKU id (latest extract): family, category, brand and price."""
    latest = latest_per_key(
        skus.select("id", "dt", "operate_time", "spu_id", "category3_id", "tm_id", "price"),
        ["id"], ["dt", "operate_time"])
    return latest.select(F.col("id").alias("sku_id"), "spu_id", "category3_id", "tm_id", "price")


CONVERSION_COLUMNS = ["sku_id", "spu_id", "hour_dt", "favor_uc", "cart_uc", "cart_num", "pay_uc",
                      "pay_num", "pay_amt", "view_uc", "view_pv", "pay_rate"]


def conversion(product: DataFrame, views_by_hour: DataFrame, skus: DataFrame) -> DataFrame:
    """Hourly SKU activity with family, views and pay rate (payers / viewers, 4 places)."""
    families = sku_catalogue(skus).select("sku_id", "spu_id")
    joined = (product.join(views_by_hour, ["sku_id", "hour_dt"], "left")
              .join(families, "sku_id", "left"))
    view_uc = F.coalesce("view_uc", F.lit(0).cast("bigint"))
    return joined.select(
        "sku_id", "spu_id", "hour_dt", "favor_uc", "cart_uc", "cart_num", "pay_uc", "pay_num",
        "pay_amt", view_uc.alias("view_uc"),
        F.coalesce("view_pv", F.lit(0).cast("bigint")).alias("view_pv"),
        ratio_half_up(F.col("pay_uc"), view_uc, 4, result_type=RATE).alias("pay_rate"))


# Price bands by catalogue price, upper edges inclusive: (name, lower exclusive, upper inclusive).
PRICE_BANDS = [
    ("P1_0-50", None, 50),
    ("P2_51-100", 50, 100),
    ("P3_101-200", 100, 200),
    ("P4_201-500", 200, 500),
    ("P5_501+", 500, None),
]


def price_band_of(price: Column, bands=PRICE_BANDS) -> Column:
    expr = None
    for name, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (price > F.lit(low))
        if high is not None:
            cond = cond & (price <= F.lit(high))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(price.isNotNull(), expr)


def price_band(conv: DataFrame, skus: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Per price band (all bands always): units and amount paid, catalogue SKUs, amount share."""
    catalogue = sku_catalogue(skus).select("sku_id", price_band_of(F.col("price"), bands)
                                           .alias("price_band"))
    catalogue = catalogue.where(F.col("price_band").isNotNull())
    sold = conv.groupBy("sku_id").agg(F.sum("pay_num").alias("n"), F.sum("pay_amt").alias("a"))
    per_band = catalogue.join(sold, "sku_id", "left").groupBy("price_band").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pay_num"),
        F.coalesce(F.sum("a"), F.lit(0)).cast(MONEY).alias("pay_amt"),
        F.count_distinct("sku_id").alias("sku_count"))
    names = conv.sparkSession.createDataFrame([(b[0],) for b in bands], "price_band string")
    full = names.join(per_band, "price_band", "left").select(
        "price_band", F.coalesce("pay_num", F.lit(0).cast("bigint")).alias("pay_num"),
        F.coalesce("pay_amt", F.lit(0).cast(MONEY)).alias("pay_amt"),
        F.coalesce("sku_count", F.lit(0).cast("bigint")).alias("sku_count"))
    total = full.agg(F.sum("pay_amt").alias("_total"))
    return full.crossJoin(total).select(
        "price_band", "pay_num", "pay_amt", "sku_count",
        ratio_half_up("pay_amt", "_total", 4, scale=2, result_type=RATE).alias("amt_ratio"))


# Histogram buckets over SKU-hour rows: (name, lower inclusive) in ascending order.
UNIT_BUCKETS = [("0", 0), ("1", 1), ("2", 2), ("3+", 3)]
AMOUNT_BUCKETS = [("0-99", 0), ("100-299", 100), ("300-599", 300), ("600+", 600)]


def _bucket(value: Column, buckets) -> Column:
    expr = F.lit(buckets[0][0])
    for name, low in buckets[1:]:
        expr = F.when(value >= F.lit(low), F.lit(name)).otherwise(expr)
    return expr


def order_interval(conv: DataFrame, unit_buckets=UNIT_BUCKETS,
                   amount_buckets=AMOUNT_BUCKETS) -> DataFrame:
    """Two histograms of SKU-hour rows (zeros included): by units paid and by amount paid.

    Buckets are (name, lower edge inclusive) in ascending order.
    """
    tagged = conv.select(F.explode(F.array(
        F.struct(F.lit("pay_num").alias("interval_type"),
                 _bucket(F.col("pay_num"), unit_buckets).alias("interval_name"),
                 F.col("pay_amt").alias("amt")),
        F.struct(F.lit("pay_amt").alias("interval_type"),
                 _bucket(F.col("pay_amt"), amount_buckets).alias("interval_name"),
                 F.col("pay_amt").alias("amt")))).alias("b"))
    return tagged.groupBy("b.interval_type", "b.interval_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("b.amt").cast(MONEY).alias("pay_amt"))


def headline(conv: DataFrame, views: DataFrame, day: _dt.date) -> DataFrame:
    """One row for the day: best pay rate, visitors, units and amount paid."""
    figures = conv.agg(
        F.max("pay_rate").alias("max_pay_rate"),
        F.coalesce(F.sum("pay_num"), F.lit(0)).cast("bigint").alias("pay_num"),
        F.coalesce(F.sum("pay_amt"), F.lit(0)).cast(MONEY).alias("pay_amt"))
    visitors = views.agg(F.count_distinct("user_id").alias("visitor_count"))
    return figures.crossJoin(visitors).select(
        F.lit(day).alias("ds"), "max_pay_rate", "visitor_count", "pay_num", "pay_amt")


def conversion_by_category(favors: DataFrame, carts: DataFrame, paid: DataFrame,
                           views: DataFrame, skus: DataFrame) -> DataFrame:
    """Hourly conversion per leaf category and brand; users recounted over the whole group."""
    rows = _activity_rows(favors, carts, paid).unionByName(views.select(
        F.lit("view").alias("kind"), F.col("user_id").cast("string").alias("who"), "sku_id",
        hour_start("view_time").alias("hour_dt"), F.lit(0).cast("bigint").alias("units"),
        F.lit(0).cast(MONEY).alias("amount")))
    keyed = rows.join(sku_catalogue(skus).select("sku_id", "category3_id", "tm_id"), "sku_id",
                      "left")
    keys = ["category3_id", "tm_id", "hour_dt"]
    per_user = _per_user(keyed, keys)
    seen = F.col("kind") == "view"
    groups = _per_group(
        per_user, keys, F.count_if(seen & F.col("who").isNotNull()).alias("view_uc"),
        F.coalesce(F.sum(F.when(seen, F.col("rows_"))), F.lit(0)).cast("bigint").alias("view_pv"))
    return groups.select(
        "*", ratio_half_up(F.col("pay_uc"), F.col("view_uc"), 4, result_type=RATE)
        .alias("pay_rate"))


TOP_BAND = "P5_501+"


def alerts(conv: DataFrame, bands_today: DataFrame, bands_yesterday: DataFrame, day: _dt.date,
           low_rate: str = "0.05", drop_factor: str = "0.8") -> DataFrame:
    """Low-conversion SKU-hours, and a top price band whose amount fell by more than 20 %."""
    low = conv.where(F.col("pay_rate").isNotNull()
                     & (F.col("pay_rate") < F.lit(low_rate).cast(DecimalType(38, 4)))).select(
        F.lit("low_conversion").alias("alert_type"), "sku_id", "hour_dt",
        F.col("pay_rate").cast(RATE).alias("metric"))
    today = bands_today.where(F.col("price_band") == TOP_BAND).select(F.col("pay_amt").alias("a"))
    before = bands_yesterday.where(F.col("price_band") == TOP_BAND).select(
        F.col("pay_amt").alias("b"))
    pair = today.crossJoin(before)
    drop = pair.where((F.col("b") > 0)
                      & (F.col("a") < F.col("b") * F.lit(drop_factor).cast(DecimalType(3, 2))))
    drop = drop.select(
        F.lit("top_band_drop").alias("alert_type"), F.lit(None).cast("bigint").alias("sku_id"),
        F.lit(None).cast("timestamp_ntz").alias("hour_dt"),
        ratio_half_up("a", "b", 4, scale=2, result_type=RATE).alias("metric"))
    return low.unionByName(drop).select(F.lit(day).alias("ds"), "alert_type", "sku_id", "hour_dt",
                                        "metric")
