"""Dimensions: products, users (masked, with history), calendar, provinces, coupons, promotions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.masking import mask_email, mask_name, mask_phone
from martlake.operators.dedupe import latest_per_key, one_per_key
from martlake.plans.codes import OPEN_END

# ---------------------------------------------------------------------------------------------
# Products

DIM_SKU_COLUMNS = ["id", "price", "sku_name", "sku_desc", "weight", "is_sale", "spu_id",
                   "category3_id", "tm_id", "create_time"]


def dim_sku(skus: DataFrame, day: _dt.date) -> DataFrame:
    """Catalogue snapshot of ``day``: one row per SKU, the latest-operated version winning."""
    snapshot = skus.where(F.col("dt") == F.lit(day)).select(*DIM_SKU_COLUMNS, "operate_time")
    latest = latest_per_key(snapshot, ["id"], ["operate_time", "create_time"])
    return latest.select(*DIM_SKU_COLUMNS)


def _on_day(lookup: DataFrame, day: _dt.date) -> DataFrame:
    return lookup.where(F.col("dt") == F.lit(day)) if "dt" in lookup.columns else lookup


def attribute_sets(values: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Per SKU, the sorted set of its attribute structs (aggregated before any join)."""
    return values.groupBy("sku_id").agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias(name))


def dim_sku_full(skus: DataFrame, spus: DataFrame, category3: DataFrame, category2: DataFrame,
                 category1: DataFrame, brands: DataFrame, attrs: DataFrame,
                 sale_attrs: DataFrame, day: _dt.date) -> DataFrame:
    """Product dimension with family, three category levels, brand and both attribute sets.

    Lookups are the extracts of ``day`` (when they carry ``dt``). The category chain is walked
    with left joins, so a broken link leaves the higher levels null; a SKU without attributes
    gets a null set, not an empty one. Attribute rows are aggregated per SKU before joining.
    """
    base = dim_sku(skus, day)
    spu = _on_day(spus, day).select(F.col("id").alias("spu_id"), "spu_name")
    c3 = _on_day(category3, day).select(F.col("id").alias("category3_id"),
                                        F.col("name").alias("category3_name"), "category2_id")
    c2 = _on_day(category2, day).select(F.col("id").alias("category2_id"),
                                        F.col("name").alias("category2_name"), "category1_id")
    c1 = _on_day(category1, day).select(F.col("id").alias("category1_id"),
                                        F.col("name").alias("category1_name"))
    tm = _on_day(brands, day).select(F.col("id").alias("tm_id"), "tm_name")
    attr = attribute_sets(_on_day(attrs, day),
                          ["attr_id", "value_id", "attr_name", "value_name"], "sku_attr_values")
    sale = attribute_sets(_on_day(sale_attrs, day),
                          ["sale_attr_id", "sale_attr_value_id", "sale_attr_name",
                           "sale_attr_value_name"], "sku_sale_attr_values")
    joined = (base.join(spu, "spu_id", "left").join(c3, "category3_id", "left")
              .join(c2, "category2_id", "left").join(c1, "category1_id", "left")
              .join(tm, "tm_id", "left")
              .join(attr, base["id"] == attr["sku_id"], "left").drop("sku_id")
              .join(sale, base["id"] == sale["sku_id"], "left").drop("sku_id"))
    return joined.select(
        "id", "price", "sku_name", "sku_desc", "weight", "is_sale", "spu_id", "spu_name",
        "category3_id", "category3_name", "category2_id", "category2_name", "category1_id",
        "category1_name", "tm_id", "tm_name", "sku_attr_values", "sku_sale_attr_values",
        "create_time")


# ---------------------------------------------------------------------------------------------
# Users

USER_COLUMNS = ["id", "name", "phone_num", "email", "user_level", "birthday", "gender",
                "create_time", "operate_time"]
USER_HISTORY = ("id bigint, name string, phone_num string, email string, user_level string, "
                "birthday date, gender string, create_time timestamp_ntz, "
                "operate_time timestamp_ntz, start_date date, end_date date")


def mask_users(users: DataFrame) -> DataFrame:
    """Masked profiles, one per distinct profile row: name, phone and email reduced or nulled."""
    return users.distinct().select(
        "id", mask_name("name").alias("name"), mask_phone("phone_num").alias("phone_num"),
        mask_email("email").alias("email"), "user_level", "birthday", "gender", "create_time",
        "operate_time", "dt")


def dim_user_first_load(users: DataFrame, day: _dt.date) -> DataFrame:
    """First load of the user history as of ``day``: each user's latest masked profile, open."""
    upto = users.where(F.col("dt") <= F.lit(day)).select(*USER_COLUMNS, "dt")
    latest = latest_per_key(upto, ["id"], ["dt", "operate_time"])
    return mask_users(latest).select(
        *USER_COLUMNS, F.lit(day).alias("start_date"), F.lit(OPEN_END).alias("end_date"))


def dim_user_history(users: DataFrame, start: _dt.date, day: _dt.date) -> DataFrame:
    """User history (type 2) from a first load at ``start`` and daily merges up to ``day``.

    Each day's latest version per user is compared with the previous version; an unchanged
    version keeps the open row, a changed one closes it the day before and opens a new row.
    Computed in one pass: versions per user are few (one per extract day), so the per-user
    window is small.
    """
    rows = users.where(F.col("dt") <= F.lit(day)).select(*USER_COLUMNS, "dt")
    rows = rows.withColumn("_effective", F.greatest(F.col("dt"), F.lit(start)))
    versions = latest_per_key(rows, ["id", "_effective"], ["dt", "operate_time"])
    masked = versions.select(
        "id", "_effective", mask_name("name").alias("name"),
        mask_phone("phone_num").alias("phone_num"), mask_email("email").alias("email"),
        "user_level", "birthday", "gender", "create_time", "operate_time")
    compared = F.struct(*USER_COLUMNS[1:])
    by_user = Window.partitionBy("id").orderBy("_effective")
    flagged = masked.withColumn("_changed", ~compared.eqNullSafe(F.lag(compared).over(by_user)))
    kept = flagged.where(F.coalesce(F.col("_changed"), F.lit(True)))
    return kept.select(
        *USER_COLUMNS, F.col("_effective").alias("start_date"),
        F.coalesce(F.date_sub(F.lead("_effective").over(by_user), 1), F.lit(OPEN_END))
        .alias("end_date"))


def user_history_merge(history: DataFrame, users_day: DataFrame,
                       day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Apply the user extract of ``day`` to a stored history.

    Returns ``(open_rows, closed_rows)``: every open row after the merge, and the rows closed
    the day before ``day``. The state before ``day`` is rebuilt from the stored history (open
    rows that started earlier, plus rows closed at ``day - 1``, which were open before), so
    running the same day twice gives the same two sets.
    """
    prev_day = day - _dt.timedelta(days=1)
    columns = [*USER_COLUMNS, "start_date", "end_date"]
    was_open = ((F.col("end_date") == F.lit(OPEN_END)) & (F.col("start_date") < F.lit(day))) \
        | (F.col("end_date") == F.lit(prev_day))
    before = history.where(was_open).select(*USER_COLUMNS, "start_date")

    rows = users_day.where(F.col("dt") == F.lit(day)).select(*USER_COLUMNS, "dt")
    latest = latest_per_key(rows, ["id"], ["dt", "operate_time"])
    incoming = mask_users(latest).drop("dt").select(
        *[F.col(c).alias(f"_new_{c}") for c in USER_COLUMNS])

    compared = F.struct(*[F.col(c) for c in USER_COLUMNS[1:]])
    incoming_struct = F.struct(*[F.col(f"_new_{c}").alias(c) for c in USER_COLUMNS[1:]])
    joined = before.join(incoming, before["id"] == incoming["_new_id"], "full_outer")
    changed = F.col("_new_id").isNotNull() & (
        F.col("id").isNull() | ~compared.eqNullSafe(incoming_struct))

    kept = joined.where(~changed).select(*USER_COLUMNS, "start_date",
                                         F.lit(OPEN_END).alias("end_date"))
    opened = joined.where(changed).select(
        *[F.col(f"_new_{c}").alias(c) for c in USER_COLUMNS], F.lit(day).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"))
    closed = joined.where(changed & F.col("id").isNotNull()).select(
        *USER_COLUMNS, "start_date", F.lit(prev_day).alias("end_date"))
    return kept.unionByName(opened).select(*columns), closed.select(*columns)


# ---------------------------------------------------------------------------------------------
# Calendar


def dim_date(bounds: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per day between ``bounds.first_day`` and ``bounds.last_day`` (one-row frame).

    ISO week and weekday (Monday 1), calendar month, quarter and year; a day is a workday when
    it is Monday–Friday and not in ``holidays`` (date_id, holiday_name).
    """
    days = bounds.select(F.explode(F.sequence("first_day", "last_day")).alias("date_id"))
    named = holidays.groupBy("date_id").agg(F.min("holiday_name").alias("holiday_id"))
    week_day = (F.weekday("date_id") + 1).cast("int")
    joined = days.join(named, "date_id", "left")
    return joined.select(
        "date_id", F.weekofyear("date_id").cast("int").alias("week_id"),
        week_day.alias("week_day"), F.dayofmonth("date_id").cast("int").alias("day"),
        F.month("date_id").cast("int").alias("month"),
        F.quarter("date_id").cast("int").alias("quarter"),
        F.year("date_id").cast("int").alias("year"),
        ((week_day <= 5) & F.col("holiday_id").isNull()).alias("is_workday"),
        "holiday_id")


def extract_day_bounds(extract: DataFrame, column: str = "dt") -> DataFrame:
    """The earliest and latest non-null day of an extract as a one-row frame."""
    return extract.agg(F.min(column).alias("first_day"), F.max(column).alias("last_day"))


# ---------------------------------------------------------------------------------------------
# Provinces, coupons, promotions


def dim_province(provinces: DataFrame, regions: DataFrame) -> DataFrame:
    """Province with area code, ISO codes and region name."""
    region_names = regions.select(F.col("id").alias("region_id"), "region_name")
    own = provinces.select("id", "name", "area_code", "iso_code", "iso_3166_2", "region_id")
    return own.join(region_names, "region_id", "left").select(
        "id", F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2",
        "region_id", "region_name")


def decode(df: DataFrame, dictionary: DataFrame, code_col: str, parent: str,
           name_col: str) -> DataFrame:
    """Code to name from one slice of the shared dictionary (filtered before the join)."""
    names = dictionary.where(F.col("parent_code") == parent).select(
        F.col("dic_code").alias(code_col), F.col("dic_name").alias(name_col))
    return df.join(names, code_col, "left")


# Rule text per promotion type code (coupon types 32xx, activity types 31xx):
#   3201, 3101: 满{condition_amount}元减{benefit_amount}元   (spend X, get Y off)
#   3202, 3102: 满{condition_num}件打{benefit_discount} 折    (buy N, get a discount; note the space)
#   3203:       减{benefit_amount}元                          (flat amount off)
#   3103:       打{benefit_discount}折                         (flat discount)
def benefit_rule(type_col: str = "type_code") -> F.Column:
    t = F.col(type_col)
    amount = F.concat(F.lit("满"), F.col("condition_amount").cast("string"), F.lit("元减"),
                      F.col("benefit_amount").cast("string"), F.lit("元"))
    count = F.concat(F.lit("满"), F.col("condition_num").cast("string"), F.lit("件打"),
                     F.col("benefit_discount").cast("string"), F.lit(" 折"))
    return (F.when(t.isin("3201", "3101"), amount)
            .when(t.isin("3202", "3102"), count)
            .when(t == "3203", F.concat(F.lit("减"), F.col("benefit_amount").cast("string"),
                                        F.lit("元")))
            .when(t == "3103", F.concat(F.lit("打"), F.col("benefit_discount").cast("string"),
                                        F.lit("折"))))


def dim_coupon(coupons: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Coupons with decoded type (dictionary parent 32) and range (parent 33) and rule text."""
    base = coupons.withColumnRenamed("coupon_type", "type_code")
    base = decode(base, dictionary, "type_code", "32", "coupon_type_name")
    base = decode(base.withColumnRenamed("range_type", "range_type_code"), dictionary,
                  "range_type_code", "33", "range_type_name")
    return base.select(
        "id", "coupon_name", F.col("type_code").alias("coupon_type_code"), "coupon_type_name",
        "condition_amount", "condition_num", "activity_id", "benefit_amount", "benefit_discount",
        benefit_rule("type_code").alias("benefit_rule"), "create_time", "range_type_code",
        "range_type_name", "limit_num", "taken_count", "start_time", "end_time", "operate_time",
        "expire_time")


def dim_activity(rules: DataFrame, activities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per promotion rule with campaign fields, type name (parent 31) and rule text.

    The activity id comes from the campaign side, so an orphan rule has a null id.
    """
    info = activities.select(F.col("id").alias("activity_id"), F.col("id").alias("info_id"),
                             "activity_name", "activity_desc", "start_time", "end_time",
                             "create_time")
    base = rules.withColumnRenamed("activity_type", "type_code").join(info, "activity_id", "left")
    base = decode(base, dictionary, "type_code", "31", "activity_type_name")
    return base.select(
        F.col("id").alias("activity_rule_id"), F.col("info_id").alias("activity_id"),
        "activity_name", F.col("type_code").alias("activity_type_code"), "activity_type_name",
        "activity_desc", "start_time", "end_time", "create_time", "condition_amount",
        "condition_num", "benefit_amount", "benefit_discount",
        benefit_rule("type_code").alias("benefit_rule"), "benefit_level")


def dim_promotion_pos(positions: DataFrame) -> DataFrame:
    """Snapshot of advertising slots."""
    return positions.select("id", "pos_location", "pos_type", "promotion_type", "create_time",
                            "operate_time")


def dim_promotion_refer(refers: DataFrame) -> DataFrame:
    """Snapshot of marketing referral channels."""
    return refers.select("id", "refer_name", "create_time", "operate_time")


def profiles_as_of(history: DataFrame, on: _dt.date) -> DataFrame:
    """Each user's version valid on ``on``: the history row whose range contains the date."""
    valid = (F.col("start_date") <= F.lit(on)) & (F.col("end_date") >= F.lit(on))
    return history.where(valid).select(*USER_COLUMNS, "start_date", "end_date")
