"""The shop's daily key figures for a range of days, computed in one pass over each source.

Every row equals the single-day reports of its day (:mod:`martlake.plans.warehouse.reports`),
however wide the range is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHURN_DAYS = 7
USER_KPIS = ["new_user_count", "active_user_count", "user_churn_count", "user_back_count"]
KPIS = [*USER_KPIS, "home_count", "good_detail_count", "cart_count", "order_count",
        "payment_count", "order_continuously_user_count"]
KPI_HISTORY = ", ".join(f"{name} bigint" for name in KPIS) + ", dt date"


def user_kpis(users: DataFrame, logins: DataFrame) -> DataFrame:
    """New, active, churned and returning users per day, from each user's days of activity.

    A user is active on login days, and on the registration day if there was no login before. A day
    counts only users whose profile had been extracted by then.
    """
    registered = users.groupBy(F.col("id").cast("string").alias("user_id")).agg(
        F.to_date(F.min("create_time")).alias("joined"), F.min("dt").alias("extracted"))
    seen = logins.select("user_id", F.col("date_id").alias("day")).distinct()
    days = registered.join(seen, "user_id", "left")
    first_login = F.min("day").over(Window.partitionBy("user_id"))
    both = days.withColumn("first_login", first_login).groupBy(
        "user_id", "joined", "extracted", "first_login").agg(F.collect_set("day").alias("days"))
    joined_first = F.col("first_login").isNull() | (F.col("first_login") > F.col("joined"))
    active = both.select(
        "user_id", "joined", F.greatest("joined", "extracted").alias("known"),
        F.explode(F.when(joined_first, F.array_append("days", F.col("joined")))
                  .otherwise(F.col("days"))).alias("day"))
    by_user = Window.partitionBy("user_id").orderBy("day")
    active = active.withColumns({"before": F.lag("day").over(by_user),
                                 "after": F.lead("day").over(by_user)})
    counted = F.col("known") <= F.col("day")
    gone = F.date_add("day", CHURN_DAYS)
    back = (F.col("known") < F.col("day")) & (F.datediff("day", "before") > CHURN_DAYS)
    churned = (F.col("known") <= gone) & (F.col("after").isNull() | (F.col("after") > gone))
    facts = F.array(
        F.struct(F.col("day").alias("dt"), (counted & (F.col("day") == F.col("joined"))).alias("new"),
                 counted.alias("active"), F.lit(False).alias("churned"), back.alias("back")),
        F.struct(gone.alias("dt"), F.lit(False).alias("new"), F.lit(False).alias("active"),
                 churned.alias("churned"), F.lit(False).alias("back")))
    return active.select(F.inline(facts)).groupBy("dt").agg(*(
        F.count_if(c).alias(name) for c, name in zip(("new", "active", "churned", "back"), USER_KPIS)))


def _distinct_per_day(rows: DataFrame, counts: dict[str, Column]) -> DataFrame:
    return rows.groupBy(F.col("date_id").alias("dt")).agg(*(
        F.count_distinct(column).alias(name) for name, column in counts.items()))


def three_day_buyers(user_orders: DataFrame) -> DataFrame:
    """Per day, users who ordered on three days in a row within the seven days up to it."""
    days = user_orders.where(F.col("user_id").isNotNull()).select("user_id", "date_id").distinct()
    by_user = Window.partitionBy("user_id").orderBy("date_id")
    ends = days.withColumn("_two_before", F.lag("date_id", 2).over(by_user)) \
        .where(F.datediff("date_id", "_two_before") == 2)
    counts = F.explode(F.sequence("date_id", F.date_add("date_id", 4))).alias("dt")
    return ends.select("user_id", counts).groupBy("dt").agg(
        F.count_distinct("user_id").alias("order_continuously_user_count"))


def daily_kpis(users: DataFrame, logins: DataFrame, views: DataFrame, carts: DataFrame,
               user_orders: DataFrame, user_payments: DataFrame, first: _dt.date,
               last: _dt.date) -> DataFrame:
    """One row for every day ``first..last``; days without activity hold zeros."""
    def device_on(page: str) -> Column:
        return F.when(F.col("page_id") == page, F.col("mid_id"))

    parts = [
        user_kpis(users, logins),
        _distinct_per_day(views.where(F.col("page_id").isin("home", "good_detail")),
                          {"home_count": device_on("home"),
                           "good_detail_count": device_on("good_detail")}),
        _distinct_per_day(carts.where(F.col("user_id") != ""), {"cart_count": F.col("user_id")}),
        _distinct_per_day(user_orders, {"order_count": F.col("user_id")}),
        _distinct_per_day(user_payments, {"payment_count": F.col("user_id")}),
        three_day_buyers(user_orders)]
    calendar = users.sparkSession.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("dt"))
    rows = calendar
    for part in parts:  # at most one row a day each
        rows = rows.unionByName(part.where(F.col("dt").between(first, last)), allowMissingColumns=True)
    return rows.groupBy("dt").agg(*(
        F.coalesce(F.max(name), F.lit(0)).cast("bigint").alias(name) for name in KPIS))
