"""Reports over the summaries: traffic, paths, user changes, retention, funnel, order users.

Horizon ``n`` (1, 7 or 30) covers the days ``D-n+1 .. D``. Rates are exact and rounded half up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martlake.functions.numbers import ratio_half_up, truncated_mean
from martlake.operators.rolling import HORIZONS, with_horizons
from martlake.operators.sequence import numbered_steps

REPORT_RATE = DecimalType(16, 2)


def _session_sums():
    return [F.sum("during_time_1d").alias("duration"), F.sum("page_count_1d").alias("pages"),
            F.count(F.lit(1)).alias("sv_count"),
            F.count_if(F.col("page_count_1d") == 1).alias("bounces")]


def _traffic_rows(sums: DataFrame) -> DataFrame:
    """The report's columns from its visitors and :func:`_session_sums`."""
    sessions = F.col("sv_count")
    return sums.select(
        "dt", F.col("recent_days").cast("int"), "channel", "uv_count",
        truncated_mean(F.col("duration"), sessions, 1000).alias("avg_duration_sec"),
        truncated_mean(F.col("pages"), sessions).alias("avg_page_count"), "sv_count",
        ratio_half_up("bounces", "sv_count", 2, result_type=REPORT_RATE).alias("bounce_rate"))


def traffic_by_channel(session_1d: DataFrame, day: _dt.date) -> DataFrame:
    """Per horizon and channel: visitors, mean session seconds and pages, sessions, bounce rate."""
    fanned = with_horizons(session_1d, "date_id", day)
    return _traffic_rows(fanned.groupBy("recent_days", "channel").agg(
        F.lit(day).alias("dt"), F.count_distinct("mid_id").alias("uv_count"), *_session_sums()))


def traffic_backfill(session_1d: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """:func:`traffic_by_channel` for every day in ``first..last`` computed in one pass.

    No row is copied to the report days it counts for. What a day adds to a channel is added on that
    day and taken back when the horizon has passed it; a device that returns before is taken back on
    its return, so it counts once. A report day then shows the running sum of these changes, which
    are one row per channel, horizon and day.
    """
    widest = max(HORIZONS)
    scoped = session_1d.where(
        (F.col("date_id") > F.lit(first - _dt.timedelta(days=widest)))
        & (F.col("date_id") <= F.lit(last)))
    measures = ["duration", "pages", "sv_count", "bounces"]
    devices = scoped.groupBy("channel", "mid_id", "date_id").agg(*_session_sums())
    returns = F.lead("date_id").over(Window.partitionBy("channel", "mid_id").orderBy("date_id"))
    days = devices.withColumn("away", F.datediff(returns, "date_id")) \
        .groupBy("channel", "date_id", F.least("away", F.lit(widest)).alias("away")) \
        .agg(F.count("mid_id").alias("uv_count"), *(F.sum(m).alias(m) for m in measures))

    def turn(horizon: int, after, visitors: int, sessions: int):
        return F.struct(F.lit(horizon).alias("recent_days"), F.date_add("date_id", after).alias("turn"),
                        F.lit(visitors).alias("visitors"), F.lit(sessions).alias("sessions"))

    turns = F.inline(F.array(*(t for n in HORIZONS for t in (
        turn(n, F.lit(0), 1, 1), turn(n, F.lit(n), 0, -1),
        turn(n, F.least("away", F.lit(n)), -1, 0)))))
    changes = days.select("*", turns).groupBy("channel", "recent_days", "turn").agg(
        F.sum(F.col("uv_count") * F.col("visitors")).alias("uv_count"),
        *(F.sum(F.col(m) * F.col("sessions")).alias(m) for m in measures))

    by_turn = Window.partitionBy("channel", "recent_days").orderBy("turn")
    until = F.coalesce(F.date_sub(F.lead("turn").over(by_turn), 1), F.lit(last))
    running = changes.select(
        "channel", "recent_days", F.greatest("turn", F.lit(first)).alias("from"),
        F.least(until, F.lit(last)).alias("until"),
        *(F.sum(m).over(by_turn).alias(m) for m in ["uv_count", *measures]))
    shown = running.where((F.col("from") <= F.col("until")) & (F.col("sv_count") > 0))
    return _traffic_rows(shown.select("*", F.explode(F.sequence("from", "until")).alias("dt")))


def page_path(views: DataFrame, day: _dt.date) -> DataFrame:
    """Counts of moves from each session step's page to the next page on ``day``.

    Steps are numbered per session in view order (ties by page, previous page, then dwell
    time, nulls first); a session's last step moves to the text ``'null'``. Numbering is
    distributed (:func:`martlake.operators.sequence.numbered_steps`), so a very large group —
    such as every view without a session id — never lands in a single task.
    """
    todays = views.where(F.col("date_id") == F.lit(day)).select(
        "session_id", "view_time", "page_id", "last_page_id", "during_time")
    order = ["view_time", "page_id", "last_page_id", "during_time"]
    steps = numbered_steps(todays, "session_id", order, "page_id")
    paths = steps.select(
        F.concat(F.lit("step-"), F.col("step").cast("string"), F.lit(":"), F.col("page_id"))
        .alias("source"),
        F.when(~F.col("has_next"), F.lit("null")).otherwise(
            F.concat(F.lit("step-"), (F.col("step") + 1).cast("string"), F.lit(":"),
                     F.col("next_value"))).alias("target"))
    return paths.groupBy("source", "target").agg(F.count(F.lit(1)).alias("path_count")).select(
        F.lit(day).alias("dt"), "source", "target", "path_count")


def user_change(login_td_today: DataFrame, login_td_yesterday: DataFrame,
                day: _dt.date) -> DataFrame:
    """Churned users (last login exactly ``day-7``) and returning users (back after 8+ days)."""
    churn = login_td_today.agg(F.count_if(
        F.col("login_date_last") == F.lit(day - _dt.timedelta(days=7))).alias("user_churn_count"))
    today = login_td_today.where(F.col("login_date_last") == F.lit(day)).select("user_id")
    before = login_td_yesterday.where(
        F.col("login_date_last") <= F.lit(day - _dt.timedelta(days=8))).select("user_id")
    back = today.join(before, "user_id", "inner").agg(F.count(F.lit(1)).alias("user_back_count"))
    return churn.crossJoin(back).select(F.lit(day).alias("dt"), "user_churn_count",
                                        "user_back_count")


def user_retention(login_td: DataFrame, day: _dt.date) -> DataFrame:
    """Per registration day of the past week: cohort size, users active on ``day``, rate in %."""
    cohort = login_td.where(
        (F.col("login_date_first") >= F.lit(day - _dt.timedelta(days=7)))
        & (F.col("login_date_first") <= F.lit(day - _dt.timedelta(days=1))))
    grouped = cohort.groupBy("login_date_first").agg(
        F.count(F.lit(1)).alias("new_user_count"),
        F.count_if(F.col("login_date_last") == F.lit(day)).alias("retention_count"))
    return grouped.select(
        F.lit(day).alias("dt"), F.col("login_date_first").alias("create_date"),
        F.datediff(F.lit(day), "login_date_first").cast("int").alias("retention_day"),
        "new_user_count", "retention_count",
        ratio_half_up("retention_count", "new_user_count", 2, factor=100,
                      result_type=REPORT_RATE).alias("retention_rate"))


def user_stats(login_td: DataFrame, day: _dt.date) -> DataFrame:
    """Active and new users per horizon; a horizon with no active user has no row."""
    active = with_horizons(login_td, "login_date_last", day)
    new_inside = F.col("login_date_first") > F.date_sub(F.lit(day), F.col("recent_days"))
    grouped = active.groupBy("recent_days").agg(
        F.count_if(new_inside).alias("new_user_count"),
        F.count(F.lit(1)).alias("active_user_count"))
    return grouped.select(F.lit(day).alias("dt"), F.col("recent_days").cast("int"),
                          "new_user_count", "active_user_count")


def user_action_funnel(visitor_1d: DataFrame, carts: DataFrame, user_1d: DataFrame,
                       payment_1d: DataFrame, day: _dt.date) -> DataFrame:
    """One row for ``day``: devices on home and product pages, users who carted, ordered, paid.

    Stages are independent counts. Each is a one-row global aggregate, so the final
    cross join pairs exactly one row with one row.
    """
    today = F.col("date_id") == F.lit(day)
    pages = visitor_1d.where(today & F.col("page_id").isin("home", "good_detail")).agg(
        F.count_distinct(F.when(F.col("page_id") == "home", F.col("mid_id"))).alias("home_count"),
        F.count_distinct(F.when(F.col("page_id") == "good_detail", F.col("mid_id")))
        .alias("good_detail_count"))
    cart = carts.where(today & F.col("user_id").isNotNull() & (F.col("user_id") != "")).agg(
        F.count_distinct("user_id").alias("cart_count"))
    order = user_1d.where(today & F.col("user_id").isNotNull()).agg(
        F.count_distinct("user_id").alias("order_count"))
    pay = payment_1d.where(today & F.col("user_id").isNotNull()).agg(
        F.count_distinct("user_id").alias("payment_count"))
    return (pages.crossJoin(cart).crossJoin(order).crossJoin(pay)
            .select(F.lit(day).alias("dt"), "home_count", "good_detail_count", "cart_count",
                    "order_count", "payment_count"))


def new_order_users(order_td: DataFrame, day: _dt.date) -> DataFrame:
    """Users whose first order falls inside each horizon; one row per horizon, zeros included."""
    counts = order_td.agg(*[
        F.count_if((F.col("order_date_first") > F.lit(day - _dt.timedelta(days=n)))
                   & (F.col("order_date_first") <= F.lit(day))).alias(f"c{n}")
        for n in HORIZONS])
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("recent_days"), F.col(f"c{n}").alias("new_order_user_count"))
        for n in HORIZONS])).alias("r")
    return counts.select(rows).select(F.lit(day).alias("dt"), "r.recent_days",
                                      "r.new_order_user_count")


def consecutive_order_users(user_1d: DataFrame, day: _dt.date) -> DataFrame:
    """Users who ordered on three consecutive days within ``day-6 .. day``."""
    days = (user_1d.where((F.col("date_id") >= F.lit(day - _dt.timedelta(days=6)))
                          & (F.col("date_id") <= F.lit(day)) & F.col("user_id").isNotNull())
            .select("user_id", "date_id").distinct())
    by_user = Window.partitionBy("user_id").orderBy("date_id")
    streaks = (days.withColumn("_two_before", F.lag("date_id", 2).over(by_user))
               .where(F.datediff("date_id", "_two_before") == 2))
    count = streaks.agg(F.count_distinct("user_id").alias("order_continuously_user_count"))
    return count.select(F.lit(day).alias("dt"), "order_continuously_user_count")


def trade_flow_cycle_times(flow: DataFrame) -> DataFrame:
    """Per finish day: orders finished, and mean hours from order to payment and from payment
    to finish (over orders that have both times), from the accumulating order fact.

    Hours are exact: the mean of whole seconds divided once, then by 3600.
    """
    done = flow.where(F.col("finish_time").isNotNull())
    # Differences of zone-free local times, so no session zone (or its DST) can shift them.
    to_pay = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("payment_time"))
    to_finish = F.timestamp_diff("MICROSECOND", F.col("payment_time"), F.col("finish_time"))

    def mean_hours(micros):
        return (F.sum(micros).cast("double") / (F.count(micros) * F.lit(3_600_000_000.0)))

    return done.groupBy(F.col("finish_date_id").alias("finish_date")).agg(
        F.count(F.lit(1)).alias("finished_orders"),
        F.count("payment_time").alias("paid_orders"),
        mean_hours(to_pay).alias("avg_hours_to_payment"),
        mean_hours(to_finish).alias("avg_hours_payment_to_finish"))
