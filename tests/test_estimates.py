"""The approximate visitor counts stay within 5 % of exact distinct counts."""

import os

import pytest
from pyspark.sql import functions as F

from martlake.plans.warehouse import facts, jobs
from martlake.sources.extracts import read_extract


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_visitor_estimate_within_five_percent(spark, tables):
    source = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    est = jobs.daily_visitor_estimate(spark, source)
    views = facts.page_views(read_extract(spark, source, "behavior_log"))
    exact = views.groupBy("date_id", "channel").agg(
        F.count_distinct("mid_id").alias("d"), F.count_distinct("user_id").alias("u"))
    on = [est["date_id"].eqNullSafe(exact["date_id"]), est["channel"].eqNullSafe(exact["channel"])]
    joined = est.join(exact, on, "full_outer")
    assert joined.where(est["date_id"].isNull() | exact["d"].isNull()).count() == 0

    def off(estimate, truth):
        return F.abs(F.col(estimate) - F.col(truth)) > F.col(truth) * F.lit(0.05)

    assert joined.where(off("device_estimate", "d") | off("user_estimate", "u")).count() == 0
