"""Page views that the app log repeats count once in every summary of views."""

import datetime as dt

import pytest

from martlake.plans.warehouse import jobs
from martlake.sources.schemas import BEHAVIOR_LOG

DAY = dt.date(2025, 10, 1)
NOON = 1_759_291_200_000  # 2025-10-01 12:00 in the shop's zone


def _row(session, page, seconds, after=0):
    common = ("1", "brand", "web", "model", f"m-{session}", "os", session, None, "v1")
    return (common, (page, None, None, None, None, None, None, seconds * 1000), NOON + after, DAY)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """A made-up log: session a views two pages, one of them logged three times; b views one."""
    folder = str(tmp_path_factory.mktemp("log"))
    rows = [_row("a", "home", 5)] * 3 + [_row("a", "cart", 7, 1), _row("b", "home", 2)]
    spark.createDataFrame(rows, BEHAVIOR_LOG).repartition(3).write.parquet(
        f"{folder}/behavior_log.parquet")
    return folder


def test_session_summary(spark, source):
    rows = jobs.session_page_view_1d(spark, source).collect()
    assert {(r.session_id, r.during_time_1d, r.page_count_1d) for r in rows} == \
        {("a", 12000, 2), ("b", 2000, 1)}


def test_traffic_backfill(spark, source):
    row, = jobs.traffic_report_backfill(spark, source, DAY, DAY).where("recent_days = 1").collect()
    assert (row.uv_count, row.sv_count, row.avg_duration_sec, str(row.bounce_rate)) == \
        (2, 2, 7, "0.50")


def test_visitor_summary(spark, source):
    rows = jobs.visitor_page_view_1d(spark, source).collect()
    assert {(r.mid_id, r.page_id, r.during_time_1d, r.view_count_1d) for r in rows} == \
        {("m-a", "home", 5000, 1), ("m-a", "cart", 7000, 1), ("m-b", "home", 2000, 1)}
