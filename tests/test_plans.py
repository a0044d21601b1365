"""Plan shape: filters and column pruning reach the scans, Python runs only where pages are
parsed, and no job forms an unbounded product or a single-task global window."""

import re

import pytest

from martlake.plans.exams import jobs as exams
from martlake.plans.monitor import jobs as monitor
from martlake.plans.warehouse import jobs as warehouse


def plan_of(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans(plan: str) -> list[tuple[str, str, str]]:
    found = re.findall(r"Location: \w+ \[(.*?)\]\n(?:PartitionFilters: .*\n)?"
                       r"PushedFilters: (\[.*?\])\nReadSchema: (.*)", plan)
    return [(loc.rsplit("/", 1)[-1], filt, schema) for loc, filt, schema in found]


@pytest.mark.parametrize("table", ["favor_info", "cart_info", "order_detail"])
def test_extract_day_filter_reaches_the_scan(spark, sf001, table):
    plan = plan_of(monitor.monitor_conversion(spark, sf001))
    found = [s for s in scans(plan) if s[0].startswith(table)]
    assert found and all("EqualTo(dt,2025-10-16)" in f for _, f, _ in found)


@pytest.mark.parametrize("job", [warehouse.traffic_by_channel, warehouse.user_action_funnel])
def test_local_day_becomes_an_epoch_range_on_the_log(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    log = [s for s in scans(plan) if s[0].startswith("behavior_log")]
    assert log and all("GreaterThanOrEqual(ts," in f and "LessThan(ts," in f for _, f, _ in log)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(warehouse.province_order_1d(spark, sf001))
    orders = [s for s in scans(plan) if s[0].startswith("order_info")]
    assert orders and all(schema == "struct<id:bigint,province_id:bigint>"
                          for _, _, schema in orders)


@pytest.mark.parametrize("job", [
    warehouse.user_sku_order_nd, warehouse.traffic_by_channel, warehouse.user_login_td,
    monitor.monitor_conversion_by_category, exams.exam_top_decile, exams.exam_median,
])
def test_python_only_parses_pages(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" \
        not in plan


@pytest.mark.parametrize("job", [
    warehouse.user_action_funnel, warehouse.user_change, monitor.monitor_headline,
    monitor.monitor_price_band,
])
def test_products_pair_only_single_row_aggregates(spark, sf001, job):
    df = job(spark, sf001)
    plan = plan_of(df)
    assert "CartesianProduct" not in plan
    assert df.count() <= 5


@pytest.mark.parametrize("job", [exams.exam_score_global_rank, exams.exam_count_rank])
def test_whole_result_ranks_avoid_single_partition_windows(spark, sf001, job):
    df = job(spark, sf001)
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    windows = [line for line in plan.splitlines() if "Window [" in line]
    row_windows = [w for w in windows if "_size" not in w]
    # Windows over rows are partitioned; only the offsets (one row per range partition and
    # group) are ordered without keys.
    assert row_windows and all(re.search(r"\], \[[^\]]+\], \[", w) for w in row_windows)
    assert len(windows) - len(row_windows) == 1


@pytest.mark.parametrize("job", [warehouse.province_order_nd, warehouse.consecutive_order_users])
def test_windowed_reports_read_only_their_days_of_order_lines(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    detail = [s for s in scans(plan) if s[0].startswith("order_detail")]
    assert detail and all("GreaterThanOrEqual(create_time," in f and "LessThan(create_time," in f
                          for _, f, _ in detail)
