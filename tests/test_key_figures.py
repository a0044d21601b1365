"""The key-figure history against the single-day reports, and the ingest of raw log lines."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martlake.plans.warehouse import jobs
from martlake.plans.warehouse.app_log import ingest_app_log, line_counts


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_history_equals_single_day_reports(spark, tables):
    source = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    store = tempfile.mkdtemp(prefix="run-kpis-")
    rows = {r.dt: r.asDict() for r in jobs.daily_kpi_history(spark, source, store_dir=store).collect()}
    assert len(rows) == 46
    for day in (dt.date(2025, 9, 2), dt.date(2025, 9, 24), dt.date(2025, 10, 16)):
        single = {"dt": day, "new_user_count": 0, "active_user_count": 0}
        for report in (jobs.user_change, jobs.user_action_funnel, jobs.consecutive_order_users):
            single |= report(spark, source, day).first().asDict()
        for r in jobs.user_stats(spark, source, day).where("recent_days = 1").collect():
            single |= {k: r[k] for k in ("new_user_count", "active_user_count")}
        assert rows[day] == single
    # A rerun of one day leaves the others as they are.
    jobs.daily_kpi_history(spark, source, "2025-09-24", "2025-09-24", store)
    assert spark.read.csv(store, sep="\t").count() == 46


def test_log_lines_are_stored_repeated_pageless_or_unreadable(spark):
    # Made up for the test, with deliberately broken lines.
    good = {"common": {"ar": "1", "uid": "7"}, "page": {"page_id": "home", "during_time": 5},
            "ts": 1757636195904}
    text = json.dumps(good)
    texts = [text, f"  {text}\n", text, json.dumps({**good, "page": None}), text + text, text + "]",
             text + "}", text[:-5], "", None, "[1]", json.dumps({**good, "ts": "1"}),
             json.dumps({**good, "ts": 1.5}), json.dumps({**good, "common": 3}),
             json.dumps({**good, "start": {"x": 1}, "page": {"page_id": "café\t"}})]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")
    store = tempfile.mkdtemp(prefix="run-log-")
    for _ in range(2):  # ingesting again changes nothing
        views = {r.line_id: r for r in ingest_app_log(lines, store).collect()}
        assert sorted(views) == [0, 1, 14]
        counts = line_counts(spark, store).first().asDict()
        assert counts == {"stored": 3, "repeated": 1, "without_page": 1, "unreadable": 10}
    assert views[0].view_time == dt.datetime(2025, 9, 12, 8, 16, 35, 904000)
    assert views[0].date_id == dt.date(2025, 9, 12) and views[0].during_time == 5
    assert views[14].page_id == "café\t" and views[14].brand is None
    unreadable = spark.read.orc(f"{store}/unreadable")
    assert {r.line_id: r.line for r in unreadable.collect()} == {
        n: texts[n] for n in (4, 5, 6, 7, 8, 9, 10, 11, 12, 13)}


def test_every_given_log_line_is_accounted_for(spark, sf001):
    store = tempfile.mkdtemp(prefix="run-log-")
    views = jobs.app_log_ingest(spark, sf001, store)
    assert 0 < views.count() == views.select("line_id").distinct().count()
    lines = spark.read.parquet(f"{sf001}/app_log_lines.parquet").count()
    assert line_counts(spark, store).select(
        F.expr("stored + repeated + without_page + unreadable")).first()[0] == lines


def test_a_log_in_parts_gives_the_same_store(spark, sf0001):
    """The parts share days and repeated texts, and the first part comes twice."""
    lines = spark.read.parquet(f"{sf0001}/app_log_lines.parquet").select("line_id", "line")
    # Lines sent again under a higher and a lower id.
    again = lines.where("line_id % 9 = 0").select(
        F.explode(F.array(F.col("line_id") + 10_000_000, -F.col("line_id") - 1)).alias("line_id"), "line")
    lines = lines.unionByName(again).persist()
    stores = [tempfile.mkdtemp(prefix="run-log-") for _ in range(2)]
    for part in (0, 1, 0, 2):
        ingest_app_log(lines.where(F.pmod("line_id", F.lit(3)) == part), stores[0])
    whole = ingest_app_log(lines, stores[1])
    parts = ingest_app_log(lines.limit(0), stores[0])

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(parts) == rows(whole) != []
    assert line_counts(spark, stores[0]).first() == line_counts(spark, stores[1]).first()
    assert rows(spark.read.orc(f"{stores[0]}/unreadable")) == rows(
        spark.read.orc(f"{stores[1]}/unreadable"))
