"""Warehouse writes: partition replacement, reruns, the daily load, the order-fact merge,
text reports and the calendar's holiday file."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from martlake.plans.warehouse import daily, facts, jobs, order_flow
from martlake.sinks.files import append_report, overwrite_dynamic, overwrite_partition, write_tsv
from martlake.sources.extracts import read_extract, read_tsv


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _table(spark, base, name):
    """A stored table of the daily load; those that are merged from day to day are state tables."""
    path = os.path.join(base, name)
    state = {"trade_flow_fact": order_flow.flow_table, "dim_user_zip": daily.user_history}
    return state[name](spark, path).read() if name in state else spark.read.orc(path)


def test_single_partition_overwrite_clears_even_when_empty(spark):
    base = tempfile.mkdtemp(prefix="run-part-")
    one = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))],
                                "k long, d date")
    overwrite_dynamic(one, base, ["d"])
    overwrite_partition(spark.createDataFrame([], "k long"), base, "d", dt.date(2025, 1, 1))
    assert _rows(spark.read.orc(base)) == [(2, dt.date(2025, 1, 2))]


def test_dynamic_overwrite_touches_only_present_days(spark):
    base = tempfile.mkdtemp(prefix="run-dyn-")
    overwrite_dynamic(spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))],
                                            "k long, d date"), base, ["d"])
    overwrite_dynamic(spark.createDataFrame([(3, dt.date(2025, 1, 2))], "k long, d date"),
                      base, ["d"])
    assert _rows(spark.read.orc(base)) == [(1, dt.date(2025, 1, 1)), (3, dt.date(2025, 1, 2))]


def test_tsv_report_round_trip_keeps_null_and_empty(spark):
    base = tempfile.mkdtemp(prefix="run-tsv-")
    schema = "k long, s string, d date"
    # A made-up report with empty, missing and odd texts.
    texts = {1: "", 2: None, 3: " x y ", 4: "a\tb\nc\r\nd", 5: "C:\\temp\\new", 6: "\\N", 7: "\\",
             8: "\\\t\\\\t", 9: '#"quoted"', 10: "商品\u2028x"}
    rows = spark.createDataFrame([(k, s, dt.date(2025, 1, 1 + k % 2)) for k, s in texts.items()],
                                 schema)
    write_tsv(rows, base, partition_by=["d"])
    back = read_tsv(spark, base, spark.createDataFrame([], "k long, s string").schema)
    got = {r.k: r.s for r in back.collect()}
    assert got == texts
    history = append_report(rows, rows.limit(1))
    assert history.count() == len(texts)


def test_calendar_reads_holidays_from_text(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-hol-")
    path = os.path.join(base, "holidays.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("2027-01-01\t元旦\n2027-01-02\t\\N\n")
    cal = jobs.dim_date(spark, sf001, holidays_path=path, first="2026-12-31", last="2027-01-04")
    got = {r.date_id: r for r in cal.collect()}
    new_year = got[dt.date(2027, 1, 1)]
    assert (new_year.week_id, new_year.year, new_year.week_day) == (53, 2027, 5)
    assert new_year.is_workday is False and new_year.holiday_id == "元旦"
    assert got[dt.date(2027, 1, 4)].week_id == 1 and got[dt.date(2027, 1, 4)].is_workday


def test_user_history_laws(spark, sf001):
    hist = jobs.dim_user_zip_merge(spark, sf001)
    open_rows = hist.where(F.col("end_date") == F.lit(dt.date(9999, 12, 31)))
    assert open_rows.groupBy("id").count().where("count != 1").count() == 0
    assert open_rows.select("id").distinct().count() == hist.select("id").distinct().count()
    assert hist.where(F.col("end_date") < F.col("start_date")).count() == 0
    phones = hist.where(F.col("phone_num").isNotNull()).select(F.length("phone_num").alias("n"))
    assert phones.where("n != 4").count() == 0


def test_daily_load_rerun_and_other_days(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-daily-")
    day = dt.date(2025, 10, 16)
    daily.warehouse_daily_load(spark, sf0001, base, day, full=True)
    fact = os.path.join(base, "order_detail_fact")
    stored = ["order_detail_fact", "payment_detail_fact", "cart_add_fact", "favor_add_fact",
              "page_view_fact", "user_login_fact", "user_sku_order_1d", "user_order_1d",
              "user_cart_add_1d", "user_payment_1d", "province_order_1d", "sku_favor_add_1d",
              "session_page_view_1d", "visitor_page_view_1d", "user_sku_order_nd",
              "province_order_nd", "user_order_td", "user_login_td", "trade_flow_fact",
              "cart_snapshot", "dim_sku", "dim_user_zip"]
    before = {t: _rows(_table(spark, base, t)) for t in stored}
    # An incremental rerun of the same day rebuilds only the touched days, with the same rows.
    daily.warehouse_daily_load(spark, sf0001, base, day)
    for t in stored:
        assert _rows(_table(spark, base, t)) == before[t], t
    upto = [read_extract(spark, sf0001, t, end=day) for t in ("order_detail", "order_info")]
    stored = spark.read.orc(fact).select(*facts.order_lines(*upto).columns)
    assert _rows(stored) == _rows(facts.order_lines(*upto))
    report = read_tsv(spark, os.path.join(base, "ads_user_action"),
                      spark.createDataFrame([], "home_count long, good_detail_count long, "
                                                "cart_count long, order_count long, "
                                                "payment_count long").schema)
    assert report.count() == 1
    nd = spark.read.orc(os.path.join(base, "province_order_nd"))
    assert _rows(nd.drop("dt")) == _rows(jobs.province_order_nd(spark, sf0001, day))


def test_first_load_prepares_order_lines_once(spark, sf0001, tmp_path, monkeypatch):
    prepared, order_lines = [], facts.order_lines
    monkeypatch.setattr(facts, "order_lines",
                        lambda *tables: prepared.append(tables) or order_lines(*tables))
    load = daily.DailyLoad(spark, sf0001, str(tmp_path), "2025-10-15", full=True)
    load.run()
    assert len(prepared) == 1
    paid = spark.read.orc(load.path("payment_detail_fact"))
    lines = facts.payment_lines(*map(load.extract, ("order_detail", "order_info", "payment_info")))
    assert sorted(map(str, paid.select(lines.columns).collect())) == \
        sorted(map(str, lines.collect()))


def test_incremental_next_day_equals_full_load(spark, sf0001):
    day = dt.date(2025, 10, 15)
    stepped, fresh = tempfile.mkdtemp(prefix="run-step-"), tempfile.mkdtemp(prefix="run-full-")
    daily.warehouse_daily_load(spark, sf0001, stepped, day, full=True)
    for _ in range(2):  # the next day, and the same day again
        daily.warehouse_daily_load(spark, sf0001, stepped, day + dt.timedelta(days=1))
    daily.warehouse_daily_load(spark, sf0001, fresh, day + dt.timedelta(days=1), full=True)
    for t in ("order_detail_fact", "payment_detail_fact", "cart_add_fact", "favor_add_fact",
              "page_view_fact", "user_login_fact", "user_order_1d", "user_payment_1d",
              "session_page_view_1d", "trade_flow_fact"):  # the fact is merged, not rebuilt
        assert _rows(_table(spark, stepped, t)) == _rows(_table(spark, fresh, t)), t
    history = _table(spark, stepped, "dim_user_zip")
    want = jobs.dim_user_zip_merge(spark, sf0001, start=day, day=day + dt.timedelta(days=1))
    assert _rows(history.select(*want.columns)) == _rows(want)
    for t in ("province_order_nd", "user_order_td", "user_login_td"):
        new = os.path.join(stepped, t, "dt=2025-10-16")
        assert _rows(spark.read.orc(new)) == \
            _rows(spark.read.orc(os.path.join(fresh, t, "dt=2025-10-16"))), t


def test_json_log_reader_keeps_the_nested_schema(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-json-")
    log = read_extract(spark, sf0001, "behavior_log")
    log.write.mode("overwrite").json(base)
    from martlake.sources.extracts import read_behavior_log_json
    back = read_behavior_log_json(spark, base)
    assert back.schema == log.schema
    assert _rows(back.select("common.sid", "page.page_id", "ts")) == \
        _rows(log.select("common.sid", "page.page_id", "ts"))
    views = facts.page_views(back)
    assert views.count() == facts.page_views(log).count()


def test_registered_table_lists_its_partitions(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-catalog-")
    lines = jobs.order_detail_fact(spark, sf0001).where(F.col("date_id") >= F.lit(dt.date(2025, 10, 10)))
    overwrite_dynamic(lines, base, ["date_id"])
    from martlake.sinks.files import register_table
    register_table(spark, "lines_probe", lines, base, ["date_id"])
    parts = spark.sql("SHOW PARTITIONS lines_probe").count()
    assert parts == lines.select("date_id").distinct().count()
    assert spark.table("lines_probe").count() == lines.count()
    register_table(spark, "lines_probe", lines, base, ["date_id"])  # replacing is allowed
    assert spark.table("lines_probe").count() == lines.count()


def test_login_pair_equals_two_separate_builds(spark, sf001):
    from martlake.plans.warehouse import summaries
    day = dt.date(2025, 10, 16)
    users = read_extract(spark, sf001, "user_info", end=day)
    logins = facts.user_logins(read_extract(spark, sf001, "behavior_log"))
    today, before = summaries.user_login_td_pair(users, logins, day)
    assert _rows(today) == _rows(summaries.user_login_td(users, logins, day))
    assert _rows(before) == _rows(summaries.user_login_td(users, logins, day - dt.timedelta(days=1)))


def test_daily_user_history_merges_equal_the_one_pass_history(spark, sf001):
    table = tempfile.mkdtemp(prefix="run-zip-")
    start, end = dt.date(2025, 10, 10), dt.date(2025, 10, 16)
    daily.store_user_history_first_load(spark, sf001, table, start)
    day = start + dt.timedelta(days=1)
    while day <= end:
        daily.store_user_history_merge(spark, sf001, table, day)
        day += dt.timedelta(days=1)
    want = jobs.dim_user_zip_merge(spark, sf001, start=start, day=end)
    assert _rows(daily.user_history(spark, table).read()) == _rows(want)
    daily.store_user_history_merge(spark, sf001, table, end)
    assert _rows(daily.user_history(spark, table).read()) == _rows(want)


def test_traffic_backfill_store_equals_daily_runs_and_reruns(spark, sf0001):
    from martlake.plans.warehouse import reports
    path = tempfile.mkdtemp(prefix="run-traffic-")
    first, last = dt.date(2025, 10, 14), dt.date(2025, 10, 20)
    daily.store_traffic_backfill(spark, sf0001, path, first, last)
    schema = reports.traffic_by_channel(jobs.session_page_view_1d(spark, sf0001), last).drop("dt")
    stored = read_tsv(spark, path, schema.schema)
    fresh = [jobs.traffic_by_channel(spark, sf0001, first + dt.timedelta(days=i))
             for i in range((last - first).days + 1)]
    union = fresh[0]
    for df in fresh[1:]:
        union = union.unionByName(df)
    assert _rows(stored.select(*union.columns)) == _rows(union)
    daily.store_traffic_backfill(spark, sf0001, path, last, last)
    assert _rows(read_tsv(spark, path, schema.schema).select(*union.columns)) == _rows(union)
    # Days with no session in any horizon still get their (empty) partition.
    quiet = tempfile.mkdtemp(prefix="run-quiet-")
    daily.store_traffic_backfill(spark, sf0001, quiet, dt.date(2025, 12, 20), dt.date(2025, 12, 21))
    assert sorted(os.listdir(quiet)) == ["dt=2025-12-20", "dt=2025-12-21"]
    assert read_tsv(spark, quiet, schema.schema).count() == 0


def test_stored_monitor_run_equals_the_single_queries(spark, sf001):
    from martlake.plans.monitor import jobs as monitor
    out = tempfile.mkdtemp(prefix="run-monitor-")
    written = monitor.product_monitor_daily(spark, sf001, out)
    for name, query in (("conversion", monitor.monitor_conversion),
                        ("price_band", monitor.monitor_price_band),
                        ("order_interval", monitor.monitor_order_interval),
                        ("conversion_by_category", monitor.monitor_conversion_by_category)):
        want = query(spark, sf001)
        assert _rows(spark.read.orc(written[name]).select(*want.columns)) == _rows(want), name
    head = monitor.product_monitor_report(spark, sf001, tempfile.mkdtemp(prefix="run-mon2-"))
    want = monitor.monitor_headline(spark, sf001)
    assert _rows(head.select(*want.columns)) == _rows(want)


def test_partitioned_extract_folders_read_like_files_and_prune(spark, sf0001):
    from martlake.sources.extracts import as_date
    assert as_date("20250916") == as_date("2025-09-16") == dt.date(2025, 9, 16)
    folder = tempfile.mkdtemp(prefix="run-extracts-")
    cart = read_extract(spark, sf0001, "cart_info")
    cart.write.partitionBy("dt").parquet(os.path.join(folder, "cart_info.parquet"))
    day = dt.date(2025, 10, 10)
    from_folder = read_extract(spark, folder, "cart_info", start=day, end="20251010")
    assert _rows(from_folder.select(*cart.columns)) == _rows(cart.where(F.col("dt") == F.lit(day)))
    plan = from_folder._sc._jvm.PythonSQLUtils.explainString(
        from_folder._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert _rows(jobs.cart_snapshot(spark, folder).select(
        *jobs.cart_snapshot(spark, sf0001).columns)) == _rows(jobs.cart_snapshot(spark, sf0001))
