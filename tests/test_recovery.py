"""Stored merges that fail or stop on the way and are run again, or get their input late."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from martlake.plans.warehouse import daily, jobs, order_flow
from martlake.sinks.files import overwrite_partition
from martlake.sinks.versions import StateTable

DAY = dt.date(2025, 10, 16)


class Stopped(Exception):
    pass


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def _stop_after(monkeypatch, module, name, writes):
    """Let ``module.name`` work ``writes`` times and fail from then on."""
    real, done = getattr(module, name), []

    def write(*args, **kwargs):
        if len(done) == writes:
            raise Stopped
        done.append(1)
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, write)


def _fail_inside_the_next_write(monkeypatch):
    """Let the next state table write fail after some of its rows are written."""
    real = StateTable.replace

    def replace(table, rows, values=None):
        monkeypatch.setattr(StateTable, "replace", real)
        first = rows.columns[0]
        broken = F.when(F.col(first) % 50 == 7, F.raise_error(F.lit("stopped by the test")))
        return real(table, rows.withColumn(first, F.coalesce(broken.cast("bigint"), first)), values)

    monkeypatch.setattr(StateTable, "replace", replace)


def test_order_merge_survives_a_failed_write(spark, sf0001, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-flow-")
    before = DAY - dt.timedelta(days=1)
    order_flow.first_load(spark, sf0001, path, before)
    with monkeypatch.context() as patch:
        _fail_inside_the_next_write(patch)
        with pytest.raises(Exception, match="stopped by the test"):
            order_flow.merge_day(spark, sf0001, path, DAY)

    def stored():
        return _rows(order_flow.order_flow(order_flow.flow_table(spark, path)))

    assert stored() == _rows(jobs.trade_flow_fact(spark, sf0001, before))
    for _ in range(2):  # running a day again changes nothing
        order_flow.merge_day(spark, sf0001, path, DAY)
        assert stored() == _rows(jobs.trade_flow_fact(spark, sf0001, DAY))


def test_user_history_survives_a_failed_write(spark, sf001, monkeypatch):
    start = DAY - dt.timedelta(days=1)
    paths = [tempfile.mkdtemp(prefix="run-users-") for _ in range(2)]
    for path in paths:
        daily.store_user_history_first_load(spark, sf001, path, start)
    before = _rows(daily.user_history(spark, paths[0]).read())
    with monkeypatch.context() as patch:
        _fail_inside_the_next_write(patch)
        with pytest.raises(Exception, match="stopped by the test"):
            daily.store_user_history_merge(spark, sf001, paths[0], DAY)
    assert _rows(daily.user_history(spark, paths[0]).read()) == before
    for path in paths:
        daily.store_user_history_merge(spark, sf001, path, DAY)
    assert _rows(daily.user_history(spark, paths[0]).read()) == _rows(
        daily.user_history(spark, paths[1]).read()) != before


def test_a_partition_keeps_its_rows_until_new_ones_are_written(spark):
    path = tempfile.mkdtemp(prefix="run-part-")
    rows = spark.range(100)
    overwrite_partition(rows, path, "dt", DAY)
    broken = F.when(F.col("id") == 90, F.raise_error(F.lit("stopped by the test"))).cast("bigint")
    with pytest.raises(Exception, match="stopped by the test"):
        overwrite_partition(rows.select(F.coalesce(broken, F.lit(1)).alias("id")), path, "dt", DAY)
    assert spark.read.orc(path).count() == 100
