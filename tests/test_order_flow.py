"""The merged order fact equals a rebuild, in whatever order and however late its rows arrive."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martlake.plans.warehouse import facts, order_flow
from martlake.sources.extracts import read_extract

FIRST = dt.date(2025, 9, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _rebuilt(extracts, day):
    return _rows(facts.trade_flow(*(e.where(F.col("dt") <= F.lit(day)) for e in extracts), day))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_arrival_order_gives_the_rebuilt_fact(spark, folder):
    """Each row lands in one of six extracts drawn from its values, before or after its time."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    extracts = []
    for name in order_flow.EXTRACTS:
        rows = read_extract(spark, source, name)
        drawn = F.pmod(F.xxhash64(F.lit(name), *rows.columns), F.lit(6)).cast("int")
        extracts.append(rows.withColumn("dt", F.date_add(F.lit(FIRST), drawn * 9)).persist())
    table = order_flow.flow_table(spark, tempfile.mkdtemp(prefix="run-flow-"))
    for turn in range(6):
        day = FIRST + dt.timedelta(days=9 * turn)
        today = (e.where(F.col("dt") == F.lit(day)) for e in extracts)
        order_flow.merge_news(order_flow.order_news(*today), table, day)
        merged = order_flow.order_flow(table)
        assert _rows(merged) == _rebuilt(extracts, day), day
    assert merged.count() == merged.select("order_id").distinct().count() > 0


def test_a_new_store_merges_the_days_in_turn(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-flow-")
    day = FIRST + dt.timedelta(days=3)
    extracts = [read_extract(spark, sf0001, name) for name in order_flow.EXTRACTS]
    assert _rows(order_flow.merge_up_to(spark, sf0001, path, day)) == _rebuilt(extracts, day)
    assert order_flow.flow_table(spark, path).number == 4
    day += dt.timedelta(days=1)
    assert _rows(order_flow.merge_up_to(spark, sf0001, path, day)) == _rebuilt(extracts, day)
    assert order_flow.flow_table(spark, path).number == 5


def test_merging_many_days_reads_each_extract_once(spark, sf0001, monkeypatch):
    """Once for its first day and once for its rows, however many days are merged."""
    reads = []

    def counted(*args, **kwargs):
        reads.append(args[2])
        return read_extract(*args, **kwargs)

    monkeypatch.setattr(order_flow, "read_extract", counted)
    order_flow.merge_up_to(spark, sf0001, tempfile.mkdtemp(prefix="run-flow-"),
                           FIRST + dt.timedelta(days=2))
    assert sorted(reads) == sorted(order_flow.EXTRACTS * 2)


def test_a_merge_replaces_only_partitions_that_change(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-flow-")
    day = dt.date(2025, 10, 16)
    order_flow.first_load(spark, sf001, path, day - dt.timedelta(days=1))
    replaced = set(order_flow.merge_day(spark, sf001, path, day))
    # The open orders, the day, earlier finish days that late rows reach, and the waiting rows.
    late = {f"part_dt={day - dt.timedelta(days=n)}" for n in (1, 2)}
    always = {"part_dt=9999-12-31", f"part_dt={day}", "part_dt=1970-01-01"}
    assert always <= replaced <= always | late
    # Nothing of the fact changes when the day is run again.
    assert order_flow.merge_day(spark, sf001, path, day) == ["part_dt=1970-01-01"]
