"""Operators: distributed rank equals a window rank; latest version; range sums."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlake.operators.dedupe import distinct_rows, latest_per_key
from martlake.operators.ranking import global_rank
from martlake.operators.rolling import range_sums, with_horizons


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([None] + list(range(40))))
            for i in range(n)]


def test_global_rank_matches_window_rank(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v long")
    ours = {r.id: r.rank for r in global_rank(df, "v", num_partitions=7).collect()}
    window = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert ours == {r.id: r.rank for r in window.collect()}


def test_partitioned_rank_matches_window_rank(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v long")
    ours = {r.id: r.rank for r in global_rank(df, "v", partition_by=["g"],
                                              num_partitions=5).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    assert ours == {r.id: r.rank for r in df.withColumn("rank", F.rank().over(w)).collect()}


def test_latest_per_key_nulls_are_oldest(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), None, "old"), (1, dt.date(2025, 1, 1),
                                                 dt.datetime(2025, 1, 1, 5), "new"),
         (1, dt.date(2024, 12, 1), dt.datetime(2025, 6, 1), "earlier dt"),
         (2, dt.date(2025, 1, 1), None, "only")],
        "id long, dt date, t timestamp_ntz, v string")
    got = {r.id: r.v for r in latest_per_key(df, ["id"], ["dt", "t"]).collect()}
    assert got == {1: "new", 2: "only"}


def test_range_sums_and_horizons(spark):
    day = dt.date(2025, 10, 16)
    offsets = [0, 6, 7, 29, 30, -1]
    df = spark.createDataFrame([(1, day - dt.timedelta(days=o), 1) for o in offsets],
                               "k long, d date, x long")
    row = range_sums(df, ["k"], "d", day, {"x": "x"}).first()
    assert (row.x_7d, row.x_30d) == (2, 4)
    fan = with_horizons(df, "d", day).groupBy("recent_days").count().collect()
    assert {r.recent_days: r["count"] for r in fan} == {1: 1, 7: 2, 30: 4}


def test_numbered_steps_match_a_window_on_a_huge_group(spark):
    from martlake.operators.sequence import numbered_steps
    rnd = random.Random(3)
    # Made-up views: one group holds most rows (null session), with many ties on the order.
    rows = [(rnd.choice([None, None, None, "s1", "s2"]), rnd.randint(0, 40),
             rnd.choice(["home", "cart", None])) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, t long, v string")
    order = [F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first()]
    ours = numbered_steps(df, "g", ["t", "v"], "v", num_partitions=9)
    w = Window.partitionBy("g").orderBy(*order)
    plain = df.select("g", F.row_number().over(w).alias("step"), "v",
                      F.lead("v").over(w).alias("next_value"),
                      F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"))
    def key(r):
        return (r[0] is None, r[0] or "", r[1])

    assert sorted(map(tuple, ours.collect()), key=key) == sorted(map(tuple, plain.collect()), key=key)


def test_distinct_rows_keeps_each_different_row_once(spark):
    rows = [(None, None), (None, "a"), ("a", None), ("a", "a"), (None, None), ("b", "c"), ("b", "c")]
    rows += [(str(n % 700), "x") for n in range(1000)]
    df = spark.createDataFrame(rows, "a string, b string").selectExpr("struct(a, b) AS pair", "b")
    kept = [tuple(r) for r in distinct_rows(df.repartition(5)).collect()]
    assert len(kept) == len(set(kept)) and set(kept) == {tuple(r) for r in df.collect()}


def test_rows_without_a_copy_are_not_shuffled(spark):
    df = spark.range(0, 4000, 1, 4).select("id", F.spark_partition_id().alias("part"))
    parts = distinct_rows(df).groupBy(F.spark_partition_id()).agg(
        F.count_distinct("part").alias("n"), F.count("id").alias("rows")).collect()
    assert [(r.n, r.rows) for r in parts] == [(1, 1000)] * 4
