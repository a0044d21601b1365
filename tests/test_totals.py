"""Totals that move on from day to day equal totals over all days."""

import datetime as dt

from pyspark.sql import functions as F

from martlake.operators.totals import moved_on, totals

SCHEMA = "who string, day date, n bigint, amount decimal(16,2)"
SUMS = ["n", "amount"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _daily(spark, rows):
    return spark.createDataFrame([(who, dt.date(2025, 1, day), n, None) for who, day, n in rows],
                                 SCHEMA).withColumn("amount", F.col("n").cast("decimal(16,2)") / 4) \
        .select("who", "day", "n", F.col("amount").cast("decimal(16,2)"))


def test_rebuilt_days_change_only_their_own_share(spark):
    old = [("a", 1, 5), ("a", 3, 2), ("b", 2, 1), ("c", 3, 4), (None, 3, 9)]
    new = [("a", 1, 5), ("a", 3, 7), ("b", 2, 1), ("b", 3, 1), ("c", 3, 4), ("d", 4, 6), (None, 3, 1)]
    previous = totals(_daily(spark, old), "who", "day", SUMS)
    before = _daily(spark, [r for r in old if r[1] >= 3])
    after = _daily(spark, [r for r in new if r[1] >= 3])
    # Reading the history fails, so it isn't read.
    history = _daily(spark, new).withColumn("n", F.raise_error(F.lit("read")).cast("bigint"))
    got = moved_on(previous, before, after, history, "who", "day", SUMS)
    assert _rows(got) == _rows(totals(_daily(spark, new), "who", "day", SUMS))


def test_keys_that_lose_a_day_are_added_up_again(spark):
    old = [("a", 1, 5), ("a", 3, 2), ("b", 3, 1), ("c", 2, 8), ("c", 3, 1)]
    new = [("a", 1, 5), ("c", 2, 8), ("c", 3, 2)]  # a's last day and b's only one are gone
    args = (_daily(spark, [r for r in rows if r[1] == 3]) for rows in (old, new))
    got = moved_on(totals(_daily(spark, old), "who", "day", SUMS), *args, _daily(spark, new),
                   "who", "day", SUMS)
    assert _rows(got) == _rows(totals(_daily(spark, new), "who", "day", SUMS))
