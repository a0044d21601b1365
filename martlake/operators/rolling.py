"""Several date ranges in one scan, and report horizons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZONS = (1, 7, 30)


def range_sums(daily: DataFrame, keys: list[str], date_col: str, day: _dt.date,
               measures: dict[str, str], ranges: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per key, the sum of each measure over the last ``n`` days up to ``day`` for every ``n``.

    The input is first cut to the widest range (so the scan prunes), then a single aggregation
    computes every range with conditional sums. A range with no rows sums to 0. ``measures`` maps
    input column to output prefix; outputs are ``{prefix}_{n}d`` in the order of ``ranges``.
    """
    widest = max(ranges)
    first = day - _dt.timedelta(days=widest - 1)
    scoped = daily.where((F.col(date_col) >= F.lit(first)) & (F.col(date_col) <= F.lit(day)))
    aggs = []
    for n in ranges:
        start = day - _dt.timedelta(days=n - 1)
        inside = F.col(date_col) >= F.lit(start)
        for column, prefix in measures.items():
            dtype = daily.schema[column].dataType
            value = F.when(inside, F.col(column)).otherwise(F.lit(0).cast(dtype))
            aggs.append(F.sum(value).cast(dtype).alias(f"{prefix}_{n}d"))
    return scoped.groupBy(*keys).agg(*aggs)


def with_horizons(df: DataFrame, date_col: str, day: _dt.date,
                  horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Repeat each row once per horizon ``n`` whose days ``day-n+1..day`` contain its date.

    Rows are first cut to the widest horizon so the scan can prune; the fan-out is at most
    ``len(horizons)`` copies of the remaining rows.
    """
    widest = max(horizons)
    scoped = df.where((F.col(date_col) > F.lit(day - _dt.timedelta(days=widest)))
                      & (F.col(date_col) <= F.lit(day)))
    fan = F.explode(F.array(*[F.lit(n) for n in horizons])).alias("recent_days")
    exploded = scoped.select("*", fan)
    return exploded.where(
        F.col(date_col) > F.date_sub(F.lit(day), F.col("recent_days")))
