"""Totals to date, and moving them on from one day to the next without reading all days again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _added_up(rows: DataFrame, key: str, sums: list[str]) -> DataFrame:
    return rows.groupBy(key).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        *(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in sums))


def _days(daily: DataFrame, key: str, date_col: str, sums: list[str]) -> DataFrame:
    return daily.where(F.col(key).isNotNull()).select(
        key, F.col(date_col).alias("first_day"), F.col(date_col).alias("last_day"), *sums)


def totals(daily: DataFrame, key: str, date_col: str, sums: list[str]) -> DataFrame:
    """Per key (null excluded): ``first_day``, ``last_day`` and the sum of each column of ``sums``."""
    return _added_up(_days(daily, key, date_col, sums), key, sums)


def moved_on(previous: DataFrame, before: DataFrame, after: DataFrame, history: DataFrame,
             key: str, date_col: str, sums: list[str]) -> DataFrame:
    """The totals ``previous`` after some days were rebuilt.

    ``before`` holds the rows of these days that ``previous`` counts, ``after`` their new rows. Only
    keys that lost a day are added up again from ``history``, all rows as they are now; without such
    keys it is not read.
    """
    gone = _days(before, key, date_col, sums).select(
        key, *(F.lit(None).cast("date").alias(c) for c in ("first_day", "last_day")),
        *((-F.col(c)).cast(before.schema[c].dataType).alias(c) for c in sums))
    result = _added_up(previous.select(key, "first_day", "last_day", *sums).unionByName(gone)
                       .unionByName(_days(after, key, date_col, sums)), key, sums)
    lost = before.join(after, [key, date_col], "left_anti").select(key).distinct()
    if lost.where(F.col(key).isNotNull()).isEmpty():
        return result
    again = totals(history.join(lost, key, "left_semi"), key, date_col, sums)
    return result.join(lost, key, "left_anti").unionByName(again)
