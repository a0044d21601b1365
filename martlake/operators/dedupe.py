"""Deduplication and latest-version selection.

Both are expressed as aggregations so Spark combines map-side before the shuffle: a key that
holds a third of all rows collapses to one row per task before it is exchanged, unlike a
``row_number`` window that ships and sorts every row of the hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key when rows equal in the key are copies (repeated extract rows)."""
    return df.dropDuplicates(keys)


# Marks for rows that may have copies: 64 in a word, and so many words at most.
_MARK_WORDS = 1 << 20


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every different row once, like ``distinct``, for inputs in which few rows have copies.

    A first pass over the rows shuffles only their hashes and marks those that come more than once.
    The marks have a fixed number of bits, so they can always be broadcast. Rows without a mark have
    no copy and stay where they are; only the others are compared whole. ``df`` is read three times.
    """
    def word(row_hash: Column) -> Column:
        return F.pmod(row_hash, F.lit(_MARK_WORDS))

    def bit(row_hash: Column) -> Column:
        return F.shiftrightunsigned(row_hash, 58).cast("int")

    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    repeated = df.select(row_hash.alias("_hash")).groupBy("_hash").count().where("count > 1")
    marks = repeated.groupBy(word(F.col("_hash")).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(F.col("_hash"))))
        .alias("_marks"))
    marked = df.withColumn("_word", word(row_hash)).join(F.broadcast(marks), "_word", "left")
    has_copies = F.coalesce(F.getbit("_marks", bit(row_hash)) == 1, F.lit(False))
    single = marked.where(~has_copies).select(df.columns)
    return single.unionAll(marked.where(has_copies).select(df.columns).distinct())


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key; nulls in ``order`` count as oldest.

    Remaining ties are broken by the full row so reruns pick the same version.
    """
    others = [c for c in df.columns if c not in keys]
    ranking = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), ranking).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")
