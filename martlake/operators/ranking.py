"""Exact ranking over a whole result, or within large groups, without a single-task window.

``rank()`` over a window with no partition (or a partition holding a third of the data) moves
all of those rows into one task. Instead:

1. count rows per distinct (group, value) — combined map-side, so a value shared by millions of
   rows becomes one row;
2. range-partition those counts by (group, value) and checkpoint them, so every later use sees
   the same partitioning;
3. inside each range partition, the rank of a value is one plus the rows with a greater value
   before it in the partition plus the rows of the same group in earlier partitions (a table
   of one row per group and partition);
4. join the rank back to the rows on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import cut_lineage


def global_rank(df: DataFrame, metric: str, rank_col: str = "rank", descending: bool = True,
                partition_by: list[str] | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """``rank()`` of ``metric`` over all rows, or within ``partition_by`` groups of any size.

    Ties share a rank and the next rank skips; nulls rank last.
    """
    keys = list(partition_by or [])
    order = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    values = df.groupBy(*keys, metric).agg(F.count(F.lit(1)).alias("_n"))
    ranged = cut_lineage(
        values.repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys], order)
        .withColumn("_part", F.spark_partition_id()))

    within = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    sizes = ranged.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(k).alias(f"_okey_{i}") for i, k in enumerate(keys)],
                           F.col("_part").alias("_opart"),
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    on = [local["_part"] == offsets["_opart"]]
    on += [local[k].eqNullSafe(offsets[f"_okey_{i}"]) for i, k in enumerate(keys)]
    ranks = local.join(offsets, on).select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        F.col(metric).alias("_value"),
        (F.col("_offset") + F.col("_before") + F.lit(1)).cast("int").alias(rank_col))

    cond = [df[metric].eqNullSafe(ranks["_value"])]
    cond += [df[k].eqNullSafe(ranks[f"_key_{i}"]) for i, k in enumerate(keys)]
    joined = df.join(ranks, cond, "left")
    return joined.drop("_value", *[f"_key_{i}" for i in range(len(keys))])
