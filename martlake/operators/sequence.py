"""Step numbering and "next value" within ordered groups of any size.

``row_number`` and ``lead`` over a window put each group in one task. A group can be huge (all
views without a session, say), so here:

1. rows are reduced to distinct (group, order key) tuples with their multiplicity — rows tied
   on the whole order key are interchangeable, so only their count matters;
2. the tuples are range-partitioned on (group, order key) and checkpointed, so both uses below
   see one partitioning;
3. inside each range partition a window numbers the tuples and finds the next tuple; a table
   of one row per (group, partition) supplies the offset from earlier partitions and the first
   tuple of the next partition, which stitches groups that span partitions;
4. tuples are expanded back to one row per original row with its step number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import cut_lineage


def numbered_steps(df: DataFrame, group: str, order_by: list[str], value: str,
                   num_partitions: int | None = None) -> DataFrame:
    """One row per input row: ``group``, ``step`` (1-based), ``value``, ``next_value`` (the
    value at ``step + 1``) and ``has_next`` (whether step + 1 exists in the group).

    Rows are ordered by the ``order_by`` columns ascending, nulls first. ``value`` must be one
    of them, so rows tied on the whole order are interchangeable.
    """
    order: list[Column] = [F.col(c).asc_nulls_first() for c in order_by]
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in df.columns if c != group]
    tuples = df.groupBy(group, *keys).agg(F.count(F.lit(1)).alias("_m"))
    ranged = cut_lineage(
        tuples.repartitionByRange(parts, F.col(group).asc_nulls_first(), *order)
        .withColumn("_part", F.spark_partition_id()))

    local = Window.partitionBy(group, "_part").orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        group, "_part", value, "_m",
        F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_before"),
        F.lead(value).over(local).alias("_next_local"),
        F.lead(F.lit(1)).over(local).isNotNull().alias("_more_local"))

    # Struct comparison orders nulls first, as ``order`` does.
    first_in_part = F.min_by(value, F.struct(*[F.col(c) for c in order_by]))
    parts_of_group = ranged.groupBy(group, "_part").agg(
        F.sum("_m").alias("_size"), first_in_part.alias("_first"))
    by_part = Window.partitionBy(group).orderBy("_part")
    stitched = parts_of_group.select(
        F.col(group).alias("_g"), F.col("_part").alias("_p"),
        F.coalesce(F.sum("_size").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead("_first").over(by_part).alias("_next_part"),
        F.lead(F.lit(1)).over(by_part).isNotNull().alias("_more_parts"))

    joined = within.join(stitched, (within["_part"] == stitched["_p"])
                         & within[group].eqNullSafe(stitched["_g"]))
    start = F.col("_offset") + F.col("_before") + F.lit(1)
    expanded = joined.select(
        group, value, "_m", "_more_local", "_more_parts", "_next_local", "_next_part",
        start.alias("_start"),
        F.explode(F.sequence(F.lit(0), F.col("_m") - F.lit(1))).alias("_i"))
    last_copy = F.col("_i") == F.col("_m") - F.lit(1)
    next_value = (F.when(~last_copy, F.col(value))
                  .when(F.col("_more_local"), F.col("_next_local"))
                  .otherwise(F.col("_next_part")))
    has_next = ~last_copy | F.col("_more_local") | F.col("_more_parts")
    return expanded.select(
        group, (F.col("_start") + F.col("_i")).alias("step"), value,
        next_value.alias("next_value"), has_next.alias("has_next"))
