"""Streaming join of order lines with their order headers, whichever of the two arrives first.

Lines and headers are both streams. Each waits in state for its counterpart; as a line is created
with its order, the watermark frees what is older than the lateness bound. Joined lines are
appended to a folder that other streams read, each line once even across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.plans.codes import ORDER_CREATED

LATENESS = "3 days"
# Lines are created with their order; the bound only has to be wide enough to never part them.
APART = "1 day"

PAID_LINES = ("id bigint, user_id bigint, sku_id bigint, sku_num bigint, "
              "split_total_amount decimal(16,2), order_time timestamp_ntz")


def paid_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of orders that the monitor counts as paid, with the order's user and time."""
    lines = details.withColumn("_line_event", F.col("create_time").cast("timestamp")) \
        .withWatermark("_line_event", LATENESS).dropDuplicatesWithinWatermark(["id"])
    heads = orders.where(F.col("order_status") == ORDER_CREATED).select(
        F.col("id").alias("_order"), "user_id", F.col("create_time").alias("order_time"),
        F.col("create_time").cast("timestamp").alias("_order_event")) \
        .withWatermark("_order_event", LATENESS).dropDuplicatesWithinWatermark(["_order"])
    apart = F.expr(f"INTERVAL {APART}")
    together = (F.col("order_id") == F.col("_order")) \
        & (F.col("_line_event") >= F.col("_order_event") - apart) \
        & (F.col("_line_event") <= F.col("_order_event") + apart)
    return lines.join(heads, together).select(
        "id", "user_id", "sku_id", "sku_num", "split_total_amount", "order_time")


def append_paid_lines(details: DataFrame, orders: DataFrame, output_dir: str,
                      checkpoint_dir: str) -> None:
    """Join everything that has arrived and append it to ``output_dir``."""
    paid_lines(details, orders).writeStream.outputMode("append").format("parquet") \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True) \
        .start(output_dir).awaitTermination()


def read_paid_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The appended lines as a stream.

    One trigger takes all new files: those of one join batch cover the same days, so taking only
    some of them would let the watermark pass the others.
    """
    return spark.readStream.schema(PAID_LINES).parquet(output_dir)
