"""Streaming hourly SKU activity: favourites, cart additions and monitor-paid lines per SKU and
event hour, updated as extract files arrive.

- Each source is a file stream read with its declared schema.
- Order lines are first joined with their headers, themselves a stream
  (:mod:`martlake.streaming.paid_lines`), so a header may arrive after its lines.
- Every row counts once by its id, and every user once per SKU and hour. Both are keys of one
  duplicate removal, so the users of a busy hour are spread over all tasks and the hour's own state
  is a handful of sums. The watermark evicts hours older than ``LATENESS``.
- Every micro-batch's updated rows are written to ``updates/batch_id=<n>`` with an overwrite of
  that folder, so a replayed batch after a restart rewrites the same rows (exactly once). The
  current table is the newest version of each (SKU, hour).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.numbers import MONEY
from martlake.functions.timecols import hour_start
from martlake.operators.dedupe import latest_per_key
from martlake.session import cut_lineage, scratch_path
from martlake.sinks.files import overwrite_partition
from martlake.sources.schemas import CART_INFO, FAVOR_INFO, ORDER_DETAIL, ORDER_INFO
from martlake.streaming.paid_lines import LATENESS, append_paid_lines, read_paid_lines

SOURCES = {"favor_info": FAVOR_INFO, "cart_info": CART_INFO, "order_detail": ORDER_DETAIL,
           "order_info": ORDER_INFO}

RESULT_COLUMNS = ["sku_id", "hour_dt", "favor_uc", "cart_uc", "cart_num", "pay_uc", "pay_num",
                  "pay_amt"]
RESULT_SCHEMA = ("sku_id bigint, hour_dt timestamp_ntz, favor_uc bigint, cart_uc bigint, "
                 "cart_num bigint, pay_uc bigint, pay_num bigint, pay_amt decimal(16,2)")


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def with_event_hour(stream: DataFrame, time_col: str) -> DataFrame:
    """Watermark the stream on its local event hour."""
    # The event time is the row's local hour itself, so grouping by it needs no window and
    # lines up with local hours whatever the session time zone.
    return stream.withColumn("_event", hour_start(time_col).cast("timestamp")) \
        .withWatermark("_event", LATENESS)


def activity_stream(favors: DataFrame, carts: DataFrame, paid: DataFrame) -> DataFrame:
    """Tagged activity rows (kind, id, user text, sku, hour, units, amount, event time)."""
    def tagged(rows, kind, time_col, units, amount):
        return with_event_hour(rows, time_col).select(
            F.lit(kind).alias("kind"), "id", F.col("user_id").cast("string").alias("who"), "sku_id",
            hour_start(time_col).alias("hour_dt"), units.cast("bigint").alias("units"),
            amount.cast(MONEY).alias("amount"), "_event")

    none = F.lit(0)
    return tagged(favors.where(F.col("is_cancel") == "0"), "favor", "create_time", none, none) \
        .unionByName(tagged(carts, "cart", "create_time", F.col("sku_num"), none)) \
        .unionByName(tagged(paid, "pay", "order_time", F.col("sku_num"),
                            F.col("split_total_amount")))


def hourly_counts(activity: DataFrame) -> DataFrame:
    """Per SKU and event hour: distinct users per kind, units and amount (stateful)."""
    # Each row is taken once for its own sake and once for its user's; repeats of either go.
    aspects = F.array(F.struct(F.lit("row").alias("of"), F.col("id").cast("string").alias("key")),
                      F.struct(F.lit("user").alias("of"), F.col("who").alias("key")))
    keys = ["kind", "of", "key", "sku_id", "hour_dt", "_event"]
    once = activity.select("*", F.inline(aspects)).where(F.col("key").isNotNull()) \
        .dropDuplicates(keys)

    def users(kind):
        return F.count_if((F.col("kind") == kind) & (F.col("of") == "user"))

    def total(kind, column, dtype):
        wanted = (F.col("kind") == kind) & (F.col("of") == "row")
        return F.coalesce(F.sum(F.when(wanted, F.col(column))), F.lit(0)).cast(dtype)

    # Grouping by the watermarked event hour lets Spark evict hours older than the lateness.
    return once.groupBy("sku_id", "hour_dt", "_event").agg(
        users("favor").alias("favor_uc"),
        users("cart").alias("cart_uc"),
        total("cart", "units", "bigint").alias("cart_num"),
        users("pay").alias("pay_uc"),
        total("pay", "units", "bigint").alias("pay_num"),
        total("pay", "amount", MONEY).alias("pay_amt")).drop("_event")


def _write_batch(output_dir: str, columns: list[str] = RESULT_COLUMNS):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*columns).write.mode("overwrite")
         .option("compression", "snappy").orc(f"{output_dir}/updates/batch_id={batch_id}"))
    return write


def start_updates(counts: DataFrame, columns: list[str], output_dir: str, checkpoint_dir: str,
                  available_now: bool = True):
    """Run a stateful hourly aggregation, writing each batch's updated rows exactly once."""
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_write_batch(output_dir, columns))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hourly_activity(spark: SparkSession, output_dir: str,
                            columns: list[str] = RESULT_COLUMNS,
                            schema: str = RESULT_SCHEMA) -> DataFrame:
    """The table as of the last committed batch: newest version of each (SKU, hour).

    Reads the newest compacted snapshot (if any) and only the update batches after it, so the
    cost does not grow with the stream's age once :func:`compact_hourly_activity` runs.
    """
    empty = spark.createDataFrame([], schema)
    upto, snapshot = _newest_snapshot(spark, output_dir, columns)
    parts = [] if snapshot is None else [snapshot.withColumn("batch_id", F.lit(upto))]
    try:
        updates = spark.read.orc(f"{output_dir}/updates")
        if upto is not None:
            updates = updates.where(F.col("batch_id") > F.lit(upto))
        parts.append(updates.select(*columns, F.col("batch_id").cast("long")))
    except AnalysisException:
        pass
    if not parts:
        return empty
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    newest = latest_per_key(rows, ["sku_id", "hour_dt"], ["batch_id"])
    return newest.select(*columns)


def _newest_snapshot(spark: SparkSession, output_dir: str, columns: list[str]):
    try:
        snapshots = spark.read.orc(f"{output_dir}/snapshots")
    except AnalysisException:
        return None, None
    upto = snapshots.agg(F.max("upto")).first()[0]  # one number per snapshot folder
    return upto, snapshots.where(F.col("upto") == F.lit(upto)).select(*columns)


def compact_hourly_activity(spark: SparkSession, output_dir: str,
                            columns: list[str] = RESULT_COLUMNS,
                            schema: str = RESULT_SCHEMA) -> int | None:
    """Write the current table as a snapshot tagged with the last batch it includes.

    Later reads start from the newest snapshot; earlier batches stay where they are (nothing
    is deleted) but are no longer read. Returns the batch id covered, or None before the first
    batch.
    """
    try:
        updates = spark.read.orc(f"{output_dir}/updates")
    except AnalysisException:
        return None
    upto = updates.agg(F.max("batch_id")).first()[0]
    table = cut_lineage(current_hourly_activity(spark, output_dir, columns, schema))
    overwrite_partition(table, f"{output_dir}/snapshots", "upto", upto)
    return upto


def arrived_activity(spark: SparkSession, folders: dict[str, str], store_dir: str,
                     globs: dict[str, str] | None = None, max_files_per_trigger: int | None = None
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Favourite, cart and paid-line streams over the ``folders`` of the four ``SOURCES``.

    Lines and headers that have arrived are joined first; the joined lines and the progress of the
    join lie under ``store_dir``.
    """
    favors, carts, details, orders = (
        read_stream(spark, folders[name], schema, (globs or {}).get(name), max_files_per_trigger)
        for name, schema in SOURCES.items())
    append_paid_lines(details, orders, f"{store_dir}/paid_lines", f"{store_dir}/paid_progress")
    return favors, carts, read_paid_lines(spark, f"{store_dir}/paid_lines")


def hourly_activity_from_folders(spark: SparkSession, folders: dict[str, str], store_dir: str,
                                 globs: dict[str, str] | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived in the folders of the four ``SOURCES``; return the table.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is consumed in steps.
    """
    streams = arrived_activity(spark, folders, store_dir, globs, max_files_per_trigger)
    start_updates(hourly_counts(activity_stream(*streams)), RESULT_COLUMNS, f"{store_dir}/table",
                  f"{store_dir}/progress").awaitTermination()
    return current_hourly_activity(spark, f"{store_dir}/table")


def in_one_folder(source_dir: str) -> tuple[dict[str, str], dict[str, str]]:
    """Folders and file patterns of the ``SOURCES`` when all their files lie in ``source_dir``."""
    return {name: source_dir for name in SOURCES}, {name: f"{name}*.parquet" for name in SOURCES}


def hourly_activity_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None
                           ) -> DataFrame:
    """Stream the favourite, cart and order extracts of ``source_dir`` into the hourly table.

    Progress and output live under ``store_dir`` (a fresh shared folder if None); running again
    with the same folder resumes from the saved progress.
    """
    store = (store_dir or scratch_path(spark, "hourly_activity")).rstrip("/")
    folders, globs = in_one_folder(source_dir)
    return hourly_activity_from_folders(spark, folders, store, globs)
