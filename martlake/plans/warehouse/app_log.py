"""Ingest of the raw app log: text lines in, page views by local day and unreadable lines out."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.timecols import local_time_from_epoch_ms
from martlake.plans.warehouse.facts import PAGE_VIEW_COLUMNS, page_views
from martlake.sinks.files import write_orc
from martlake.sinks.versions import StateTable
from martlake.sources.schemas import BEHAVIOR_LOG

_SPACE = " \t\n\x0b\f\r"
# Page view columns that are no texts.
_TYPES = {"during_time": "bigint", "view_time": "timestamp_ntz", "date_id": "date"}


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (line_id, line) with ``log``, the parsed entry, null if the line is unreadable.

    A readable line is one JSON object and nothing else, with an object ``common`` and an integer
    ``ts``. An object that names a field twice is unreadable.
    """
    text = F.btrim("line", F.lit(_SPACE))
    # The parser ignores what follows a value. Only a single value fits both kinds of brackets.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"line":'), text, F.lit("}")))
    entry = F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))

    def part(path: str) -> Column:
        return F.try_variant_get("entry", path, "variant")

    def fields(name: str) -> Column:
        return F.struct(*(F.try_variant_get("entry", f"$.{name}.{f.name}", f.dataType.simpleString())
                          .alias(f.name) for f in BEHAVIOR_LOG[name].dataType.fields)).alias(name)

    whole = F.coalesce(F.schema_of_variant(part("$.ts")) == "BIGINT", F.lit(False))
    readable = F.col("line").isNotNull() & _is_object(F.col("entry")) & _is_object(part("$.common")) \
        & whole
    log = F.struct(fields("common"), F.when(_is_object(part("$.page")), fields("page")).alias("page"),
                   F.try_variant_get("entry", "$.ts", "bigint").alias("ts"))
    return lines.select("line_id", "line", entry.alias("entry")).select(
        "line_id", "line", F.when(readable, log).alias("log"))


# One row for each readable line; lines with one text have one time, so they share a day.
_LINES = "text string, line_id bigint, has_page boolean, date_id date"
_COUNTS = "stored bigint, repeated bigint, without_page bigint, date_id date"
_UNREADABLE = "line_id bigint, line string"
_VIEWS = "text string, line_id bigint, " + ", ".join(
    f"{name} {_TYPES.get(name, 'string')}" for name in PAGE_VIEW_COLUMNS)


def _by_day(spark: SparkSession, store_dir: str, name: str, schema: str) -> StateTable:
    return StateTable(spark, f"{store_dir}/{name}", schema, "date_id")


def ingest_app_log(lines: DataFrame, store_dir: str) -> DataFrame:
    """Add raw log lines to the page views under ``store_dir``; return all stored views.

    Lines with the same text count once, under their lowest id, also if they come in different
    runs. A log may thus be ingested in any parts and order, and lines may be ingested again: the
    store ends up the same. Only the local days that the given lines belong to are read and
    replaced. ``unreadable`` holds line_id and full text of the lines that are set aside.
    """
    spark = lines.sparkSession
    parsed = parsed_lines(lines).withColumn("text", F.sha2("line", 256)).persist()
    _set_aside(parsed.where("log IS NULL").select("line_id", "line"), f"{store_dir}/unreadable")

    readable = parsed.where("log IS NOT NULL")
    told = readable.select("text", "line_id", F.col("log.page").isNotNull().alias("has_page"),
                           F.to_date(local_time_from_epoch_ms("log.ts")).alias("date_id"))
    days = [r.date_id for r in told.select("date_id").distinct().collect()]
    seen = _by_day(spark, store_dir, "lines", _LINES)
    views = _by_day(spark, store_dir, "views", _VIEWS)
    if days:
        seen.replace(seen.read(days).unionByName(told).distinct(), days)
        _by_day(spark, store_dir, "counts", _COUNTS).replace(_day_counts(seen.read(days)), days)
        new = page_views(readable.select("log.*", "line_id", "text"), dedupe=False,
                         also=["text", "line_id"])
        # Equal texts have equal views; they collapse in each task before they are shuffled.
        once = views.read(days).unionByName(new).groupBy("text").agg(
            F.min("line_id").alias("line_id"), F.first(F.struct(*PAGE_VIEW_COLUMNS)).alias("view"))
        views.replace(once.select("text", "line_id", "view.*"), days)
    parsed.unpersist()
    return views.read().select("line_id", *PAGE_VIEW_COLUMNS)


def _set_aside(lines: DataFrame, path: str) -> None:
    """Append the lines that ``path`` doesn't hold yet."""
    try:
        known = lines.sparkSession.read.schema(_UNREADABLE).orc(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        known = lines.limit(0)
    known = known.select(F.col("line_id").alias("_id"), F.col("line").alias("_line"))
    same = F.col("line_id").eqNullSafe(F.col("_id")) & F.col("line").eqNullSafe(F.col("_line"))
    write_orc(lines.distinct().join(known, same, "left_anti"), path, mode="append")


def _day_counts(seen: DataFrame) -> DataFrame:
    texts = seen.groupBy("date_id", "text").agg(F.count(F.lit(1)).alias("copies"),
                                                F.first("has_page").alias("has_page"))
    return texts.groupBy("date_id").agg(
        F.count_if("has_page").alias("stored"), F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(~F.col("has_page")).alias("without_page"))


def line_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row with the lines ever ingested: stored, repeated, without_page and unreadable."""
    counts = _by_day(spark, store_dir, "counts", _COUNTS).read().agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name)
          for name in ("stored", "repeated", "without_page")))
    unreadable = spark.read.schema(_UNREADABLE).orc(f"{store_dir}/unreadable")
    return counts.crossJoin(unreadable.agg(F.count(F.lit(1)).alias("unreadable")))  # one row each
