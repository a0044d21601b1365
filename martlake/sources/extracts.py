"""Readers for raw extracts, tab-separated staging text, JSON logs and relational tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from martlake.sinks.files import TSV_ESCAPES
from martlake.sources.schemas import BEHAVIOR_LOG, EXTRACTS


def as_date(value) -> _dt.date:
    """Accept a date, ``yyyy-MM-dd`` or compact ``yyyyMMdd`` text as one business date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text)


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str, start=None, end=None,
                 schema: StructType | None = None) -> DataFrame:
    """Read one raw extract with its declared schema, optionally limited to ``dt`` in [start, end].

    The path may be one Parquet file or a ``dt=``-partitioned folder; either way the ``dt``
    filter reaches the scan (partition pruning or pushed Parquet filter).
    """
    df = spark.read.schema(schema or EXTRACTS[name]).parquet(extract_path(source_dir, name))
    return filter_days(df, "dt", start, end)


def read_lookup(spark: SparkSession, source_dir: str, source: str, day=None) -> DataFrame:
    """One of the small reference extracts that share the ``lookups`` file, cut to ``dt = day``."""
    rows = spark.read.parquet(extract_path(source_dir, "lookups")).where(F.col("source") == source)
    return filter_days(rows, "dt", day, day)


def filter_days(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    cond: Column | None = None
    if start is not None:
        cond = F.col(column) >= F.lit(as_date(start))
    if end is not None:
        upper = F.col(column) <= F.lit(as_date(end))
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def _unescaped(text: Column) -> Column:
    """Turn the escapes of a tab-separated text back; other backslashes stay as they are."""
    def plain(part: Column) -> Column:
        for char, escaped in TSV_ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    # What lies between two escaped backslashes holds no other backslash than those of escapes.
    parts = F.transform(F.split(text, r"\\\\", -1), plain)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def read_tsv(spark: SparkSession, path: str, schema: StructType, escaped: bool = True) -> DataFrame:
    """Headerless tab-separated text: ``\\N`` is null, empty text stays empty.

    Lines are split on tabs directly (no quoting), and each field is cast to its declared type;
    a value that does not fit its type fails the read. Escapes as written by
    :func:`martlake.sinks.files.write_tsv` are turned back unless ``escaped`` is false. Partition
    columns of a ``key=value`` folder layout are kept.
    """
    raw = spark.read.text(path)
    fields = F.split(F.col("value"), "\t", -1)
    columns = []
    for i, field in enumerate(schema.fields):
        text = F.get(fields, i)
        value = _unescaped(text) if escaped and isinstance(field.dataType, StringType) else text
        columns.append(F.when(text == "\\N", F.lit(None)).otherwise(value)
                       .cast(field.dataType).alias(field.name))
    partitions = [c for c in raw.columns if c != "value"]
    return raw.select(*columns, *partitions)


def read_behavior_log_json(spark: SparkSession, path: str) -> DataFrame:
    """The nested app log stored as JSON lines, read with its declared schema."""
    return spark.read.schema(BEHAVIOR_LOG).option("mode", "PERMISSIVE").json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 1, properties: dict | None = None) -> DataFrame:
    """Read a relational table, split into ``num_partitions`` parallel ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and num_partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
