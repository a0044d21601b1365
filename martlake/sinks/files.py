"""Writers: ORC with Snappy, partition-aware overwrites, tab-separated reports, report history.

Rules the writers keep:

- Overwrites are dynamic: they touch only the partitions present in the data, and the old rows stay
  until all new ones are written, so a write that fails leaves the table as it was.
- A dynamic overwrite with zero rows clears nothing, so "replace day D" always goes through
  :func:`overwrite_partition`.
- Nothing overwrites a path that the same plan is reading. Tables that a job reads and updates are
  kept by :mod:`martlake.sinks.versions`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def partition_folder(column: str, value) -> str:
    """The folder name of a partition by a date, a number or a plain text."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return f"{column}={value}"


def write_orc(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """Store as ORC with Snappy compression (nested columns included)."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.orc(path)


def overwrite_partition(df: DataFrame, path: str, column: str, value, fmt: str = "orc") -> str:
    """Replace exactly one partition ``column=value`` of a table folder, even with zero rows.

    Other partitions are untouched. The old rows stay until the new ones are written. A column of
    ``df`` with the partition's name is ignored.
    """
    target = f"{path.rstrip('/')}/{partition_folder(column, value)}"
    counted = Observation()
    rows = df.drop(column).observe(counted, F.count(F.lit(1)).alias("rows"))
    _overwrite(rows.withColumn(column, F.lit(value)), path, [column], fmt)
    if counted.get["rows"] == 0:
        none = df.sparkSession.createDataFrame([], df.drop(column).schema)
        if fmt == "tsv":
            write_tsv(none, target)
        else:
            none.write.mode("overwrite").format(fmt).save(target)
    return target


def overwrite_dynamic(df: DataFrame, path: str, partition_by: list[str], fmt: str = "orc") -> None:
    """Route rows by their partition columns and replace only the partitions present.

    Rows are first clustered by the partition columns, so that small partitions get few files and
    large ones are split over several tasks. Give it complete partitions, since each partition it
    touches is replaced whole.
    """
    _overwrite(df.hint("rebalance", *map(F.col, partition_by)), path, partition_by, fmt)


def _overwrite(df: DataFrame, path: str, partition_by: list[str], fmt: str) -> None:
    rows = _as_lines(df, partition_by) if fmt == "tsv" else df
    writer = (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by))
    if fmt == "orc":
        writer = writer.option("compression", "snappy")
    writer.format("text" if fmt == "tsv" else fmt).save(path)


# How characters that would end a field or a line are written.
TSV_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _field(name: str, is_text: bool) -> Column:
    text = F.col(f"`{name}`").cast("string")
    if is_text:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for plain, escaped in TSV_ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit("\\N"))


def _as_lines(df: DataFrame, partition_by: list[str]) -> DataFrame:
    fields = [_field(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields
              if f.name not in partition_by]
    return df.select(F.concat_ws("\t", *fields).alias("value"), *partition_by)


def write_tsv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """Reports as headerless tab-separated text; null is ``\\N``, empty text stays empty.

    Tabs, line ends and backslashes inside a text are written as ``\\t``, ``\\n``, ``\\r`` and
    ``\\\\``; :func:`martlake.sources.extracts.read_tsv` turns them back.
    """
    _as_lines(df, partition_by or []).write.mode(mode).partitionBy(*partition_by or []).text(path)


def append_report(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Report history as old rows UNION new rows (duplicates dropped).

    Write the result to a new location: never overwrite ``history``'s own folder in the plan
    that reads it.
    """
    return history.unionByName(new_rows).distinct()


# How catalog tables read the text that :func:`write_tsv` writes.
_TSV_TABLE = r"csv OPTIONS (sep '\t', nullValue '\\N', emptyValue '', quote '', escape '')"


def register_table(spark: SparkSession, name: str, df_schema_source: DataFrame, path: str,
                   partition_by: list[str] | None = None, fmt: str = "orc") -> None:
    """Drop and recreate a catalog table over ``path`` and recover its partitions.

    A table over text files (``tsv``) shows tabs, line ends and backslashes as they are escaped.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partition_clause = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    source = _TSV_TABLE if fmt == "tsv" else fmt
    spark.sql(f"CREATE TABLE {name} ({_ddl(df_schema_source)}) USING {source} "
              f"{partition_clause}LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def date_partitions(df: DataFrame, column: str) -> DataFrame:
    """Distinct partition values present in ``df`` (small: one row per day)."""
    return df.select(F.col(column)).distinct()
