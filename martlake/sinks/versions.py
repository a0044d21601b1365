"""State tables: partitions that a job reads, updates and replaces, all of them at once.

Every write goes to a folder of its own below ``<table>/rows``. Then one small file in
``<table>/switches`` tells which partitions that folder replaces, and readers take for each
partition the folder of its latest switch. A write that fails or stops before its switch changes
nothing, however many partitions it replaces, and a job may read the partitions that it replaces.

One job at a time may write a table. Folders that no partition uses any more stay until the
storage's own expiry rules take them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.sinks.files import partition_folder

_SWITCH = "number bigint, version string, written array<string>, cleared array<string>"


class StateTable:
    """The table under ``path``; ``schema`` declares all columns, ``column`` the partitions.

    It is read as of its creation or its own last :meth:`replace`. A table that was never written
    is empty.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.empty = spark.createDataFrame([], schema)
        self.number = 0
        # Each partition folder ever replaced, with the write that holds its rows; None if empty.
        self.places: dict[str, str | None] = {}
        try:
            switches = spark.read.schema(_SWITCH).json(f"{self.path}/switches").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            switches = []
        for switch in sorted(switches, key=lambda r: r.number):  # one row for each write
            self._apply(switch.number, switch.version, switch.written, switch.cleared)

    def _apply(self, number: int, version: str, written: Iterable[str], cleared: Iterable[str]):
        self.number = number
        self.places.update(dict.fromkeys(cleared))
        self.places.update(dict.fromkeys(written, version))

    def was_replaced(self, value) -> bool:
        """Whether the partition ``value`` was ever written, also without rows."""
        return partition_folder(self.column, value) in self.places

    def read(self, values: Iterable | None = None) -> DataFrame:
        """All rows, or only those of the partitions ``values``."""
        names = self.places if values is None else \
            {partition_folder(self.column, value) for value in values}
        folders = [f"{self.path}/rows/version={self.places[name]}/{name}" for name in sorted(names)
                   if self.places.get(name)]
        if not folders:
            return self.empty
        return self.spark.read.schema(self.empty.schema).option("basePath", f"{self.path}/rows") \
            .orc(folders).select(*self.empty.columns)

    def replace(self, rows: DataFrame, values: Iterable | None = None) -> list[str]:
        """Replace the partitions ``values`` and any other that ``rows`` belong to, all at once.

        A listed partition without rows becomes empty; without ``values`` the whole table is
        replaced. Returns the names of the replaced partition folders.
        """
        version = f"v{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/version={version}"
        # Large partitions are split over several tasks and small ones share a task.
        rows.select(*self.empty.columns).hint("rebalance", F.col(self.column)) \
            .write.partitionBy(self.column).option("compression", "snappy").orc(folder)
        files = self.spark.read.schema(self.empty.schema).orc(folder).inputFiles()
        written = {file.rsplit("/", 2)[1] for file in files}
        named = self.places if values is None else \
            {partition_folder(self.column, value) for value in values}
        cleared = set(named) - written

        def texts(names):
            return F.array(*map(F.lit, sorted(names))).cast("array<string>")

        self.spark.range(0, 1, 1, 1).select(
            F.lit(self.number + 1).alias("number"), F.lit(version).alias("version"),
            texts(written).alias("written"), texts(cleared).alias("cleared")) \
            .write.mode("append").json(f"{self.path}/switches")
        self._apply(self.number + 1, version, written, cleared)
        return sorted(written | cleared)
