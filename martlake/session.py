"""Spark session helpers.

Jobs never read the clock or a machine-local folder on their own: shared scratch space comes from
``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session (local times are computed zone-free anyway),
# AQE for runtime join selection / skew splitting / partition coalescing, ANSI left on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.orc.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "martlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: jobs that cut lineage or stage tables must not fall
    back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # SparkContext appends a random child folder; its parent is the configured root.
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder below the shared checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and continue from the stored copy.

    Used where a frame is read twice and both reads must see the same rows and partitioning,
    and where a plan would otherwise overwrite a folder it reads. Survives lost executors,
    unlike a cache or a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
