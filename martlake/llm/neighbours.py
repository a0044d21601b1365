"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A vector is turned by pseudo-random rotations, each three rounds of random signs and a fast Hadamard
transform, and hashed to the signed axis nearest to it. Every table has its own rotation. A query
looks into the buckets of its nearest few axes in each table, and all vectors found there are
ranked by their exact cosine in double precision. Outliers can meet too few vectors that way; they
are compared with all vectors instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import cut_lineage

NEAREST = 5
TABLES = 8
PROBES = 16
SEED = 7
# Vectors that one task compares at once; larger buckets are split.
BUCKET_ROWS = 20_000


def unit_rows(vectors: Sequence[Sequence[float]]) -> np.ndarray:
    """The vectors in double precision, each divided by its length."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _rotated(rows: np.ndarray, table: int, seed: int) -> np.ndarray:
    width = 1 << max(0, int(rows.shape[1] - 1).bit_length())
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    out = np.zeros((len(rows), width))
    out[:, :rows.shape[1]] = rows
    for k in range(3):
        out *= signs[k]
        step = 1
        while step < width:  # fast Hadamard transform; its scale does not matter here
            pairs = out.reshape(len(rows), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                           axis=2).reshape(len(rows), width)
            step *= 2
    return out


def nearest_axes(rows: np.ndarray, table: int, probes: int, seed: int = SEED) -> np.ndarray:
    """For each row, the ``probes`` signed axes nearest to it, the nearest first."""
    turned = _rotated(rows, table, seed)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _with_buckets(vectors: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """``vectors`` with a column of all (table, axis) in which each is to be put or sought."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = unit_rows(batch.column("embedding").to_pylist())
            axes = np.concatenate([nearest_axes(rows, t, probes, seed) + t * 2 * _width(rows)
                                   for t in range(tables)], axis=1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1, dtype=np.int32) * axes.shape[1]),
                pa.array(axes.reshape(-1).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists],
                                             names=[*batch.schema.names, "buckets"])

    return vectors.mapInArrow(
        run, vectors.withColumn("buckets", F.array().cast("array<int>")).schema)


def _width(rows: np.ndarray) -> int:
    return 1 << max(0, int(rows.shape[1] - 1).bit_length())


def _usable(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector has a direction and the usual number of components."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, nearest: int = NEAREST,
                       tables: int = TABLES, probes: int = PROBES, seed: int = SEED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``nearest`` rows found for each row with ``is_query``.

    ``is_query`` is a condition on vec_id. Every other row is a candidate. ``score`` is the cosine;
    ties go to the smaller vec_id. More ``tables`` or ``probes`` find more of the true neighbours
    and compare more vectors. Equal vectors are compared once, so many copies cost no more than one.
    A query whose buckets hold too few others is compared with every vector, so each query has
    ``nearest`` result rows, or one for every other row if there are fewer.

    Rows without a vec_id and vectors that are null, zero, hold null or non-finite components, or have another number of
    components than most take no part. Repeated rows count once. A query without other rows has no result rows.
    """
    rows = _usable(embeddings)
    # Of equal vectors only the smallest ids can be among the nearest (one may be the query).
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ids = rows.withColumn("place", place).where(F.col("place") <= nearest + 1) \
        .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    vectors = cut_lineage(ids)
    queries = rows.where(is_query).distinct().withColumnRenamed("vec_id", "query_id")
    asked = vectors.join(queries.select("embedding").distinct(), "embedding", "left_semi") \
        .withColumn("query", F.col("ids")[0])

    stored = cut_lineage(_with_buckets(vectors, tables, 1, seed)
                         .select("embedding", "ids", F.explode("buckets").alias("bucket")))
    # A large bucket is split among tasks, and its queries go to each part. One row per bucket.
    parts = F.broadcast(stored.groupBy("bucket").agg(
        F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts")))
    left = stored.join(parts, "bucket").select(
        "bucket", F.pmod(F.xxhash64("ids"), F.col("parts")).cast("int").alias("part"),
        "embedding", "ids")
    right = _with_buckets(asked.select("query", "embedding"), tables, probes, seed) \
        .select("query", "embedding", F.explode("buckets").alias("bucket")).join(parts, "bucket") \
        .select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                "query", "embedding")

    def compare(found: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"query": [], "ids": [], "score": []}
        if len(found) and len(asking):
            stored_rows = unit_rows(found["embedding"].to_pylist())
            ids, who = found["ids"].to_pylist(), asking["query"].to_pylist()
            first = np.array([i[0] for i in ids])
            for at in range(0, len(asking), 256):
                sought = unit_rows(asking["embedding"][at:at + 256].to_pylist())
                close = sought @ stored_rows.T
                for query, row, cosines in zip(who[at:at + 256], sought, close):
                    few = np.arange(len(ids))
                    if len(ids) > nearest + 1:  # with all that tie, up to rounding
                        edge = np.partition(cosines, len(ids) - nearest - 1)[-nearest - 1]
                        few = np.flatnonzero(cosines >= edge - 1e-12)
                    # One order of summation, whichever group a pair meets in.
                    exact = np.array([np.sum(row * stored_rows[k]) for k in few])
                    for k in np.lexsort((first[few], -exact))[:nearest + 1]:
                        out["query"].append(query)
                        out["ids"].append(ids[few[k]])
                        out["score"].append(float(exact[k]))
        return pa.table(out, schema=pa.schema([
            ("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    def nearest_lists(stored: DataFrame, asking: DataFrame) -> DataFrame:
        """(query, near): the best of all stored vectors with the bucket and part of a query."""
        keys = ["bucket", "part"]
        found = stored.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(
            compare, "query bigint, ids array<bigint>, score double")
        # At most (nearest + 1) vectors for each group that a query is in; only the best are kept.
        near = found.select("query", "score", F.explode("ids").alias("vec_id")) \
            .groupBy("query", "vec_id").agg(F.max("score").alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return near.withColumn("place", F.row_number().over(best)) \
            .where(F.col("place") <= nearest + 1).groupBy("query") \
            .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))

    # Each list holds the query itself too.
    lists = cut_lineage(asked.select("query", "embedding")
                        .join(nearest_lists(left, right), "query", "left"))
    wanted = min(nearest + 1, vectors.select(F.explode("ids")).distinct().count())
    is_short = F.coalesce(F.size("near"), F.lit(0)) < wanted
    short = lists.where(is_short).select("query", "embedding")
    if n_short := short.count():
        # Blocks of queries against blocks of vectors, each pair of blocks a group of its own.
        query_blocks, blocks = (-(-n // BUCKET_ROWS) for n in (n_short, vectors.count()))
        everything = vectors.select(
            F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("bucket"),
            F.pmod(F.xxhash64("ids"), F.lit(blocks)).cast("int").alias("part"), "embedding", "ids")
        asking = short.select(
            F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("bucket"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"), "query", "embedding")
        lists = lists.where(~is_short).unionByName(
            short.join(nearest_lists(everything, asking), "query"))
    answers = queries.join(lists, "embedding")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, nearest)
    return answers.select("query_id", F.posexplode(others).alias("rank", "n")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"), "n.score")
