"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

A store is a folder of three Parquet tables, so it can lie wherever Spark can write:

- ``ranks``: (rank, id) of every id in use; the most frequent id has rank 0;
- ``blocks``: (shard, doc_ids, lengths, control, data), a run of documents in ascending doc_id
  order; shards follow each other in the same order. ``data`` holds each id's rank in one to four
  little-endian bytes; ``control`` holds the byte counts less one, two bits an id, lowest first;
- ``tokens``: the ids before ranking, kept while the store is written.

One control byte thus describes four ids, and a table over its 256 values decodes them at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.bpe import SLICE_BYTES, ForcedBoundaryEncoder, read_vocabulary
from martlake.llm.words import slices
from martlake.session import cut_lineage

END_ID = 2
SHARD_DOCUMENTS = 10_000
BLOCK_IDS = 1 << 18
_LEAST_ID = -(1 << 63)

# Byte counts of the four values that a control byte describes.
_SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
_BLOCK = "shard int, doc_ids array<bigint>, lengths array<int>, control binary, data binary"


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    fours[:len(ranks)] = sizes - 1
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``encode_ranks`` was given."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    values = np.zeros((count, 4), np.uint8)
    values[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return values.view("<u4").reshape(-1)


def _tokenized(documents: DataFrame, tokenizer_file: str, end_id: int, shards: int) -> DataFrame:
    """(shard, doc_id, ids) with shards as consecutive ranges of doc_id."""
    steps = [k / shards for k in range(1, shards)]
    bounds = np.array(documents.approxQuantile("doc_id", steps, 0.2 / shards) if steps else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(tokenizer_file)
        if encoder.size > 1 << 16:
            raise ValueError("token files hold vocabularies of up to 65,536 ids")
        for batch in slices(batches, size=SLICE_BYTES):
            ids, rows = encoder.encode_flat(batch.column("text"))
            ids = np.insert(ids, rows[1:], end_id).astype("<u2")
            rows = 2 * (rows + np.arange(len(rows))).astype(np.int32)
            shard = np.searchsorted(bounds,
                                    batch.column("doc_id").fill_null(_LEAST_ID).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), batch.column("doc_id"),
                 pa.Array.from_buffers(pa.binary(), len(batch),
                                       [None, pa.py_buffer(rows), pa.py_buffer(ids)])],
                names=["shard", "doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "shard int, doc_id bigint, ids binary")


def _id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id stands in the corpus; one number per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["id", "n"])

    table = tokens.select("ids").mapInArrow(count, "id bigint, n bigint") \
        .groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 16, np.int64)
    counts[table["id"].to_numpy()] = table["n"].to_numpy()
    return counts


def write_token_files(documents: DataFrame, path: str, vocabulary: str | None = None,
                      end_id: int = END_ID) -> None:
    """Tokenize ``documents`` (doc_id, text) and write their ids, ``end_id`` after each, to ``path``.

    Documents lie in ascending doc_id order. A null or empty text is its end id alone; rows that
    repeat a doc_id are all written, one after the other, and those without one come first. The
    vocabulary, read from the tokenizer file ``vocabulary``, may have up to 65,536 ids.
    """
    spark = documents.sparkSession
    shards = max(1, -(-documents.count() // SHARD_DOCUMENTS))
    tokens = _tokenized(documents, read_vocabulary(vocabulary), end_id, shards)
    tokens.repartition(shards, "shard").sortWithinPartitions("shard", "doc_id") \
        .write.option("compression", "zstd").parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")
    counts = _id_counts(tokens)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(1 << 16, "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank})) \
        .coalesce(1).write.parquet(f"{path}/ranks")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            ends = np.cumsum([len(x.as_buffer()) // 2 for x in batch.column("ids")])
            # A block ends with its shard, or once it holds BLOCK_IDS ids.
            edges = np.flatnonzero(np.diff(shards) | np.diff(ends // BLOCK_IDS)) + 1
            out = []
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                if a < b:
                    ids = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column("ids")[a:b]]
                    control, data = encode_ranks(rank[np.concatenate(ids)])
                    out.append({"shard": int(shards[a]), "control": control, "data": data,
                                "doc_ids": batch.column("doc_id")[a:b].to_pylist(),
                                "lengths": list(map(len, ids))})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int32())), ("control", pa.binary()),
                ("data", pa.binary())]))

    tokens.mapInArrow(blocks, _BLOCK).write.parquet(f"{path}/blocks")


def _decoded(spark: SparkSession, path: str) -> Callable[[pa.RecordBatch], Iterator[tuple]]:
    """A function from a batch of blocks to (block, where each document's ids begin, all ids)."""
    table = spark.read.parquet(f"{path}/ranks").toArrow()  # one row per id of the vocabulary
    by_rank = np.zeros(len(table), "<u4")
    by_rank[table["rank"].to_numpy()] = table["id"].to_numpy()

    def decode(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        for row in range(len(batch)):
            block = batch.slice(row, 1).to_pylist()[0]
            ends = np.cumsum([0, *block["lengths"]])
            yield block, ends, by_rank[decode_ranks(block["control"], block["data"], ends[-1])]

    return decode


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store: (shard, doc_id, ids), ids as little-endian unsigned 32-bit integers."""
    decode = _decoded(spark, path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ends, ids in (found for batch in batches for found in decode(batch)):
            n = len(block["doc_ids"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["shard"]] * n, pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                 pa.Array.from_buffers(pa.binary(), n, [
                     None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])],
                names=["shard", "doc_id", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        documents, "shard int, doc_id bigint, ids binary")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers its decoded ids, as
    little-endian unsigned 32-bit integers. The ids are decoded and summed up in the same task.
    """
    decode = _decoded(spark, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ends, ids in (found for batch in batches for found in decode(batch)):
            n = len(block["doc_ids"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["shard"]] * n, pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                 pa.array(np.diff(ends)),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                names=["shard", "doc_id", "n_tokens", "ids_crc32"])

    rows = cut_lineage(spark.read.parquet(f"{path}/blocks").mapInArrow(
        digest, "shard int, doc_id bigint, n_tokens bigint, ids_crc32 bigint"))
    inner = Window.partitionBy("shard").orderBy("doc_id", "ids_crc32") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)))
    # Shard totals, one row per SHARD_DOCUMENTS documents.
    shards = rows.groupBy("shard").agg(F.max(F.col("within") + F.col("n_tokens")).alias("size"))
    outer = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("size").over(outer), F.lit(0)).alias("before"))
    return rows.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
