"""SimHash near-duplicate groups, with links found in blocks of the fingerprints.

Fingerprints are cut into two blocks more than the bits by which linked ones may differ, so every
linked pair agrees on at least two whole blocks. Each pair of blocks is a join key, and the pairs
that meet are verified by their Hamming distance. Where very many fingerprints agree on a key, as
those of near copies do, they are keyed anew by the fingerprints halfway between them, and each is
linked to one member of its new group: the same components, without every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.words import slices
from martlake.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints under one key that are still compared pair by pair.
PAIRWISE_SIZE = 32


def _shingle_digests(text: bytes, size: int) -> bytes:
    words = text.lower().split()
    grams = zip(*(words[k:] for k in range(size))) if len(words) > size else [words] * bool(words)
    return b"".join([xxhash.xxh64_digest(b" ".join(g), HASH_SEED) for g in grams])


def simhash(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if it is in over half the shingles' hashes."""
    digests = [_shingle_digests(t, shingle) if t else b""
               for t in texts.cast(pa.large_binary()).to_pylist()]
    counts = np.array([len(d) // 8 for d in digests])
    full = np.flatnonzero(counts)
    prints = np.zeros((len(texts), 8), np.uint8)
    if len(full):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        prints[full] = np.packbits(2 * ones > counts[full, None], axis=1)
    return prints.view(">u8").reshape(-1).astype(np.uint64)


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = simhash(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)],
                                             names=["doc_id", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _within(center: Column, bits: Column, radius: int) -> Column:
    """All values that differ from ``center`` in at most ``radius`` of ``bits``."""
    ball = F.array(center)
    for _ in range(radius):
        ball = F.array_distinct(F.flatten(F.transform(ball, lambda x: F.concat(
            F.array(x), F.transform(bits, lambda bit: x.bitwiseXOR(bit))))))
    return ball


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect the ids of all fingerprints differing in at most ``max_bits``.

    ``prints`` holds distinct fingerprints, each with one ``id``.
    """
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keys = F.array(*(F.struct(F.lit(k).alias("pair"),
                              F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("blocks"))
                     for k, m in enumerate(masks)))
    keyed = prints.select("id", "fingerprint", F.inline(keys))
    crowded = keyed.groupBy("pair", "blocks").count().where(F.col("count") > PAIRWISE_SIZE) \
        .select("pair", "blocks")

    few = keyed.join(crowded, ["pair", "blocks"], "left_anti")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = few.join(few.select("pair", "blocks", F.col("id").alias("b"),
                                F.col("fingerprint").alias("other")), ["pair", "blocks"]) \
        .where((F.col("id") < F.col("b")) & (distance <= max_bits)) \
        .select(F.col("id").alias("a"), "b")

    free = F.array(*(F.array(*(F.lit(_signed(1 << bit)) for bit in range(64) if not m >> bit & 1))
                     for m in masks))[F.col("pair")]
    inner = max_bits // 2
    many = keyed.join(crowded, ["pair", "blocks"], "left_semi").select(
        "id", "fingerprint", "pair",
        F.explode(_within(F.col("fingerprint"), free, max_bits - inner)).alias("middle"))
    # Whoever is within ``inner`` bits of the middle is within max_bits of all others around it.
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("middle"))) <= inner
    hubs = many.groupBy("pair", "middle").agg(F.min(F.when(near, F.col("id"))).alias("a"),
                                              F.count("*").alias("n")).where("n > 1").drop("n")
    stars = many.join(hubs, ["pair", "middle"]).select("a", F.col("id").alias("b"))
    return pairs.unionByName(stars.where("a != b")).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and group: doc_id, fingerprint, component_id.

    Texts are lower-cased (A-Z) and cut at ASCII white space; shingles are ``shingle`` consecutive
    words, repeats included. Documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; component_id is the least doc_id that links lead to, itself included.

    A text with fewer words is one shingle. Null and empty texts have fingerprint 0 and are linked
    like any other. Rows that repeat a doc_id each keep their own fingerprint and group. A null doc_id
    is never the least; a group of only such rows has a null component_id. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(documents, shingle))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(link_fingerprints(distinct, max_bits))
    components = distinct.join(groups, distinct["id"] == groups["node"], "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
