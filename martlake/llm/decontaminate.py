"""Benchmark decontamination by winnowed fingerprints.

Every window of consecutive words is represented by the smallest hash among its word k-grams.
Two equal windows always choose the same k-gram, so each shared span of at least one window
meets in a join on fingerprints; a hit is then extended to the window's whole text, which must be
equal as well. A bit table of the benchmark's fingerprints, of fixed size whatever the benchmark,
lets tasks over the documents drop windows that cannot match before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import Words, slices, split_words
from martlake.session import cut_lineage

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Slots of the bit table: 2 MB however large the benchmark is. A full table drops nothing.
FILTER_SLOTS = 1 << 24

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = ("struct<fingerprint: bigint, span: string, start: int, length: int>")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _gram_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on (row ends are the caller's matter)."""
    each = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()),
                       np.uint64, len(words.distinct))[words.codes]
    n = len(each) - size + 1
    total = each[:n].copy()
    for k in range(1, size):
        total *= _MULTIPLIER
        total += each[k:k + n]
    return _mixed(total)


def _windows(words: Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of every window of ``length`` words that lies within one row."""
    if len(words.codes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = _gram_hashes(words, gram)
    n = len(words.codes) - length + 1
    least = grams[:n].copy()
    for k in range(1, length - gram + 1):
        np.minimum(least, grams[k:k + n], out=least)
    whole = np.ones(n, bool)
    for back in range(1, length):
        ends = words.first[1:] - back
        whole[ends[(ends >= 0) & (ends < n)]] = False
    starts = np.flatnonzero(whole)
    return starts, least[starts]


def _window_lists(words: Words, picked: list[tuple[np.ndarray, np.ndarray, int]]) -> pa.Array:
    """Per row, its picked windows as structs."""
    starts = np.concatenate([s for s, _, _ in picked])
    prints = np.concatenate([f for _, f, _ in picked]).view(np.int64)
    lengths = np.concatenate([np.full(len(s), size, np.int32) for s, _, size in picked])
    order = np.argsort(starts, kind="stable")
    starts, prints, lengths = starts[order], prints[order], lengths[order]
    row = np.searchsorted(words.first, starts, side="right") - 1
    spans = []
    for start, size in zip(starts.tolist(), lengths.tolist()):
        codes = pa.array(words.codes[start:start + size])
        spans.append(b" ".join(words.distinct.take(codes).to_pylist()).decode())
    items = pa.StructArray.from_arrays(
        [pa.array(prints), pa.array(spans, pa.string()),
         pa.array((starts - words.first[row]).astype(np.int32)), pa.array(lengths)],
        names=["fingerprint", "span", "start", "length"])
    offsets = np.searchsorted(starts, words.first).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), items)


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """(item_id, fingerprint, span, length) of every window of every item."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            counts = np.diff(words.first)
            picked = [(*_windows(words, window, gram), window)]
            for short in range(1, window):
                starts = words.first[:-1][counts == short]
                if len(starts):
                    picked.append((starts, _gram_hashes(words, short)[starts], short))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), _window_lists(words, picked)],
                names=["item_id", "windows"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return (items.mapInArrow(windows, f"item_id string, windows array<{_WINDOW}>")
            .select("item_id", F.inline("windows")).drop("start").distinct())


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """Bit table of all fingerprints; at most FILTER_SLOTS / 64 words reach the driver."""
    slot = F.expr(f"fingerprint & {FILTER_SLOTS - 1}")
    rows = (windows.select(slot.alias("slot"))
            .groupBy(F.expr("slot >> 6").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")).toArrow())
    table = np.zeros(FILTER_SLOTS // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def find_contamination(documents: DataFrame, benchmark: DataFrame,
                       window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Documents with the benchmark passages they contain.

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters. A passage
    is ``window`` consecutive words of an item, or all words of a shorter item. Returns one row
    per document: doc_id, n_words, n_hit (words inside any passage), item_ids (sorted strings)
    and hits (start and end word of each passage found).

    A null or empty text has no words. Items without words are ignored; items that share a text
    are all reported. Rows that agree in doc_id and text give one row. Other columns are ignored.
    """
    gram = min(gram, window)
    windows = _benchmark_windows(benchmark, window, gram)
    bits = _filter_bits(windows)
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            picked = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), window)]
            for length in lengths:
                starts, prints = _windows(words, length, min(gram, length)
                                          if length == window else length)
                slot = prints & np.uint64(FILTER_SLOTS - 1)
                bit = bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)) \
                    .astype(np.uint8)
                kept = (bit & 1).astype(bool)
                picked.append((starts[kept], prints[kept], length))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array(np.diff(words.first)), _window_lists(words, picked)],
                names=["doc_id", "text_key", "n_words", "windows"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        candidates, f"doc_id {id_type}, text_key bigint, n_words bigint, windows array<{_WINDOW}>")

    # Each distinct window once, so copies among the items do not multiply the documents' rows.
    distinct = windows.select("fingerprint", "span", "length").distinct() \
        .withColumn("window_id", F.xxhash64("span"))
    found = docs.select("doc_id", "text_key", "n_words", F.inline_outer("windows")) \
        .join(distinct, ["fingerprint", "span", "length"], "left")
    hit = F.when(F.col("window_id").isNotNull(),
                 F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    per_doc = cut_lineage(found.groupBy("doc_id", "text_key", "n_words").agg(
        F.array_sort(F.collect_set(hit)).alias("hits"),
        F.array_sort(F.collect_set("window_id")).alias("window_ids")))

    # Documents that hold the same windows hold the same items: resolve each such set once.
    items = (per_doc.where(F.size("window_ids") > 0).select("window_ids").distinct()
             .select("window_ids", F.explode("window_ids").alias("window_id"))
             .join(windows.select(F.xxhash64("span").alias("window_id"), "item_id"), "window_id")
             .groupBy("window_ids").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["end"], h["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(a["end"], h["start"])))
            .alias("n")),
        lambda a: a["n"])
    clean = per_doc.where(F.size("window_ids") == 0) \
        .withColumn("item_ids", F.array().cast("array<string>"))
    return per_doc.join(items, "window_ids").unionByName(clean).select(
        "doc_id", "n_words", covered.alias("n_hit"), "item_ids", "hits")
