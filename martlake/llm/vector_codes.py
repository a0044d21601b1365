"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are learned in rounds, in exact integers. Every part's distances to a few fixed pivots are
measured once and stored with it. In each round the pivots' distances to the entries then bound every
distance between a part and an entry from below: entries are tried in the order of these bounds, and
those that can't be nearest are never measured.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martlake.session import cut_lineage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
PIVOTS = 4
# Larger components would overflow the exact sums.
LARGEST = 32_768


def _lengths(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares).astype(np.int32)


def _squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry."""
    return np.stack([np.square(rows - e).sum(1) for e in entries], axis=1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far from each other: each next one has the largest summed distance."""
    chosen, total = [0], np.zeros(len(entries))
    while len(chosen) < min(count, len(entries)):
        total += np.sqrt(_squares(entries, entries[chosen[-1:]])[:, 0])
        chosen.append(int(np.argmax(np.where(np.isin(np.arange(len(entries)), chosen), -1, total))))
    return entries[chosen]


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of several, and the squared distance to it.

    ``to_pivots`` holds the rows' whole distances to the ``pivots``.
    """
    between = _lengths(_squares(entries, pivots))
    least = np.zeros((len(rows), len(entries)), np.int64)
    for k in range(len(pivots)):
        # Both distances were cut to whole numbers.
        np.maximum(least, np.abs(to_pivots[:, k, None] - between[None, :, k]) - 2, out=least)
    order = np.argsort(least, axis=1, kind="stable")
    best = np.full(len(rows), np.iinfo(np.int64).max)
    nearest = np.zeros(len(rows), np.int64)
    open_rows = np.arange(len(rows))
    for entry in order.T:
        tried = entry[open_rows]
        still = np.square(least[open_rows, tried]) <= best[open_rows]
        open_rows, tried = open_rows[still], tried[still]
        if not len(open_rows):
            break
        square = np.square(rows[open_rows] - entries[tried]).sum(1)
        better = (square < best[open_rows]) \
            | (square == best[open_rows]) & (tried < nearest[open_rows])
        best[open_rows[better]] = square[better]
        nearest[open_rows[better]] = tried[better]
    return nearest, best


class Codebooks:
    """The codebook of every part position: ``entries[part, entry, place in the part]``."""

    def __init__(self, seeds: np.ndarray, parts: int) -> None:
        """Start with the parts of ``seeds``, one vector of whole numbers a row."""
        if seeds.shape[1] % parts:
            raise ValueError(f"{seeds.shape[1]} components can't be cut into {parts} equal parts")
        self.entries = seeds.reshape(len(seeds), parts, -1).swapaxes(0, 1)
        self.pivots = [choose_pivots(e) for e in self.entries]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Whole distances to the pivots: [vector, part, pivot]."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        return np.stack([_lengths(_squares(parts[:, p], pivots))
                         for p, pivots in enumerate(self.pivots)], axis=1)

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stored vectors by part, the entry nearest to each part, and their squared distance."""
        count, parts = len(batch), len(self.entries)
        vectors = batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(count, parts, -1)
        to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(count, parts, -1)
        found = [nearest_entries(vectors[:, p], to_pivots[:, p], self.entries[p], self.pivots[p])
                 for p in range(parts)]
        return vectors, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _usable(embeddings: DataFrame, keep: Sequence[str], scale: int) -> DataFrame:
    """(row, whole): the kept columns, and the components of usable vectors as whole numbers."""
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = embeddings.select(F.struct("vec_id", *keep).alias("row"), "embedding") \
        .where(fits & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where(F.size("embedding") == (usual.n if usual else 0)) \
        .select("row", whole.alias("whole"))


def _next_entries(stored: DataFrame, books: Codebooks) -> np.ndarray:
    """Every entry's mean part, rounded down; an entry without parts stays."""
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            vectors, nearest, _ = books.assign(batch)
            for p in range(shape[0]):
                for e in np.unique(nearest[:, p]):
                    members = vectors[nearest[:, p] == e, p]
                    sums[p, e] += members.sum(0)
                    counts[p, e] += len(members)
        totals = np.concatenate([sums.ravel(), counts.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)],
                                         names=["place", "total"])

    # One row for every number in the codebooks.
    table = stored.mapInArrow(add_up, "place bigint, total bigint") \
        .groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
    totals = table["total"].to_numpy()
    sums, counts = totals[:books.entries.size].reshape(shape), totals[books.entries.size:]
    counts = counts.reshape(*shape[:2], 1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), books.entries)


def compress_vectors(embeddings: DataFrame, keep: Sequence[str] = (), parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks that decode them.

    The codes are rows of vec_id, the columns named in ``keep``, code (one entry number a part) and
    error (summed squared distances to these entries). The codebooks, [part, entry, place], hold
    components times ``scale``, rounded down. They start with the vectors of the ``entries``
    smallest vec_ids and are replaced ``rounds`` times by the means of the parts nearest to them.

    Vectors that are null or empty, hold a null, non-finite or very large component (from 32,768), or
    have another number of components than most take no part. Repeated rows are each encoded and
    count each; fewer vectors than entries give smaller codebooks, and an empty table empty ones.
    """
    kept = _usable(embeddings, keep, scale)
    no_codes = [F.array().cast("array<int>").alias("code"), F.lit(0).cast("bigint").alias("error")]
    seeds: list[Row] = kept.orderBy(F.asc_nulls_last("row.vec_id"), "whole").limit(entries) \
        .select("whole").collect()
    if not seeds:
        return kept.select("row.*", *no_codes), np.zeros((parts, 0, 0), np.int64)
    books = Codebooks(np.array([r.whole for r in seeds], np.int64), parts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = batch.column("whole").flatten().to_numpy().astype(np.int64)
                found = books.distances(vectors.reshape(len(batch), -1)).reshape(len(batch), -1)
                lists = pa.ListArray.from_arrays(
                    np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists],
                                                 names=[*batch.schema.names, "to_pivots"])

    stored = cut_lineage(kept.mapInArrow(
        measure, kept.withColumn("to_pivots", F.array().cast("array<int>")).schema))
    for _ in range(rounds):
        books.entries = _next_entries(stored.select("whole", "to_pivots"), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, nearest, squares = books.assign(batch)
                codes = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * parts,
                    nearest.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), codes, pa.array(squares.sum(1))],
                    names=["row", "code", "error"])

    codes = stored.mapInArrow(encode, kept.select("row", *no_codes).schema)
    return codes.select("row.*", "code", "error"), books.entries
