"""Best-fit packing of tokenized documents into training sequences of a fixed length.

The plan is made on the histogram of piece lengths, which has at most one entry per length however
many documents there are: a sequence is begun with the longest piece left, its gap is filled
exactly by one, two or three available lengths where possible, and by the best fit otherwise; the
same combination is then used as often as the counts allow. Pieces of one length are
interchangeable, so each only needs its number among them to find its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.bpe import SLICE_BYTES, ForcedBoundaryEncoder, read_vocabulary
from martlake.llm.names import unused
from martlake.llm.words import slices
from martlake.session import cut_lineage

CAPACITY = 2048
END_ID = 0


def token_pieces(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into pieces of ``capacity`` ids.

    Columns: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32
    (over little-endian unsigned 32-bit ids) and, if ``with_ids``, ids (binary, in that form).
    A null or empty text is its end id alone. ``vocabulary``: path of the tokenizer file.
    """
    tokenizer_file = read_vocabulary(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(tokenizer_file)
        for batch in slices(batches, size=SLICE_BYTES):
            ids, rows = encoder.encode_flat(batch.column("text"))
            ids = np.insert(ids, rows[1:], end_id).astype("<u4")
            ends = rows[1:] + np.arange(1, len(batch) + 1)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            pieces = -(-(ends - starts) // capacity)
            doc = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = starts[doc] + piece * capacity
            end = np.minimum(begin + capacity, ends[doc])
            data = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * capacity),
                "length": pa.array(end - begin),
                "ids_crc32": pa.array([zlib.crc32(x) for x in data], pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(data, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids binary" * with_ids)


def _exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths that are left and add up to ``gap``; longest first."""
    if counts[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (counts[longer] > 0) & (counts[total - longer] > (longer * 2 == total))
        if fits.any():
            first = int(longer[fits.argmax()])
            return [first, total - first]
        return None

    if found := pair(gap):
        return found
    for first in np.flatnonzero(counts[:gap - 1])[::-1].tolist():
        if gap - first > 2 * first:
            break  # the first of three is the longest
        counts[first] -= 1  # so that no pair needs the same piece again
        rest = pair(gap - first)
        counts[first] += 1
        if rest:
            return [first, *rest]
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each; ``counts[k]`` pieces have length k.

    ``len(counts) - 1`` is the capacity. Every piece is used once.
    """
    counts, capacity, plan = counts.copy(), len(counts) - 1, []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            chosen = [longest]
            counts[longest] -= 1
            gap = capacity - longest
            while gap and (fill := _exact_fill(counts, gap)
                           or [int(k) for k in np.flatnonzero(counts[:gap + 1])[-1:]]):
                chosen += fill
                gap -= sum(fill)
                np.subtract.at(counts, fill, 1)
            need = Counter(chosen)
            more = min(int(counts[k]) // n for k, n in need.items())
            for k, n in need.items():
                counts[k] -= more * n
            plan.append((chosen, more + 1))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first number among its pieces, first sequence, offset)."""
    taken: Counter[int] = Counter()
    places: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for chosen, times in plan:
        offset = 0
        for length in chosen:
            places.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in places.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and offset at which each is placed, gapless from 0.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; other columns are kept. Repeated
    rows are packed each. An empty table gives an empty one.
    """
    # Read twice below; tokenizing once is enough, and both reads must see the same partitions.
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    group, before_it, own = (unused(pieces, name) for name in ("group", "before", "number"))
    pieces = cut_lineage(pieces).withColumn(group, F.expr("spark_partition_id()"))
    # Pieces of one length are numbered within groups, since one length may hold most of them.
    sizes = pieces.groupBy("length", group).agg(F.count("*").alias("n"))
    histogram = sizes.groupBy("length").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy()] = histogram["n"].to_numpy()
    places = _places(plan_sequences(counts))
    before = sizes.select("length", group, (F.sum("n").over(
        Window.partitionBy("length").orderBy(group)) - F.col("n")).alias(before_it))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            times = np.bincount(lengths, minlength=capacity + 1)
            numbers = np.empty(len(batch), np.int64)
            numbers[order] = np.arange(len(batch)) - np.repeat(np.cumsum(times) - times, times)
            numbers += seen[lengths]
            seen += times
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)],
                                             names=[*batch.schema.names, own])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            numbers = batch.column(own).to_numpy() + batch.column(before_it).to_numpy()
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows):
                    table = places[int(lengths[rows[0]])]
                    at = table[np.searchsorted(table[:, 0], numbers[rows], side="right") - 1]
                    sequence[rows] = at[:, 1] + numbers[rows] - at[:, 0]
                    offset[rows] = at[:, 2]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                names=[*names, "sequence_id", "offset"])

    zero = F.lit(0).cast("bigint")
    numbered = pieces.mapInArrow(number, pieces.withColumn(own, zero).schema)
    return numbered.join(before, ["length", group]).mapInArrow(
        place, pieces.select(*names, zero.alias("sequence_id"), zero.alias("offset")).schema)
