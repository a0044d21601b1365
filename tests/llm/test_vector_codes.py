"""Vector codes against distances between every part and every entry."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from martlake.llm import jobs
from martlake.llm.vector_codes import choose_pivots, compress_vectors, nearest_entries


def _all_distances(vectors, books):
    return np.square(vectors[:, :, None] - books[None]).sum(-1)


def _learned(vectors, parts, entries, rounds):
    """Codebooks from distances between all parts and entries; ``vectors``: [row, part, place]."""
    books = vectors[:entries].swapaxes(0, 1).copy()
    for _ in range(rounds):
        nearest = _all_distances(vectors, books).argmin(2)
        for p in range(parts):
            for e in range(books.shape[1]):
                members = vectors[nearest[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(0) // len(members)
    return books


@pytest.mark.parametrize("width", [1, 2, 8])
def test_bounds_never_hide_the_nearest_entry(width):
    rng = np.random.default_rng(width)
    rows, entries = rng.integers(-9, 9, (4000, width)), rng.integers(-9, 9, (16, width))
    pivots = choose_pivots(entries)
    to_pivots = np.sqrt(_all_distances(rows[:, None], pivots[None])[:, 0]).astype(np.int32)
    nearest, squares = nearest_entries(rows, to_pivots, entries, pivots)
    distances = _all_distances(rows[:, None], entries[None])[:, 0]
    assert (nearest == distances.argmin(1)).all() and (squares == distances.min(1)).all()


def test_codes_of_all_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    vectors = np.floor(4096 * np.array([r.embedding for r in rows], float)).astype(np.int64)
    vectors = vectors.reshape(len(rows), 8, -1)
    books = _learned(vectors, 8, 16, 6)
    distances = _all_distances(vectors, books)
    errors, of_label = distances.min(2).sum(1).tolist(), Counter()
    for row, error in zip(rows, errors):
        of_label[row.label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = [(r.vec_id, bytes(code).hex(), error, of_label[r.label], digest)
            for r, code, error in zip(rows, distances.argmin(2).tolist(), errors)]
    assert sorted(map(tuple, jobs.vector_codes(spark, sf001).collect())) == want


def test_odd_vectors(spark):
    nan, one = math.nan, [1.5, -2.25, 0.1, 0.0]
    vectors = [(3, one), (3, one), (5, [0.0] * 4), (6, None), (7, []), (8, [1.0, None, 2.0, 3.0]),
               (9, [nan, 1.0, 1.0, 1.0]), (10, [math.inf, 1.0, 1.0, 1.0]), (11, [1.0, 2.0]), (None, one),
               (12, [1e9, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, str(i), 7) for i, v in vectors],
                                  "vec_id long, embedding array<double>, whole string, row int")
    codes, books = compress_vectors(frame, keep=["whole", "row"], parts=2, scale=10)
    got = sorted((r.vec_id or 0, r.whole, r.row, r.code, r.error) for r in codes.collect())
    assert got == [(0, "None", 7, [0, 0], 0), (3, "3", 7, [0, 0], 0), (3, "3", 7, [0, 0], 0),
                   (5, "5", 7, [2, 2], 0)]
    assert books.shape == (2, 4, 2) and books[0, 0].tolist() == [15, -23]
    codes, books = compress_vectors(frame.limit(0))
    assert codes.collect() == [] and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(frame, parts=3)
