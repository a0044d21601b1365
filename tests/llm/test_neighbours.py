"""Nearest neighbours against all pairs, and vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

from martlake.llm.neighbours import nearest_neighbours


def test_most_true_neighbours_are_found(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = frame.orderBy("vec_id").toPandas()
    unit = np.stack(rows.embedding).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    found = nearest_neighbours(frame, F.col("vec_id") % 5 == 0).toPandas()
    hits = total = 0
    for k in np.flatnonzero(rows.vec_id % 5 == 0):
        cosines = unit @ unit[k]
        cosines[k] = -2
        mine = found[found.query_id == rows.vec_id[k]].sort_values("rank")
        assert list(mine["rank"]) == [1, 2, 3, 4, 5] and (np.diff(mine.score) <= 0).all()
        hits += len(set(rows.vec_id[np.argsort(-cosines)[:5]]) & set(mine.vec_id))
        total += 5
    assert hits >= 0.9 * total


def test_copies_ties_and_unusable_vectors(spark):
    nan = float("nan")
    vectors = [(k, [1.0, 2.0, 3.0]) for k in range(9)] + [
        (10, [0.0] * 3), (11, None), (12, [1.0, None, 2.0]), (13, [nan, 1.0, 1.0]), (14, [1.0]),
        (15, [float("inf"), 1.0, 1.0]), (None, [1.0, 2.0, 3.0]), (3, [1.0, 2.0, 3.0])]
    frame = spark.createDataFrame([(k, v, 0) for k, v in vectors],
                                  "vec_id long, embedding array<float>, rank int")
    found = nearest_neighbours(frame, F.col("vec_id").isin(0, 8, 10, 11)).collect()
    near = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
            for q in (0, 8)}
    assert near == {0: [1, 2, 3, 4, 5], 8: [0, 1, 2, 3, 4]} and len(found) == 10
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_outliers_get_all_their_neighbours(spark):
    # Made-up vectors: a narrow cone, and three queries on its far side.
    random = np.random.default_rng(3)
    unit = np.eye(64)[0] + 0.3 * random.normal(size=(2000, 64)) / 8
    unit[:3] *= -1
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(unit)],
                                  "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") < 3).collect()
    for k in range(3):
        cosines = unit @ unit[k]
        cosines[k] = -2
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == k)
        assert mine == list(enumerate(np.argsort(-cosines)[:5].tolist(), 1))


def test_few_vectors_are_all_neighbours(spark):
    one = np.random.default_rng(3).normal(size=64)
    frame = spark.createDataFrame([(1, one.tolist()), (2, (-one).tolist())],
                                  "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(1, 1, 2), (2, 1, 1)]
    assert all(abs(r.score + 1) < 1e-12 for r in found)
