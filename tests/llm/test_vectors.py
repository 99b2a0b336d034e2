"""Nearest neighbours against comparing all vectors."""

from __future__ import annotations

import numpy as np

from tripfold.llm.vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def test_finds_most_of_the_true_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4000, 32)).astype(np.float32) * rng.uniform(0.5, 2, (4000, 1)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies of one vector
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [float("inf")] * 32), (None, [1.0] * 32), (5005, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 4000, 20))
    hits, exact = 0, vectors.astype(float)
    for query, own in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(4000), -scores.round(9)))[:20]
        assert sorted(own) == list(range(1, 21))
        assert all(abs(scores[v] - s) < 1e-9 for v, s in own.values())
        hits += len(set(best) & {v for v, _ in own.values()})
    assert hits >= 0.9 * 20 * len(found)
    assert [found[100][r][0] for r in range(1, 21)] == list(range(101, 121)) or max(exact @ exact[100]) > exact[100] @ exact[100]


def test_few_and_no_vectors(spark):
    rows = nearest_vectors(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], SCHEMA), "vec_id % 20 = 0").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(rows, key=lambda r: r.rank)] == [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0").count() == 0
