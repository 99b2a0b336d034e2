"""Clusters against measuring every vector's distance from every centre."""

from __future__ import annotations

import hashlib

import numpy as np

from tripfold.llm import jobs
from tripfold.llm.clusters import cluster_vectors, nearest_centres, neighbour_lists

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"


def plain_clusters(ids: list[int], vectors, clusters: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clusters, squared distances and centres."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centres = x[first]
    for step in range(rounds + 1):
        apart = np.array([((x - c) ** 2).sum(axis=1) for c in centres])
        own = apart.argmin(axis=0)
        for c in range(len(centres)) if step < rounds else ():
            if (own == c).any():
                centres[c] = x[own == c].sum(axis=0) // (own == c).sum()
    return own, apart.min(axis=0), centres


def test_equals_full_comparison(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.integers(0, 4, (900, 1)) * 3 + np.round(rng.standard_normal((900, 6)), 1)).astype(np.float32)
    vectors[100:400] = vectors[0]  # centres that coincide, and clusters that stay empty
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("-inf")] * 6), (1004, [1.0]), (1005, [])]
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)] + [(i, v, None, None) for i, v in odd]
    placed, centres = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7), clusters=25, rounds=4, size=6)
    own, apart, expected = plain_clusters(list(range(900)), vectors, 25, 4)
    assert (centres == expected).all()
    assert sorted(map(tuple, placed.collect())) == list(zip(range(900), own.tolist(), apart.tolist()))


def test_lists_spare_measuring_far_centres():
    rng = np.random.default_rng(2)
    centres = rng.integers(-10_000, 10_000, (60, 2))
    x = centres[rng.integers(0, 60, 800)] + rng.integers(-50, 50, (800, 2))
    own, apart, measured = nearest_centres(x, centres, *neighbour_lists(centres))
    every = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (own == every.argmin(axis=1)).all() and (apart == every.min(axis=1)).all()
    assert measured < 0.6 * every.size


def test_few_huge_and_no_vectors(spark):
    rows = [(1, [3e38, 0.0], "", 1), (1, [-3e38, 0.0], "", 1), (None, [0.0, 0.0], "", 1)]
    placed, centres = cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2)
    assert len(centres) == 3 and [r.distance for r in placed.collect()] == [0, 0, 0]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_clusters_of_a_folder(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding IS NOT NULL").collect()
    own, apart, centres = plain_clusters([r.vec_id for r in table], [r.embedding for r in table], 40, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    sums = [int(apart[own == c].sum()) for c in range(40)]
    expected = {(r.vec_id, c, d, sums[c], int(apart.sum()), digests[c]) for r, c, d in zip(table, own.tolist(), apart.tolist())}
    assert set(map(tuple, jobs.vector_clusters(spark, odd_dir).collect())) == expected
