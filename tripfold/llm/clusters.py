"""Clusters around moving centres; each vector finds its centre along lists of neighbouring centres.

Every centre has a list of all centres, nearest first. A vector starts at one centre
and walks down its list. At a closer centre it jumps to that one's list. Centres
already measured aren't measured again. From a centre more than twice as far from the
current one as the vector is, all that follow on the list lie farther from the vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm.whole_vectors import group_means, matrix, sum_by_group, whole_vectors
from tripfold.session import discard, materialize

#: Vectors that walk side by side, so that they stay in the processor's cache.
BLOCK = 512


def neighbour_lists(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centre: all centres, nearest first, and their squared distances from it."""
    apart = np.array([((centres - c) ** 2).sum(axis=1) for c in centres]).reshape(len(centres), len(centres))
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest_centres(x: np.ndarray, centres: np.ndarray, order: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centre (ties: the smaller number), its squared distance, and the number of distances measured."""
    current, at = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    distance = ((x - centres[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(x), len(centres)), bool)
    seen[:, 0] = True
    walking, measured = np.arange(len(x)), len(x)
    while len(walking):
        # apart > 4 * distance, without leaving 64 bits
        walking = walking[(apart[current[walking], at[walking]] - 1) // 4 < distance[walking]]
        after = order[current[walking], at[walking]]
        at[walking] += 1
        new = ~seen[walking, after]
        some, after = walking[new], after[new]
        seen[some, after] = True
        measured += len(some)
        found = ((x[some] - centres[after]) ** 2).sum(axis=1)
        closer = (found < distance[some]) | (found == distance[some]) & (after < current[some])
        some, after = some[closer], after[closer]
        current[some], distance[some], at[some] = after, found[closer], 0
        walking = walking[at[walking] < len(centres)]
    return current, distance, measured


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Per vector vec_id, cluster and squared distance, and the centres.

    ``vectors`` has vec_id and embedding; components count as floor(256 * component).
    Centres start as the vectors whose text "seed:vec_id" has the smallest SHA-256.
    In each round they move to the floored mean of their vectors; one without vectors
    stays. Vectors that are null, hold null or non-finite components, or don't have
    ``size`` components are left out. Fewer vectors than ``clusters`` give fewer centres,
    none an empty table. Equal vectors share a cluster; rows that share a vec_id are
    placed each, and those without one come last as a start.
    """
    whole = materialize(whole_vectors(vectors, size), "whole-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(by_hash.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    centres = np.array([r.x for r in first], np.int64).reshape(-1, size)

    def place(batch: pa.RecordBatch, near: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch.column("x"), size).astype(np.int64)
        found = [nearest_centres(x[at : at + BLOCK], centres, *near)[:2] for at in range(0, len(x), BLOCK)]
        return x, *(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found or [((), ())]))

    for _ in range(rounds if first else 0):
        near = neighbour_lists(centres)

        def sums(batch: pa.RecordBatch) -> np.ndarray:
            x, cluster, _ = place(batch, near)
            return sum_by_group(cluster, x, len(centres))

        centres = group_means(whole.select("x"), sums, centres)
    near = neighbour_lists(centres)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = place(batch, near)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = materialize(whole.mapInArrow(label, "vec_id long, cluster int, distance long"), "clusters")
    discard(whole)
    return placed, centres
