"""Nearest neighbours by learned binary codes, reranked on the original vectors.

Rotations learned on a bounded sample turn a vector into ``BITS`` signs. The share
of signs in which two codes differ estimates the angle between the vectors. Queries
and rows meet in blocks of bounded size. In each block, the rows nearest by code set
a score that the nearest rows must beat; that score gives the Hamming radius within
which every row is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfold.session import materialize

BITS = 256
#: Vectors on which rotations are learned, about.
SAMPLE = 10_000
#: Rows and queries in a block.
BLOCK = 8192
#: Standard deviations that the radius allows a code's distance to exceed its mean.
MARGIN = 2.0


def learn_rotations(sample: np.ndarray, bits: int = BITS, steps: int = 10) -> np.ndarray:
    """Rotations under which the sample lies near the corners of a cube, side by side, as one matrix."""
    rng, size = np.random.default_rng(0), sample.shape[1]
    found = []
    for _ in range(math.ceil(bits / size)):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(steps if len(sample) > size else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        found.append(turn)
    return np.concatenate(found, axis=1)[:, :bits]


def _codes(vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
    packed = np.packbits(vectors @ turn > 0, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, longest: float, turn: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the ``k`` best rows of a block: query ids, row ids and inner products.

    A further coordinate brings all rows to the length ``longest``; then the
    largest inner product has the smallest angle.
    """
    norms = np.linalg.norm(queries, axis=1)
    lifted = lambda x, last: np.concatenate([x, last[:, None]], axis=1)
    codes = _codes(lifted(rows, np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))), turn)
    own, bits, found = _codes(lifted(queries, np.zeros(len(queries))), turn), turn.shape[1], []
    for at in range(0, len(queries), 32):
        q = np.arange(at, min(at + 32, len(queries)))
        apart = np.bitwise_count(own[q, None] ^ codes).sum(axis=2, dtype=np.int32)
        apart[query_ids[q, None] == ids] = 2 * bits  # a query isn't its own neighbour
        first = np.argpartition(apart, min(k, len(ids)) - 1, axis=1)[:, :k]
        worst = np.einsum("qd,qkd->qk", queries[q], rows[first]).min(axis=1)
        share = np.arccos(np.clip(worst / (norms[q] * longest), -1, 1)) / np.pi
        radius = bits * share + MARGIN * np.sqrt(bits * share * (1 - share))
        i, j = np.nonzero((apart <= np.maximum(radius, apart[np.arange(len(q))[:, None], first].max(axis=1))[:, None]) & (apart <= bits))
        score = np.einsum("pd,pd->p", queries[q[i]], rows[j])
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append([query_ids[q[i[best]]], ids[j[best]], score[best]])
    return [np.concatenate(x) for x in zip(*found)]


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and embedding; ``is_query`` is an SQL condition on
    vec_id. A query's own row is no candidate; ties go to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those of another size than most, nor rows without vec_id.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id IS NOT NULL AND v IS NOT NULL")
    usable = usable.where("forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    sizes = usable.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "size").limit(1).collect()
    schema = "query_id long, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n, longest = sizes[0]
    usable = usable.where(F.size("v") == size)
    sample = np.array([r.v for r in usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (SAMPLE / n) * (1 << 20)).select("v").collect()]).reshape(-1, size)
    turn = learn_rotations(np.concatenate([sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1, keepdims=True), 0))], axis=1))

    def search(block: pa.Table) -> pa.Table:
        ids, asks = block["vec_id"].to_numpy(), block["asks"].to_numpy()
        v = block["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = nearest_in_block(v[asks], ids[asks], v[~asks], ids[~asks], longest, turn, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    queries = usable.where(is_query)
    row_blocks, query_blocks = math.ceil(n / BLOCK), max(1, math.ceil(queries.count() / BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    rows = usable.select("vec_id", "v", F.lit(False).alias("asks"), block(row_blocks).alias("r"), every(query_blocks).alias("q"))
    asked = queries.select("vec_id", "v", F.lit(True).alias("asks"), every(row_blocks).alias("r"), block(query_blocks).alias("q"))
    found = materialize(rows.unionByName(asked).groupBy("r", "q").applyInArrow(search, schema), "block-neighbours")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
