"""Short codes for vectors: each part of a vector is named by the nearest entry of that part's codebook.

Codebooks improve in rounds, and most parts keep their entry from one round to
the next. A part remembers its distance to the second nearest entry and the round
in which that was measured. All earlier codebooks are kept, so the true way of every
entry since that round is known. No other entry can have come closer than that
distance less the longest such way, which is never more than the sum of the steps in
between. Only where the own entry isn't nearer than this bound are all entries compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tripfold.llm.whole_vectors import group_means, lists, matrix, sum_by_group, whole_vectors
from tripfold.session import discard, materialize

#: Vectors compared at once, so that their distances to a codebook stay in the processor's cache.
BLOCK = 1024


def longest_ways(history: list[np.ndarray]) -> np.ndarray:
    """Per earlier round, part and entry: the longest way that any other entry of the part has gone since."""
    ways = np.sqrt(((np.stack(history) - history[-1]).astype(np.float64) ** 2).sum(axis=-1))
    if ways.shape[-1] == 1:
        return np.zeros_like(ways)
    top = np.sort(ways, axis=-1)[..., -2:]
    return np.where(ways == top[..., 1:], top[..., :1], top[..., 1:])


def nearest_entries(x: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: list[np.ndarray], ways: np.ndarray) -> tuple[np.ndarray, int]:
    """Brings a block's codes, bounds and stamps up to date; gives each part's squared distance and the number of parts compared in full.

    ``x`` has the shape (vectors, parts, width). Ties go to the lower entry.
    """
    apart, full = np.empty(codes.shape, np.int64), 0
    for part, entries in enumerate(history[-1]):
        own, code = x[:, part], codes[:, part]
        near = ((own - entries[code]) ** 2).sum(axis=1)
        open_ = np.flatnonzero(np.sqrt(near) + 1e-3 >= bounds[:, part] - ways[stamps[:, part], part, code])
        if len(open_):
            to_all = ((own[open_, None] - entries) ** 2).sum(axis=2)
            codes[open_, part] = best = to_all.argmin(axis=1)
            near[open_] = to_all[np.arange(len(open_)), best]
            to_all[np.arange(len(open_)), best] = np.iinfo(np.int64).max
            bounds[open_, part] = np.sqrt(to_all.min(axis=1)) * (1 - 1e-6)  # below the true distance after rounding to 32 bits
            stamps[open_, part] = len(history) - 1
        apart[:, part] = near
        full += len(open_)
    return apart, full


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks in the shape (parts, entries, width).

    The table has vec_id, the columns ``keep`` (not named as these), ``codes`` (an
    entry of each part) and ``error`` (squared distance to those entries). ``vectors``
    has vec_id and embedding; components count as floor(256 * component). Codebooks
    start as the vectors with the smallest vec_id. Vectors that are null, hold null or
    non-finite components, or have another size than most are left out. If the size is
    no multiple of ``parts``, zeros are added. Fewer vectors than ``entries`` give smaller
    codebooks, none an empty table. Rows that share a vec_id are coded each; those without
    one are coded too and start no entry unless there are too few others.
    """
    sizes = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    width = math.ceil(max(sizes[0].size if sizes else 1, 1) / parts)
    whole = whole_vectors(vectors, sizes[0].size if sizes else 1, keep)
    whole = whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), parts * width - (sizes[0].size if sizes else 1))))
    state = materialize(whole.withColumns({
        "codes": F.array_repeat(F.lit(0), parts), "bounds": F.array_repeat(F.lit(-1.0).cast("float"), parts),
        "stamps": F.array_repeat(F.lit(0), parts), "error": F.lit(0).cast("long"),
    }), "whole-vectors")
    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    history = [np.array([r.x for r in first], np.int64).reshape(-1, parts, width).swapaxes(0, 1)]
    if not first:
        return state.select("vec_id", *keep, "codes", "error"), history[0]

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, codes = matrix(batch.column("x"), parts * width).reshape(-1, parts, width), matrix(batch.column("codes"), parts)
        return np.stack([sum_by_group(codes[:, p], x[:, p], len(first)) for p in range(parts)])

    for step in range(rounds + 1):
        ways = longest_ways(history)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column("x"), parts * width).reshape(-1, parts, width).astype(np.int64)
                codes, bounds, stamps = (matrix(batch.column(c), parts).copy() for c in ("codes", "bounds", "stamps"))
                error = np.zeros(len(x), np.int64)
                for at in range(0, len(x), BLOCK):
                    some = slice(at, at + BLOCK)
                    error[some] = nearest_entries(x[some], codes[some], bounds[some], stamps[some], history, ways)[0].sum(axis=1)
                new = {"codes": lists(codes), "bounds": lists(bounds), "stamps": lists(stamps), "error": pa.array(error)}
                yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

        before, state = state, materialize(state.mapInArrow(assign, state.schema), "vector-codes")
        discard(before)
        if step < rounds:
            history.append(group_means(state.select("x", "codes"), sums, history[-1]))
    return state.select("vec_id", *keep, "codes", "error"), history[-1]


def restore_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with ``restored``: the whole numbers of the entries that stand for each vector."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = codebooks[np.arange(len(codebooks)), matrix(batch.column("codes"), len(codebooks))]
            yield batch.append_column("restored", lists(found.reshape(batch.num_rows, -1)))

    return codes.mapInArrow(look_up, StructType([*codes.schema, StructField("restored", ArrayType(LongType()))]))
