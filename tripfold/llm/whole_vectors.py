"""Vectors as whole numbers, on which distances, sums and means are exact in any order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(vectors: DataFrame, size: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, the columns ``keep``, and ``x``: floor(256 * component) of every vector of ``size`` components.

    Vectors that are null or hold null or non-finite components are left out. So
    that squared distances fit 64 bits, components are cut off far outside the
    usual range (beyond 2**19 for 64 of them).
    """
    most = math.isqrt(2**60 // max(size, 1))
    found = vectors.select("vec_id", *keep, F.col("embedding").cast("array<double>").alias("x"))
    found = found.where(F.size("x") == size).where("forall(x, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))")
    whole = F.transform("x", lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(float(most))), F.lit(-float(most)))).cast("int"))
    return found.withColumn("x", whole)


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def sum_by_group(groups: np.ndarray, x: np.ndarray, count: int) -> np.ndarray:
    """Per group, the sums of its rows of ``x`` and, last, their number. Exact for a batch: sums stay below 2**53."""
    member = (groups == np.arange(count)[:, None]).astype(np.float64)
    return np.column_stack([member @ x, member.sum(axis=1)]).astype(np.int64)


def group_means(rows: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray], old: np.ndarray) -> np.ndarray:
    """The floored mean of each group of ``rows``; groups without rows keep their ``old`` one.

    ``sums`` gives a batch's totals in the shape of ``old``, with the number of rows
    after the last component. A task adds up its batches, so that only one table of
    that size per task is shuffled, and one in all comes back.
    """
    shape = (*old.shape[:-1], old.shape[-1] + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += sums(batch)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    found = rows.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(shape, np.int64)
    total.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
    number = total[..., -1:]
    return np.where(number > 0, total[..., :-1] // np.maximum(number, 1), old)
