"""Vector codes against comparing every part with every entry in every round."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tripfold.llm import jobs
from tripfold.llm.vector_codes import compress_vectors, longest_ways, nearest_entries, restore_vectors

SCHEMA = "vec_id long, embedding array<float>, codes string, label int"


def plain_codes(x: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks of whole-number vectors in order of their id."""
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        apart = np.array([[((v - book) ** 2).sum(axis=1) for v, book in zip(row, books)] for row in x])
        codes = apart.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if step < rounds else ():
            own = x[codes[:, part] == entry, part]
            if len(own):
                books[part, entry] = [math.floor(int(total) / len(own)) for total in own.sum(axis=0)]
    return codes, apart.min(axis=2).sum(axis=1), books


def whole(vectors) -> np.ndarray:
    return np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_equals_full_comparison(spark, rounds):
    rng = np.random.default_rng(rounds)
    vectors = np.round(rng.standard_normal((700, 12)), 1).astype(np.float32)  # coarse, so that distances tie
    vectors[300:500] = vectors[7]
    rows = [(i, v.tolist(), "clash", i % 3) for i, v in enumerate(vectors)]
    odd = [(-9, None), (-8, [None] * 12), (-7, [float("nan")] + [0.0] * 11), (-6, [float("inf")] * 12), (-5, [1.0]), (-4, [])]
    rows += [(i, v, None, None) for i, v in odd]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=9, rounds=rounds, keep=("label",))
    codes, errors, expected = plain_codes(whole(vectors), 4, 9, rounds)
    assert (books == expected).all()
    restored = {r.vec_id: r for r in restore_vectors(coded, books).collect()}
    assert sorted(restored) == list(range(700))
    for i, own in restored.items():
        assert (own.codes, own.error, own.label) == (codes[i].tolist(), errors[i], i % 3)
        assert ((np.array(own.restored) - whole(vectors[i])) ** 2).sum() == own.error


def test_bounds_spare_comparisons_in_settled_groups():
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [1000, 0], [0, 1000]])
    x = (centres[rng.integers(0, 3, 500)] + rng.integers(-20, 20, (500, 2)))[:, None]
    codes, bounds, stamps = np.zeros((500, 1), int), np.full((500, 1), -1, np.float32), np.zeros((500, 1), int)
    history = [centres[None]]
    assert nearest_entries(x, codes, bounds, stamps, history, longest_ways(history))[1] == 500
    history += [centres[None] + 5, centres[None] + 1]
    assert nearest_entries(x, codes, bounds, stamps, history, longest_ways(history))[1] == 0
    assert (longest_ways(history)[0] == math.sqrt(2)).all()  # the way in all, not the sum of both steps


def test_few_huge_and_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, [3e38, -3e38, 0.5], "", 1), (None, [0.0, 0.0, 0.5], "", 1), (1, [0.0, 0.0, 0.5], "", 1)], SCHEMA), parts=2)
    assert books.shape == (2, 3, 2) and [r.error for r in coded.collect()] == [0, 0, 0]
    assert compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_code_table_of_a_folder(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id").collect()
    codes, errors, books = plain_codes(whole([r.embedding for r in table]), 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label: dict = {}
    for row, error in zip(table, errors.tolist()):
        by_label[row.label] = by_label.get(row.label, 0) + error
    expected = {(r.vec_id, bytes(c.tolist()).hex(), e, by_label[r.label], digest) for r, c, e in zip(table, codes, errors.tolist())}
    assert set(map(tuple, jobs.vector_code_table(spark, odd_dir).collect())) == expected
