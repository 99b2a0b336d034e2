"""Exact duplicates against a plain grouping of the squeezed texts."""

from __future__ import annotations

import re

from tripfold.llm import exact


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g), min(g)[1] == d) for g in groups.values() for _, d in g}


def test_groups_equal_those_of_squeezed_texts(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.duplicate_groups(documents).collect()}
    assert found == expected(rows)


def test_same_length_and_start_but_other_end_stay_apart(spark):
    docs = spark.createDataFrame([(1, "x" * 5000 + "a"), (2, "x" * 5000 + "b"), (3, "x" * 5000 + "a")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact.duplicate_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_dropping_keeps_rows_and_columns(documents):
    kept = exact.drop_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, _, stays) in expected([(r.doc_id, r.text) for r in documents.collect()]).items() if stays}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert exact.duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = exact.duplicate_groups(spark.createDataFrame([(None, "a"), (None, "a"), (1, "a")], schema)).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in rows] == [(r.doc_id, 1, True) for r in rows]
