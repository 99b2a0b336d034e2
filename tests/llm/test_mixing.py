"""Mixing against targets shared out step by step."""

from __future__ import annotations

import re

import pytest

from tripfold.llm.mixing import mix_sources, mixed_documents


def expected_targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Shares the words by weight again and again until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        above = {s for s in share if share[s] > 3 * sizes[s]}
        if not above:
            return {s: share.get(s, 3 * sizes[s]) for s in order}
        full |= above


@pytest.mark.parametrize("big", [1, 40, 4000])
def test_sources_come_near_their_targets(spark, big):
    rows = [(i, "w " * (i % 13), ["a", "b", None, "d", "é"][i % 5]) for i in range(3000)] + [(5000 + i, "w " * big, "a") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    size = {i: len(re.findall("w", t)) for i, t, _ in rows}
    totals = {}
    for i, s in source.items():
        totals[s] = totals.get(s, 0) + size[i]
    targets = expected_targets(totals)
    taken = dict.fromkeys(totals, 0)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], totals[s])
        assert r.target == pytest.approx(targets[s])
        assert 0 <= r.copies <= 3
        taken[s] += r.copies * r.size
    for s in totals:
        assert abs(taken[s] - targets[s]) <= max(size[i] for i in size if source[i] == s) / 2 + 1


def test_rows_repeat_as_often_as_the_mix_takes_them(documents):
    copies = {r.doc_id: r.copies for r in mix_sources(documents).collect()}
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    counts = {}
    for r in mixed.collect():
        counts[r.doc_id] = counts.get(r.doc_id, 0) + 1
    assert counts == {d: n for d, n in copies.items() if n}


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    assert [r.copies for r in mix_sources(spark.createDataFrame([(1, None, "a"), (2, " ", None)], schema)).collect()] == [0, 0]


def test_columns_of_documents_may_have_the_names_used_inside(spark):
    docs = spark.sql("SELECT id AS doc_id, 'one two' AS text, 'a' AS source, id AS mix_doc_id, 7 AS copies, 8 AS copy, 9 AS doc FROM range(4)")
    taken = mixed_documents(docs)
    assert taken.columns == docs.columns
    assert sorted(map(tuple, taken.collect())) == sorted(map(tuple, docs.collect()))


def test_whole_texts_are_not_shuffled(spark, documents, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        mixed_documents(documents).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_rows_that_share_an_id_are_taken_together(spark):
    rows = [(i % 40, "w " * (i % 7 + 1), "abc"[i % 3]) for i in range(120)] + [(None, "w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {}
    for r in mix_sources(docs).where("doc_id IS NOT NULL").collect():
        copies[r.doc_id] = max(r.copies, copies.get(r.doc_id, 0))
    expected = sorted(row for row in rows if row[0] is not None for _ in range(copies[row[0]]))
    assert sorted(map(tuple, mixed_documents(docs).collect())) == expected
