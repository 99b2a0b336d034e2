"""Near duplicates against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tripfold.llm.near import near_duplicates
from tripfold.session import rows_at_once


def expected(rows, n, percent):
    """Components over all pairs, in plain Python."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


def edited(rng, words, edits):
    """A copy with some words replaced, dropped or added."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([["new%d" % rng.randrange(50)], [], [words[at], "more"]])
    return " ".join(words)


@pytest.mark.parametrize("n,percent,length", [(3, 90, 150), (5, 80, 40)])
def test_equals_all_pairs(spark, n, percent, length):
    """A large family of near copies with second-hand copies, and documents of every size."""
    rng = random.Random(n * length)
    vocabulary = [f"w{i}" for i in range(400)]
    base = rng.choices(vocabulary, k=length)
    texts = [edited(rng, base, rng.randrange(13)) for _ in range(160)]
    texts += [edited(rng, rng.choice(texts).split(), rng.randrange(5)) for _ in range(120)]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(60)] + ["A b", "a B ", None, "", " "]
    texts += [t for size in (11, 40, 700) for t in [" ".join(rng.choices(vocabulary, k=size))] for t in (t, edited(rng, t.split(), 1), t.upper())]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, n, percent)


def test_odd_documents_and_empty_table(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()} == expected(rows, 5, 80)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_long_rows_are_read_and_written_at_once(spark):
    names = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
    before = [spark.conf.get(name) for name in names]
    with rows_at_once(spark, 7):
        assert [spark.conf.get(name) for name in names] == ["7", "7"]
    assert [spark.conf.get(name) for name in names] == before
