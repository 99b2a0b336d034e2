"""Text scores: the word-count baseline against plain counts, the attention model on held-out texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripfold.llm import scoring
from tripfold.llm.attention import SCORED

TRAINING = "doc_id % 10 <> 0"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_scores(spark, data_dir, vocabularies, monkeypatch, frequent):
    """With few frequent words, most counts come from the join."""
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-10, ""), (-20, "never seen before")], docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter(t for d, text in texts.items() if math.fmod(d, 10) for t in tokens(text))
    total = sum(counts.values())
    rows = scoring.score_texts(docs, TRAINING, os.path.join(vocabularies, "byte_bpe_50k.json")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own))
        assert r.score < 0
    held_out = [r for r in rows if r.doc_id % 10 == 0 and r.n_tokens > 5]
    assert sum(r.score for r in held_out) > 1.25 * sum(r.base_score for r in held_out)


@pytest.fixture()
def fitted(monkeypatch):
    """What the attention model is made from, instead of a model."""
    given = []
    monkeypatch.setattr(scoring, "SAMPLE", 100)
    monkeypatch.setattr(scoring, "AttentionModel", lambda *args: given.extend(args))
    return given


def test_counts_cover_all_texts(spark, vocabularies, fitted):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    texts = {i: f"mill number {i} stands by river {i * i}" for i in range(2000)}
    scoring.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), TRAINING, path).collect()
    tally, size, end = fitted[0], fitted[-2], fitted[-1]
    ids = [[end, *e.ids, end] for e in Tokenizer.from_file(path).encode_batch([t for i, t in texts.items() if i % 10], add_special_tokens=False)]
    expected = Counter((a % 7, b) for text in ids for a, b in zip(text, text[1:]))
    table = tally(np.arange(size) % 7, np.arange(size), (7, size))
    assert {(a, b): table[a, b] for a, b in zip(*map(np.ndarray.tolist, table.nonzero()))} == expected


def test_sample_of_equal_texts(spark, vocabularies, fitted):
    """Copies of one text are picked one by one, not all or none."""
    docs = spark.range(4000).selectExpr("id AS doc_id", "'the same words in every text' AS text")
    scoring.score_texts(docs, TRAINING, os.path.join(vocabularies, "byte_bpe_50k.json")).collect()
    assert 50 < len(fitted[2]) - 1 < 200


def test_weights_learn_from_all_texts(spark, vocabularies, monkeypatch):
    """The small matrices start from a few texts, then every window of all texts changes them."""
    monkeypatch.setattr(scoring, "SAMPLE", 50)
    lengths = [1 + i % 40 for i in range(1500)]
    texts = spark.createDataFrame([([5 + (i * k) % 90 for k in range(n)],) for i, n in enumerate(lengths)], "ids array<int>")
    shared, weights = scoring._train(texts, os.path.join(vocabularies, "byte_bpe_50k.json"))
    again, windows = scoring._learn(shared, texts)
    assert windows == sum(-(-(n + 1) // SCORED) for n in lengths)
    for name, first in shared.value.weights.items():
        assert weights[name].shape == first.shape and not np.array_equal(weights[name], first)
        assert np.allclose(weights[name], again[name], atol=1e-5)
