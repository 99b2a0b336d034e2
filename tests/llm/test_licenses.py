"""License signatures in made-up texts, and the base phrases against a plain search."""

from __future__ import annotations

import random
import re

from tripfold.llm.licenses import BASE, read_rules, scan_licenses


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_equal_a_plain_search(spark, documents):
    rng = random.Random(4)
    parts = ["CC", "by", "BY-NC 4.0", "general", "Public", "License", "all", "rights", "reserved.", "é", "\n", "-", "word"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(60)))) for i in range(400)]
    rows += [(r.doc_id + 1000, r.text) for r in documents.collect()]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_more_specific_rules_win(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Released under the MIT License.": "mit",
        "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "the committee of public rights met": "",
        "x " * 50_000 + "All rights reserved": "reserved",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert {list(cases)[r.doc_id]: r.labels for r in scan_licenses(docs).collect()} == cases
    assert scan_licenses(docs.limit(0)).count() == 0


def kept_labels(text, rules):
    """Labels of the matches that stay, taken one by one in order of priority."""
    words, kept = text.split(), []
    for label, _, word, pattern in rules:
        here = []
        for start in range(len(words)):
            found = re.match(pattern, " ".join(words[start:])) if words[start] == word else None
            if found:
                end = start + len(found[0].split())
                if not any(a <= start and end <= b or start <= a and b <= end for a, b, _ in kept):
                    here.append((start, end, label))
        kept += here
    return ",".join(sorted({label for *_, label in kept}))


def test_only_kept_matches_suppress_others(spark):
    rule = lambda words: (words.replace(" ", "-"), 0.5, words.split()[0], rf"^{words}(?= |$)")
    chain = [rule(w) for w in ("bb cc", "aa bb cc dd ee", "dd ee")]
    docs = spark.createDataFrame([(1, "aa bb cc dd ee")], "doc_id long, text string")
    assert scan_licenses(docs, chain).first().labels == "bb-cc,dd-ee" == kept_labels("aa bb cc dd ee", chain)

    rng = random.Random(8)
    phrases = {" ".join(rng.choices(["aa", "bb", "cc"], k=rng.randint(1, 6))) for _ in range(40)}
    rules = [rule(p) for p in rng.sample(sorted(phrases), len(phrases))]
    texts = [" ".join(rng.choices(["aa", "bb", "cc", "word"], k=rng.randrange(1, 40))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs, rules).collect()}
    assert found == {i: kept_labels(text, rules) for i, text in enumerate(texts)}


def test_rules_are_well_formed():
    for label, strength, word, pattern in read_rules():
        assert label and 0 < strength <= 1 and re.fullmatch(r"[^\W_]+", word) and re.compile(pattern)
