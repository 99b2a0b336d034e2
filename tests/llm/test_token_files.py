"""Token files: exact round trips, random access and order."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tripfold.llm.token_files import compress, read_token_files, write_token_files


def test_grammar_gives_back_all_ids_and_any_part():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 50, rng.integers(1, 9)) for _ in range(40)]
    cases = [np.concatenate([phrases[i] for i in rng.zipf(1.5, 4000) % 40]), np.zeros(1000, int), np.arange(50), np.zeros(0, int), np.tile([1, 2], 500)]
    for ids in cases:
        grammar = compress(ids, 50)
        assert np.array_equal(grammar.all_ids(), ids)
        for start, end in rng.integers(0, len(ids) + 1, (20, 2)) if len(ids) else []:
            assert np.array_equal(grammar.ids(min(start, end), max(start, end)), ids[min(start, end) : max(start, end)])
    assert len(compress(cases[0], 50).symbols) < len(cases[0]) / 3


def test_files_hold_the_library_s_ids_in_order(spark, documents, vocabularies, scratch):
    vocabulary = os.path.join(vocabularies, "byte_bpe_50k.json")
    extra = spark.createDataFrame([(100, "a  <|endoftext|> b", None, None, 0), (101, "it's  \n two   spaces ", None, None, 0), (102, "Été ñandú, x² straße. end!! ªº µm word? .dot 'tis", None, None, 0), *[(103 + i, text, None, None, 0) for i, text in enumerate(["\nline  ends\n", " ", " \n x", "<|endoftext|>", "\u0085 a \u3000b", "co-op's 's' x'll.\n\nÀ×'s ÷.d ж.\nя\n.\n \n3rd,%%%\n\tα.β \u00ab\u00bb.\u00a0!\nend.\n"])]], documents.schema)
    docs = documents.union(extra)
    write_token_files(docs, vocabulary, scratch, 2)
    library, start = Tokenizer.from_file(vocabulary), 0
    rows = sorted(read_token_files(spark, scratch).collect(), key=lambda r: r.doc_id)
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert [r.doc_id for r in rows] == [d for d, _ in texts]
    for row, (_, text) in zip(rows, texts):
        expected = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)


def test_empty_table(spark, vocabularies, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), os.path.join(vocabularies, "byte_bpe_50k.json"), scratch, 2)
    assert read_token_files(spark, scratch).count() == 0
