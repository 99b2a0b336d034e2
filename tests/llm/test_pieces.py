"""SentencePiece ids and texts against the library's own encoding and decoding."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tripfold.llm.pieces import encode_pieces, load_encoder

PARTS = ["a", "b", " ", "  ", "▁", "\n", "\t", "é", "😀", "\x00", "<s>", "<0x41>", "<unk>", "aaaa", "the ", "The", "ing", "　", "ﬁ", "22", "...", "中", "---"]


@pytest.fixture(scope="module")
def model(vocabularies) -> str:
    return os.path.join(vocabularies, "piece_bpe_32k.model")


def test_equals_library_on_random_texts(model):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(5000)]
    library, (pieces, encoder) = SentencePieceProcessor(model_file=model), load_encoder(model)
    ids, bounds = encoder.encode(pa.array([t.replace("▁", " ") for t in texts]))
    expected = library.encode(texts, num_threads=1)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    assert pieces.decode(ids, bounds).to_pylist() == library.decode(expected)


def test_documents_equal_library(documents, model):
    library = SentencePieceProcessor(model_file=model)
    rows = encode_pieces(documents, model).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        assert list(row.ids) == library.encode(texts[row.doc_id])
        assert row.decoded == library.decode(list(row.ids))


def test_long_text_without_spaces(model):
    """Joined pieces of the vocabulary, made up for the test; quick because words fall into parts."""
    library, (_, encoder) = SentencePieceProcessor(model_file=model), load_encoder(model)
    rng = random.Random(1)
    text = ""
    while len(text) < 160_000:
        text += library.id_to_piece(rng.randrange(300, library.get_piece_size())).replace("▁", "")
    start = time.process_time()
    ids, _ = encoder.encode(pa.array([text]))
    assert time.process_time() - start < 10
    assert ids.tolist() == library.encode(text)


def test_empty_table(spark, model):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
