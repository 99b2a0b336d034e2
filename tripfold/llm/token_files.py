"""Token ids in files, compressed by Re-Pair grammars that allow random access.

A row of the files is a shard: the ids of consecutive documents. Again and again,
frequent pairs of neighbouring symbols are replaced by a new symbol (a rule), so a
shard is a list of rules, the length that each rule expands to, and a short sequence
of symbols. Lengths tell which symbols cover a document, so it can be decoded alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import compress as compress_list

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfold.llm.ragged import bounds_of, positions
from tripfold.llm.subwords import ChunkEncoder
from tripfold.llm.words import BYTES, NOT_SPACE, bounded

#: A pair is replaced where it occurs so often in its shard, at least.
OFTEN = 8
#: Passes over a shard end when one shortens it by less than this share.
LEAST_GAIN = 0.03
_HASHED = 1 << 18
#: Bytes of text in a shard, at most, unless it has a single document.
SHARD_BYTES = 4 << 20
#: Bytes that begin a character other than white space. Some that begin both kinds are left out, so that a few words stay joined.
_BEGINS_WORD = NOT_SPACE & (BYTES > 0x20) & ~np.isin(BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_PLAIN = re.compile(r" ?\S+").fullmatch
_VISIBLE = (BYTES > 0x20) & (BYTES < 0x7F)
_WORD = _VISIBLE & np.isin(BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: Lead bytes of which every character is a letter: Latin with accents and Cyrillic.
_LETTER_LEAD = np.isin(BYTES, [*range(0xC4, 0xCA), 0xD0, 0xD1])
#: Chunks that the tokenizer gets at once, as lines of one text.
_LINES = 50


@dataclass
class Grammar:
    """Symbols from ``base`` on stand for the pairs in ``rules``; ``lengths``: ids that each of those gives."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        made = symbols >= self.base
        return np.where(made, self.lengths[np.where(made, symbols - self.base, 0)], 1) if len(self.lengths) else np.ones(len(symbols), np.int64)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for."""
        while (made := symbols >= self.base).any():
            starts = np.cumsum(1 + made) - 1 - made
            wider = np.empty(len(symbols) + int(made.sum()), symbols.dtype)
            wider[starts[~made]] = symbols[~made]
            pairs = self.rules[symbols[made] - self.base]
            wider[starts[made]], wider[starts[made] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = wider
        return symbols

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end``, expanding only the symbols that cover them."""
        reach = np.cumsum(self.symbol_lengths(self.symbols))
        first, last = np.searchsorted(reach, start, "right"), np.searchsorted(reach, end, "left")
        before = int(reach[first - 1]) if first else 0
        return self.expand(self.symbols[first : last + 1])[start - before : end - before]

    def all_ids(self) -> np.ndarray:
        """All ids. Every rule is expanded once and copied to where it occurs."""
        flat = self.expand(np.arange(self.base, self.base + len(self.rules), dtype=np.int32))
        flat = np.concatenate([flat, np.arange(self.base, dtype=np.int32)])
        made = self.symbols >= self.base
        rule_starts = np.cumsum(self.lengths) - self.lengths
        starts = self.symbols.astype(np.int64) + int(self.lengths.sum())
        starts[made] = rule_starts[self.symbols[made] - self.base]
        return flat[positions(starts, self.symbol_lengths(self.symbols))]


def compress(ids: np.ndarray, base: int) -> Grammar:
    """The grammar of ``ids``, all below ``base``.

    Each pass replaces many pairs at once: those that are more frequent than the
    pairs that overlap them. Frequencies are counted by a hash, which only guides
    the choice; rules are made of exact pairs.
    """
    symbols, rules, lengths = ids.astype(np.int32), [np.zeros((0, 2), np.int32)], np.ones(base, np.int64)
    while len(symbols) > 1:
        pair = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        place = (pair * 0x9E3779B97F4A7C1 >> 20) & (_HASHED - 1)
        often = np.bincount(place, minlength=_HASHED)[place]
        often[often < OFTEN] = 0
        edge = np.zeros(1, often.dtype)
        at = np.flatnonzero((often > np.concatenate([edge, often[:-1]])) & (often >= np.concatenate([often[1:], edge])))
        found, which, times = np.unique(pair[at], return_inverse=True, return_counts=True)
        chosen = times >= OFTEN
        at, which = at[chosen[which]], (np.cumsum(chosen) - 1)[which[chosen[which]]]
        if len(at) < LEAST_GAIN * len(symbols):
            break
        new = np.stack([found[chosen] >> 32, found[chosen] & 0xFFFFFFFF], axis=1).astype(np.int32)
        symbols[at] = len(lengths) + which
        symbols = np.delete(symbols, at + 1)
        lengths = np.concatenate([lengths, lengths[new].sum(axis=1)])
        rules.append(new)
    return Grammar(base, np.concatenate(rules), lengths[base:], symbols)


def _mark_word_ends(data: np.ndarray, marks: np.ndarray) -> None:
    """Marks punctuation after a word, a line's end after visible ASCII, and what follows such an end.

    So a word has the same chunk whatever stands behind it.
    """
    word = _WORD[data]
    word[1:] |= _LETTER_LEAD[data[:-1]] | (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    marks[1:] |= word[:-1] & (_VISIBLE & ~_WORD)[data[1:]]
    ends = np.flatnonzero(data[1:] == 0x0A) + 1
    ends = ends[_VISIBLE[data[ends - 1]]]
    marks[ends] = True
    ends = ends[ends + 1 < len(data)]
    marks[ends[_BEGINS_WORD[data[ends + 1]]] + 1] = True


@cache
def token_encoder(path: str) -> tuple[ChunkEncoder, int]:
    """This worker's encoder for a vocabulary file, and the number of its ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    special = [t.content for t in model.get_added_tokens_decoder().values()]
    line_end = model.encode("\n", add_special_tokens=False).ids
    splits_words = model.pre_tokenizer is not None and len(model.pre_tokenizer.pre_tokenize_str("a.\nb")) == 4

    def cut(data: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Marks spaces before a character that isn't white space, and where words end. Texts with special tokens stay whole."""
        marks = np.append((data[:-1] == 0x20) & _BEGINS_WORD[data[1:]], False)[: len(data)]
        marks[bounds[1:][np.diff(bounds) > 0] - 1] = False
        if splits_words:
            _mark_word_ends(data, marks)
        for token in special:
            for text in np.flatnonzero(pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)):
                marks[bounds[text] : bounds[text + 1]] = False
        return marks

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Chunks without inner white space are encoded as lines of longer texts: no id reaches over a line's end."""
        plain = np.fromiter((len(line_end) == 1 and _PLAIN(t) is not None for t in texts), bool, len(texts))
        lines, others = list(compress_list(texts, plain)), list(compress_list(texts, ~plain))
        joined = ["\n".join(lines[at : at + _LINES]) + "\n" for at in range(0, len(lines), _LINES)]
        found = [np.array(e.ids, np.int32) for e in model.encode_batch_fast(joined + others, add_special_tokens=False)]
        flat = np.concatenate([np.zeros(0, np.int32), *found])
        split = sum(map(len, found[: len(joined)]))
        ends = np.flatnonzero(flat[:split] == line_end[0])
        starts, lengths = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        starts[plain] = np.concatenate([[0], ends + 1])[: len(ends)]
        lengths[plain] = ends - starts[plain]
        lengths[~plain] = [len(f) for f in found[len(joined) :]]
        starts[~plain] = split + bounds_of(lengths[~plain])[:-1]
        return flat[positions(starts, lengths)], bounds_of(lengths)

    return ChunkEncoder(cut, encode), model.get_vocab_size()


SHARD = "docs binary, counts binary, first_doc long, n_ids long, base int, rules binary, lengths binary, symbols binary"


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Writes every text's ids and ``end_id`` to ``path``, in ascending order of doc_id.

    ``vocabulary``: a byte-level BPE file of the tokenizers library, readable on
    every executor. A null text counts as empty. Rows without doc_id come first, as
    -1. Texts are sorted by ranges of doc_id, so no task needs more than a range.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, base = token_encoder(vocabulary)
        for batch in bounded(batches, size=SHARD_BYTES):
            ids, bounds = encoder.encode(batch.column("text"))
            ids, counts = np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1
            grammar = compress(ids, max(base, end_id + 1))
            doc = batch.column("doc_id").to_numpy()
            row = [doc.tobytes(), counts.tobytes(), int(doc[0]), len(ids), grammar.base, grammar.rules.tobytes(), grammar.lengths.tobytes(), grammar.symbols.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 3])], [c.split()[0] for c in SHARD.split(", ")])

    ordered = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start (ids of all documents before it), n_tokens and ids (32 bits each, little-endian)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = {c: np.frombuffer(row[c], t) for c, t in (("docs", np.int64), ("counts", np.int64), ("rules", np.int32), ("lengths", np.int64), ("symbols", np.int32))}
                ids = Grammar(row["base"], part["rules"].reshape(-1, 2), part["lengths"], part["symbols"]).all_ids()
                bounds = bounds_of(part["counts"])
                flat = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<i4"))])
                yield pa.RecordBatch.from_arrays([pa.array(part["docs"]), pa.array(bounds[:-1] + row["start"]), pa.array(part["counts"]), flat.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(path)
    before = Window.orderBy("first_doc", "docs").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("first_doc", "docs", "n_ids").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    starts = starts.select("first_doc", F.xxhash64("docs").alias("same"), "start")
    return shards.withColumn("same", F.xxhash64("docs")).join(starts, ["first_doc", "same"]).drop("first_doc", "same").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
