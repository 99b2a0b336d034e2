"""SentencePiece encoding and decoding with vectorised merge rounds.

A text is cut before every word. The different words of a batch lie in one flat
array of symbols, first their characters. Words are cut once more between two
characters that stand side by side in no piece, so that long texts without spaces
fall into short parts. In each round every part finds the best-scored pair of
neighbours that forms a piece (a segmented minimum) and merges its occurrences from
the left; parts without such a pair are done and leave the array. The result equals the sentencepiece library's for BPE models
that have byte fallback and an identity normaliser: merging stops early in a
part when a merge creates a pair that scores as well as those still waiting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripfold.llm.ragged import bounds_of, positions
from tripfold.llm.subwords import ChunkEncoder
from tripfold.llm.words import bounded

SPACE = "▁"
NEVER = np.int32(2**30)
BLOCK = 8000  # words whose symbols are merged together: their arrays fit a processor's cache
_loaded: dict = {}


def mark_runs(data: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Marks the first space of every run, after which a word or the text's end follows."""
    space = data == 0x20
    return space & ~np.concatenate([[True], space[:-1]])[: len(space)]


class PieceModel:
    """The pieces of a BPE model file and the table of pairs that merge."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(self.size)]
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        self._bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self._char = np.arange(0x110000, dtype=np.int64) + self.size  # characters that are no piece
        for name, i in ids.items():
            if len(name) == 1:
                self._char[ord(name)] = i
        _, ranks = np.unique([-model.get_score(i) for i in range(self.size)], return_inverse=True)
        pairs = {}
        for name, i in ids.items():
            for cut in range(1, len(name)):
                sides = [int(self._char[ord(x)]) if len(x) == 1 else ids.get(x, -1) for x in (name[:cut], name[cut:])]
                if min(sides) >= 0:
                    pairs[sides[0] << 22 | sides[1]] = i
        self._joined = np.unique(np.array([ord(a) << 21 | ord(b) for name in ids for a, b in pairwise(name)], np.int64))
        self._spread(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64), ranks)
        shown = [bytes([self._bytes.tolist().index(i)]) if model.is_byte(i) else b"" if special[i] else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self._shown = np.frombuffer(b"".join(shown), np.uint8)
        self._shown_bounds = bounds_of(np.array([len(x) for x in shown]))

    def _spread(self, keys: np.ndarray, merged: np.ndarray, ranks: np.ndarray) -> None:
        """Lays the pairs of each left symbol into one table, shifted so that no two pairs share a place."""
        left, right = keys >> 22, keys & (1 << 22) - 1
        room, rng = 32 * len(keys), np.random.default_rng(0)
        self._shift = np.zeros(self.size + 0x110000, np.int32)
        self._owner = np.full(room + self.size + 0x110000, -1, np.int32)
        self._rank, self._merged = np.full(len(self._owner), NEVER), np.zeros(len(self._owner), np.int32)
        order = np.argsort(left, kind="stable")
        rows = np.split(order, np.flatnonzero(np.diff(left[order])) + 1)
        for row in sorted(rows, key=len, reverse=True):
            shift = 0
            while (self._owner[right[row] + shift] >= 0).any():
                shift = int(rng.integers(room))
            places = right[row] + shift
            self._shift[left[row[0]]] = shift
            self._owner[places], self._merged[places], self._rank[places] = left[row], merged[row], ranks[merged[row]]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's rank (``NEVER`` if it forms no piece) and piece."""
        at = self._shift[left] + right
        return np.where(self._owner[at] == left, self._rank[at], NEVER), self._merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words and the bounds between words."""
        blocks = [self._encode_block(words[at : at + BLOCK]) for at in range(0, len(words), BLOCK)]
        lengths = [np.diff(bounds) for _, bounds in blocks]
        return np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in blocks)]), bounds_of(np.concatenate([np.zeros(0, np.int64), *lengths]))

    def _encode_block(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join([" " + w for w in words]).replace(" ", SPACE)
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)
        pair = characters[:-1].astype(np.int64) << 21 | characters[1:]
        apart = self._joined[np.minimum(np.searchsorted(self._joined, pair), len(self._joined) - 1)] != pair
        fresh = np.concatenate([[True], apart | (word[1:] != word[:-1])])[: len(word)]
        symbols, owner, word = self._char[characters], np.cumsum(fresh) - 1, word[fresh]
        done = []
        rank, piece = self._neighbours(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lengths = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = best == NEVER
            if over.any():
                done.append((owner[over], symbols[over]))
                symbols, owner, rank, piece, best = (x[~over] for x in (symbols, owner, rank, piece, best))
                if not len(symbols):
                    break
            chosen = self._leftmost(symbols, owner, piece, np.flatnonzero(rank == best), best)
            symbols[chosen] = piece[chosen]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, owner, rank, piece = (x[keep] for x in (symbols, owner, rank, piece))
            again = moved[chosen]
            again = np.concatenate([again, again[again > 0] - 1])
            rank[again], piece[again] = self._neighbours(symbols, owner, again)
        owners, found = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*done) if done else ((), ())))
        order = np.argsort(owners, kind="stable")
        return self._with_bytes(found[order], word[owners[order]], len(words))

    def _neighbours(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, piece = self._pair(symbols[at], symbols[after])
        return np.where((owner[at] == owner[after]) & (after > at), rank, NEVER), piece

    def _leftmost(self, symbols: np.ndarray, owner: np.ndarray, piece: np.ndarray, at: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Of the best pairs at ``at``, those that merge now: from the left, none overlapping."""
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        at = at[(order - run) % 2 == 0]
        word, last = owner[at], len(symbols) - 1
        again = np.concatenate([[False], word[1:] == word[:-1]])
        if not again.any():
            return at
        touching = np.concatenate([[False], at[1:] == at[:-1] + 2])
        left = np.where(touching, piece[np.roll(at, 1)], symbols[np.maximum(at - 1, 0)])
        new_left = np.where((at > 0) & (owner[at - 1] == word), self._pair(left, piece[at])[0], NEVER)
        after = np.minimum(at + 2, last)
        new_right = np.where((at + 2 <= last) & (owner[after] == word), self._pair(piece[at], symbols[after])[0], NEVER)
        stops = np.cumsum(np.minimum(new_left, new_right) <= best[at])
        before = np.concatenate([[0], stops[:-1]])
        start = np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
        return at[before == before[start]]

    def _with_bytes(self, symbols: np.ndarray, owners: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become one id for each of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            spelt = [chr(c).encode() for c in (symbols[unknown] - self.size).tolist()]
            lengths = np.ones(len(symbols), np.int64)
            lengths[unknown] = [len(x) for x in spelt]
            symbols, owners = np.repeat(symbols, lengths), np.repeat(owners, lengths)
            symbols[positions((np.cumsum(lengths) - lengths)[unknown], lengths[unknown])] = self._bytes[np.frombuffer(b"".join(spelt), np.uint8)]
        return symbols, bounds_of(np.bincount(owners, minlength=words))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of flat ids, without the space that encoding puts in front."""
        starts = self._shown_bounds[ids]
        lengths = self._shown_bounds[ids + 1] - starts
        first = bounds[:-1][np.diff(bounds) > 0]
        spaced = first[(lengths[first] > 0) & (self._shown[np.minimum(starts[first], len(self._shown) - 1)] == 0x20)]
        starts[spaced] += 1
        lengths[spaced] -= 1
        data = self._shown[positions(starts, lengths)]
        return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds_of(lengths)[bounds]), pa.py_buffer(data))


def load_encoder(path: str) -> tuple[PieceModel, ChunkEncoder]:
    """This worker's copy of the model, with the words that it has encoded."""
    if path not in _loaded:
        model = PieceModel(path)
        _loaded[path] = model, ChunkEncoder(mark_runs, model.encode_words, bare=True)
    return _loaded[path]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id, ids (array of int) and decoded (the ids' text again).

    One row for each input row. Null and empty texts have no ids and decode to
    an empty text. Columns other than doc_id and text are not read.
    ``model_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, encoder = load_encoder(model_path)
        for batch in bounded(batches):
            ids, bounds = encoder.encode(pc.replace_substring(batch.column("text"), SPACE, " "))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, model.decode(ids, bounds).cast(pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
