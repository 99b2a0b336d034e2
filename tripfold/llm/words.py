"""Words of whole texts as 64-bit hashes, computed on Arrow's byte buffers.

A word is a longest run of bytes of one class (for instance "not white space").
Its hash is polynomial over lower-cased bytes, taken from prefix sums, so no
Python object is made per word. Two different words share a hash with odds of
about 2**-64. Texts are taken in slices of bounded size; a slice ends between
words, never inside one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 1 << 18
BATCH_BYTES = 1 << 20
#: Texts that a Python worker gets at once.
BATCH_ROWS = 1000

BYTES = np.arange(256)
NOT_SPACE = ~np.isin(BYTES, [0x20, *range(0x09, 0x0E)])
LETTERS = (BYTES >= 0x80) | ((BYTES | 0x20) >= 0x61) & ((BYTES | 0x20) <= 0x7A)

_BASE = 0x9E3779B97F4A7C15
_exact_codes = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_codes = _exact_codes.copy()
_codes[0x41:0x5B] = _codes[0x61:0x7B]  # A-Z count as a-z
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, for ``size`` bytes."""
    if size > SLICE:
        return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))
    if SLICE not in _powers:
        _powers[SLICE] = tuple(np.cumprod(np.full(SLICE, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))
    return _powers[SLICE]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


class Hashes:
    """Hashes of any byte ranges of ``data``."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _exact_codes):
        powers, self._inverse = _power_table(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scale = self._inverse[np.minimum(starts, len(self._inverse) - 1)]
        return mix((self._sums[ends] - self._sums[starts]) * scale + (ends - starts).astype(np.uint64))


class Slice(Hashes):
    """A run of whole words: where they start and end, and hashes of any byte range, with A-Z as a-z."""

    def __init__(self, data: np.ndarray, breaks: np.ndarray, word: np.ndarray):
        super().__init__(data, _codes)
        self.data = data
        size = len(data)
        fresh = np.zeros(size + 1, bool)
        fresh[breaks] = True
        before = np.concatenate([[False], word[:-1]])
        after = np.concatenate([word[1:], [False]])
        self.starts = np.flatnonzero(word & (~before | fresh[:-1]))
        self.ends = np.flatnonzero(word & (~after | fresh[1:])) + 1


def slices(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, Slice]]:
    """Cuts the texts' bytes between words; gives each slice with its first byte's position."""
    at, last = int(bounds[0]), int(bounds[-1])
    while at < last:
        size = SLICE
        while True:
            end = min(at + size, last)
            word = is_word[data[at:end]]
            if end == last:
                break
            gap = end - at - 1 - int(np.argmin(word[::-1])) if not word.all() else 0
            if gap > 0:
                end, word = at + gap, word[:gap]
                break
            size *= 2  # one word fills the slice
        lo, hi = np.searchsorted(bounds, [at, end])
        yield at, Slice(data[at:end], bounds[lo:hi] - at, word)
        at = end


def word_hashes(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and ``bounds``: text i has words bounds[i] to bounds[i + 1]."""
    data, bounds = text_buffers(texts)
    found, counts = [np.zeros(0, np.uint64)], np.zeros(len(bounds), np.int64)
    for at, part in slices(data, bounds, is_word):
        found.append(part.hashes(part.starts, part.ends))
        owner = np.searchsorted(bounds, part.starts + at, "right") - 1
        if len(owner):
            counts[owner[0] + 1 : owner[-1] + 2] += np.bincount(owner - owner[0])
    return np.concatenate(found), np.cumsum(counts)


def bounded(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each has at most ``size`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffers(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
