"""Subword ids of whole texts, encoding every different chunk of text once.

Subword vocabularies never join letters across the start of a word, so a text
can be cut there and each chunk encoded alone. A corpus repeats most chunks: a
worker keeps the ids of those it has seen and finds them by a 64-bit hash of the
chunk's bytes, for all chunks of a batch at once. Two different chunks share a hash
with odds of about 2**-64. The hash also gives a chunk its slot in a table, where the
next chunk with that slot replaces it; a chunk no longer found is encoded again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tripfold.llm.ragged import bounds_of, positions
from tripfold.llm.words import SLICE, Hashes, text_buffers

#: A worker remembers 2**SLOTS chunks at most, and forgets all when their ids take more than HELD bytes.
SLOTS, HELD = 20, 24 << 20


class ChunkEncoder:
    """Encodes texts by way of their chunks.

    ``cut`` marks the spaces before which a chunk begins, given all texts' bytes, the
    bounds between texts, and the texts. ``encode`` gives flat ids of new chunks and
    their bounds. With ``bare``, chunks come without the space at which they were cut.
    """

    def __init__(self, cut: Callable[[np.ndarray, np.ndarray, pa.Array], np.ndarray], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], bare: bool = False):
        self._cut, self._encode, self._bare = cut, encode, bare
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._places = np.zeros(1 << SLOTS, np.uint64), np.full(1 << SLOTS, -1, np.int32)
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the bounds between texts. Null has no ids."""
        if self._ids.nbytes + self._bounds.nbytes > HELD:
            self._forget()
        data, bounds = text_buffers(texts)
        data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
        fresh = self._cut(data, bounds, texts)
        first = bounds[:-1][np.diff(bounds) > 0]
        inner = fresh.copy()
        fresh[first], inner[first] = True, False
        starts = np.flatnonzero(fresh)
        counts = np.diff(np.searchsorted(starts, bounds))
        ends = np.append(starts[1:], len(data))[: len(starts)]
        numbers = self._numbers(data, starts + inner[starts] if self._bare else starts, ends)
        lengths = self._bounds[numbers + 1] - self._bounds[numbers]
        return self._ids[positions(self._bounds[numbers], lengths)], bounds_of(lengths)[bounds_of(counts)]

    def _numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of every chunk, after encoding those that are new."""
        found, at = np.zeros(len(starts), np.uint64), 0
        while at < len(starts):
            after = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, "right")))
            base = starts[at]
            found[at:after] = Hashes(data[base : ends[after - 1]]).hashes(starts[at:after] - base, ends[at:after] - base)
            at = after
        slots = (found >> np.uint64(64 - SLOTS)).astype(np.int64)
        places = np.where(self._hashes[slots] == found, self._places[slots], np.int32(-1))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            _, which, same = np.unique(found[missing], return_index=True, return_inverse=True)
            which, text = missing[which], data.tobytes()
            ids, bounds = self._encode([text[a:b].decode() for a, b in zip(starts[which].tolist(), ends[which].tolist())])
            new = np.arange(len(which), dtype=np.int32) + len(self._bounds) - 1
            self._hashes[slots[which]], self._places[slots[which]] = found[which], new  # of equal slots, the last stays in both
            places[missing] = new[same]
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._bounds = np.concatenate([self._bounds, bounds[1:] + self._bounds[-1]])
        return places
