"""Arrays of arrays, held flat: values in one array, bounds in another."""

from __future__ import annotations

import numpy as np


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The index of every element of the runs that begin at ``starts``, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
