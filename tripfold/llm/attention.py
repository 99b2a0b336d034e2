"""A small causal self-attention model of subword ids, trained and applied with numpy.

Subwords are grouped into classes by what precedes them. The model predicts the next
class by attention over the subwords before it; the subword itself has its share of
the class's occurrences, given the class before it. Subwords enter as fixed features of what follows them, so
only small matrices are trained. Texts are cut into windows that overlap: each
subword is scored once, in the window's second half, and sees at least half a window.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy

import numpy as np

from tripfold.llm.ragged import positions

CLASSES, SIZE, WINDOW, SCORED, CONTEXTS = 128, 16, 32, 16, 256
_NEVER = np.float32(-1e9)


#: Counts of neighbouring subwords, by a label of the first (rows) and of the second (columns), in a table of the given shape.
Tally = Callable[[np.ndarray, np.ndarray, tuple[int, int]], np.ndarray]


def framed(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What stands before each subword, the subwords (``end`` last), and where texts start."""
    return np.insert(ids, bounds[:-1], end), np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


def _features(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``SIZE`` features of each id by its counts with ``CONTEXTS`` neighbours on one side; ids not seen have zeros."""
    usual = np.sqrt(table.sum(axis=0, dtype=float) / counts.sum()).astype(np.float32)
    table = np.sqrt(table / np.maximum(counts, 1)[:, None].astype(np.float32))
    table[counts > 0] -= usual
    weighted = table * np.sqrt(counts)[:, None].astype(np.float32)
    axes = np.linalg.eigh((weighted.T @ weighted).astype(float))[1][:, ::-1][:, :SIZE]
    return (table @ axes.astype(np.float32) * 4).astype(np.float32)


def _classes(features: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Weighted k-means of the features."""
    weight = np.sqrt(counts)
    centres = features[rng.choice(len(features), CLASSES, p=weight / weight.sum())]
    for _ in range(12):
        nearest = (features @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        total = np.bincount(nearest, weights=weight, minlength=CLASSES)
        sums = np.stack([np.bincount(nearest, weights=weight * f, minlength=CLASSES) for f in features.T], axis=1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-9)[:, None], centres).astype(np.float32)
    return nearest


class Adam:
    """Running means of slopes and of their squares, which set each weight's step."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._mean, self._square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        self._steps = 0

    def step(self, weights: dict[str, np.ndarray], slopes: dict[str, np.ndarray], rate: float) -> dict[str, np.ndarray]:
        self._steps += 1
        new = {}
        for k, slope in slopes.items():
            self._mean[k] = 0.9 * self._mean[k] + 0.1 * slope
            self._square[k] = 0.99 * self._square[k] + 0.01 * slope**2
            mean, square = self._mean[k] / (1 - 0.9**self._steps), self._square[k] / (1 - 0.99**self._steps)
            new[k] = (weights[k] - rate * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)
        return new


class AttentionModel:
    """Counts come from ``tally``; the small matrices are fitted on flat ``ids`` of texts with ``bounds`` between them.

    ``end`` stands before and after each text, in ``tally`` as well.
    """

    def __init__(self, tally: Tally, ids: np.ndarray, bounds: np.ndarray, vocabulary: int, end: int, steps: int = 1000, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.end = end
        every = np.arange(vocabulary)
        counts = tally(np.zeros(vocabulary, int), every, (1, vocabulary))[0].astype(float)
        rank = np.full(vocabulary, CONTEXTS - 1)
        rank[np.argsort(-counts, kind="stable")[: CONTEXTS - 1]] = np.arange(CONTEXTS - 1)
        self.entering = _features(tally(every, rank, (vocabulary, CONTEXTS)), counts)
        self.group = _classes(_features(tally(rank, every, (CONTEXTS, vocabulary)).T, counts), counts + 1e-3, rng).astype(np.int32)
        share = (counts + 0.1) / np.bincount(self.group, weights=counts + 0.1, minlength=CLASSES)[self.group]
        times, follows = tally(self.group, every, (CLASSES, vocabulary)).T, tally(every, self.group, (vocabulary, CLASSES))
        pairs = np.stack([np.bincount(self.group, weights=f, minlength=CLASSES) for f in follows.T], axis=1)
        self.log_share = np.log((times + 20 * share[:, None]) / (pairs.T[self.group] + 20)).astype(np.float32)
        small = lambda *shape: (rng.standard_normal(shape) * 0.3 / np.sqrt(SIZE)).astype(np.float32)
        prior = (pairs + 0.1) / (pairs.sum(axis=1, keepdims=True) + 0.1 * CLASSES)
        self.follows = np.log((follows + 10 * prior[self.group]) / (follows.sum(axis=1, keepdims=True) + 10)).astype(np.float32)
        self.weights = {"query": small(SIZE, SIZE), "key": small(SIZE, SIZE), "value": small(SIZE, SIZE), "out": small(SIZE, CLASSES), "place": np.zeros((SCORED, WINDOW), np.float32)}
        self._hidden = np.where(np.arange(WINDOW) <= np.arange(SCORED)[:, None] + WINDOW - SCORED, np.float32(0), _NEVER)
        self._train(*framed(ids, bounds, end), steps, rng)

    @staticmethod
    def _windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first scored place of every window, and the start of its text."""
        count = -(-np.diff(starts) // SCORED)
        return positions(np.zeros(len(count), np.int64), count) * SCORED + np.repeat(starts[:-1], count), np.repeat(starts[:-1], count)

    def _attend(self, flat: np.ndarray, first: np.ndarray, begin: np.ndarray) -> tuple:
        """Attention of each window's second half over the window; places before the text are masked."""
        w = self.weights
        at = first[:, None] + np.arange(SCORED - WINDOW, SCORED)
        seen = flat.take(at, mode="clip")
        x = self.entering.take(seen, axis=0, mode="clip")
        keys, values, queries = x @ w["key"], x @ w["value"], x[:, WINDOW - SCORED :] @ w["query"]
        score = queries @ np.ascontiguousarray(keys.transpose(0, 2, 1))
        score += w["place"] + self._hidden
        early = np.flatnonzero(at[:, 0] < begin)
        score[early] += np.where(at[early] < begin[early, None], _NEVER, np.float32(0))[:, None]
        np.exp(np.minimum(score, 30, out=score), out=score)
        score /= (score @ np.ones(WINDOW, np.float32))[:, :, None]
        return x, keys, values, queries, score, score @ values, seen[:, WINDOW - SCORED :]

    def _train(self, flat: np.ndarray, targets: np.ndarray, starts: np.ndarray, steps: int, rng: np.random.Generator) -> None:
        """First weights, from random windows."""
        first, begin = self._windows(starts)
        stop = np.repeat(starts[1:], -(-np.diff(starts) // SCORED))
        adam = Adam(self.weights)
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(first), 256)
            self.weights = adam.step(self.weights, self._slopes(flat, targets, first[pick], begin[pick], stop[pick]), 0.02 * (1 - step / (steps + 1)))

    def having(self, weights: dict[str, np.ndarray]) -> AttentionModel:
        """The same counts with other weights."""
        model = copy(self)
        model.weights = weights
        return model

    def learn(self, ids: np.ndarray, bounds: np.ndarray, adam: Adam, rate: float = 0.002) -> int:
        """Learns from every window of the texts once; gives their number."""
        flat, targets, starts = framed(ids, bounds, self.end)
        first, begin = self._windows(starts)
        stop = np.repeat(starts[1:], -(-np.diff(starts) // SCORED))
        steps = -(-len(first) // 256)
        for step in range(steps):  # windows far apart in each step
            pick = slice(step, None, steps)
            self.weights = adam.step(self.weights, self._slopes(flat, targets, first[pick], begin[pick], stop[pick]), rate)
        return len(first)

    def _chances(self, mixed: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place, the next class's chances before they are divided by their sum, and that sum."""
        chance = mixed.reshape(-1, SIZE) @ self.weights["out"]
        chance += self.follows.take(last.ravel(), axis=0, mode="clip")
        np.exp(chance, out=chance)
        return chance, chance @ np.ones(CLASSES, np.float32)

    def _slopes(self, flat: np.ndarray, targets: np.ndarray, first: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> dict[str, np.ndarray]:
        """How the windows' mean loss changes with each weight."""
        x, keys, values, queries, a, mixed, last = self._attend(flat, first, begin)
        at = first[:, None] + np.arange(SCORED)
        chance, total = self._chances(mixed, last)
        goal = self.group[targets.take(at, mode="clip")]
        chance[np.arange(len(chance)), goal.ravel()] -= total
        # What is left are errors times ``total``; places after the text have none.
        scale = ((at < stop[:, None]).ravel() / (total * np.float32(at.size)))[:, None].astype(np.float32)
        d_mixed = (chance @ self.weights["out"].T * scale).reshape(mixed.shape)
        d_a = d_mixed @ values.transpose(0, 2, 1)
        d_score = a * (d_a - (d_a * a).sum(axis=2, keepdims=True))
        once = lambda left, right: left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])
        return {
            "out": (mixed.reshape(-1, SIZE) * scale).T @ chance, "value": once(x, a.transpose(0, 2, 1) @ d_mixed), "query": once(x[:, WINDOW - SCORED :], d_score @ keys),
            "key": once(x, d_score.transpose(0, 2, 1) @ queries), "place": d_score.sum(axis=0),
        }

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each text's natural log probability, its end included."""
        flat, targets, starts = framed(ids, bounds, self.end)
        first, begin = self._windows(starts)
        group, logs = self.group[targets], self.log_share[targets, self.group[flat]].astype(np.float64)
        for at in range(0, len(first), 256):
            mixed, last = self._attend(flat, first[at : at + 256], begin[at : at + 256])[-2:]
            chance, total = self._chances(mixed, last)
            place = (first[at : at + 256, None] + np.arange(SCORED)).ravel()
            stop = np.append(first[at + 1 : at + 257], len(targets))[: len(first[at : at + 256])]
            valid = place < np.repeat(stop, SCORED)
            goal = group[np.minimum(place, len(targets) - 1)]
            own = np.log(chance[np.arange(len(chance)), goal]) - np.log(total)
            logs[place[valid]] += own[valid]
        return np.add.reduceat(logs, starts[:-1]) if len(starts) > 1 else np.zeros(0)
