"""Language identification: known words first, shorter and shorter character n-grams for the others.

A model holds, for each language, log frequencies of words and of n-grams of up
to ``LONGEST`` characters. It is fitted on a bounded sample of labelled texts,
so it fits every worker. A text's score for a language is the sum over its
words; a word that the model lacks counts as the mean over its characters of
the longest n-gram known from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm.ragged import positions
from tripfold.llm.words import LETTERS, Slice, bounded, slices, text_buffers

LONGEST = 4
UNKNOWN = "und"
#: Labelled texts a language from which a model is fitted, about; a hash of the text picks them.
SAMPLE = 2000


@dataclass
class LanguageModel:
    """``keys[n]``: sorted hashes of n-grams (0: words); ``logs[n]``: their log frequency by language."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def find(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the rows of those in ``logs[n]``."""
        if not len(self.keys[n]):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys[n], hashes), len(self.keys[n]) - 1)
        known = self.keys[n][at] == hashes
        return known, at[known]


class Characters:
    """The characters of some words of a slice, and hashes of the n-grams that start at each."""

    def __init__(self, part: Slice, which: np.ndarray):
        lead = (part.data & 0xC0) != 0x80
        self._part, self._bytes = part, np.append(np.flatnonzero(lead), len(lead))
        before = np.concatenate([[0], np.cumsum(lead)])
        first, last = before[part.starts[which]], before[part.ends[which]]
        self.word = np.repeat(np.arange(len(which)), last - first)
        self.at, self._end = positions(first, last - first), last[self.word]

    def grams(self, n: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the characters ``among`` that have n - 1 more in their word, and the n-grams' hashes."""
        among = among[self.at[among] + n <= self._end[among]]
        return among, self._part.hashes(self._bytes[self.at[among]], self._bytes[self.at[among] + n])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and n-grams per language in each batch."""
    for batch in bounded(batches):
        data, bounds = text_buffers(batch.column("text"))
        names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        for at, part in slices(data, bounds, LETTERS):
            language = codes[np.searchsorted(bounds, part.starts + at, "right") - 1]
            for code, name in enumerate(names):
                which = np.flatnonzero(language == code)
                characters = Characters(part, which)
                for n in range(LONGEST + 1):
                    hashes = characters.grams(n, np.arange(len(characters.at)))[1] if n else part.hashes(part.starts[which], part.ends[which])
                    keys, times = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([str(name)] * len(keys), pa.string()), "n": pa.array(np.full(len(keys), n, np.int32)), "key": pa.array(keys.view(np.int64)), "times": pa.array(times.astype(np.int64))})


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, least: int = 2) -> LanguageModel:
    """A model from rows with text and lang, of which about ``sample`` a language are read.

    Rows without text or lang teach nothing. Words and n-grams that occur fewer
    than ``least`` times in a language's sample are left out, so that rare words
    are judged by their n-grams.
    """
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    picked = labelled.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = picked.select("text", "lang").mapInArrow(_tally, "lang string, n int, key long, times long")
    table = counts.groupBy("lang", "n", "key").agg(F.sum("times").alias("times")).where(F.col("times") >= least).toArrow()
    names, codes = np.unique(np.array(table["lang"].to_pylist(), object).astype(str), return_inverse=True)
    level, hashes, times = table["n"].to_numpy(), table["key"].to_numpy().view(np.uint64), table["times"].to_numpy()
    keys, logs = [], []
    for n in range(LONGEST + 1):
        own = level == n
        found, row = np.unique(hashes[own], return_inverse=True)
        counted = np.full((len(found), len(names)), 0.5)
        counted[row, codes[own]] += times[own]
        keys.append(found)
        logs.append(np.log(counted / counted.sum(axis=0)).astype(np.float32) if len(found) else counted)
    return LanguageModel([str(x) for x in names], keys, logs)


def score_texts(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Each text's log score for each language."""
    data, bounds = text_buffers(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    for at, part in slices(data, bounds, LETTERS):
        owner = np.searchsorted(bounds, part.starts + at, "right") - 1
        known, row = model.find(0, part.hashes(part.starts, part.ends))
        _add(totals, owner[known], model.logs[0], row)
        characters = Characters(part, np.flatnonzero(~known))
        owner, weight = owner[~known][characters.word], 1 / np.bincount(characters.word)[characters.word]
        open_ = np.arange(len(characters.at))
        for n in range(LONGEST, 0, -1):
            tried, hashes = characters.grams(n, open_)
            known, row = model.find(n, hashes)
            _add(totals, owner[tried[known]], model.logs[n], row, weight[tried[known]])
            open_ = np.setdiff1d(open_, tried[known], assume_unique=True)
    return totals


def _add(totals: np.ndarray, owner: np.ndarray, logs: np.ndarray, row: np.ndarray, weight: np.ndarray | float = 1.0) -> None:
    for language in range(totals.shape[1]):
        totals[:, language] += np.bincount(owner, weights=logs[row, language] * weight, minlength=len(totals))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score, the probability of that language (0 to 1).

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model knows no language. Columns other than doc_id and text are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            readable = batch.column("readable").to_numpy(zero_copy_only=False).astype(bool)
            if model.languages:
                totals = score_texts(model, batch.column("text"))
                best = totals.argmax(axis=1)
                score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                best, score, readable = np.zeros(len(readable), int), np.zeros(len(readable)), np.zeros(len(readable), bool)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(readable, best, -1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(readable, score, 0.0))], ["doc_id", "lang_pred", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", readable.alias("readable")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
