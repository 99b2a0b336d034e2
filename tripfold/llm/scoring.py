"""Language-model scores of whole texts: a word-count baseline and an attention model of subwords."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm.attention import Adam, AttentionModel, framed
from tripfold.llm.ragged import bounds_of
from tripfold.llm.token_files import token_encoder
from tripfold.llm.words import BATCH_ROWS, bounded, word_hashes
from tripfold.session import materialize, rows_at_once

#: Texts from which the attention model's small matrices get their first values, about. They then learn from all texts, as its counts do.
SAMPLE = 3000
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT = 1 << 20
END = np.uint64(0x5E0FD0C5)
SMOOTHING = 0.1


def _tally(keys: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each key occurs, one table for every few arrays."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], ["key", "times"])

    held = []
    for some in keys:
        held.append(some)
        if sum(map(len, held)) > 1 << 20:
            yield counted(held)
            held = []
    if held:
        yield counted(held)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and ends."""
    return _tally(np.append(word_hashes(batch.column("text"))[0], np.full(batch.num_rows, END)) for batch in bounded(batches))


def score_texts(docs: DataFrame, training: str, vocabulary: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Rows that fulfil the SQL condition ``training`` are learned from. Tokens are
    words, with A to Z in lower case, and one end for each text; null counts as
    empty. base_score is the log10 probability by smoothed counts of all training
    tokens. score is the attention model's log10 probability of the text, null if
    there is nothing to learn from. ``vocabulary``: a byte-level BPE file that
    every executor can read. Rows that share a doc_id get the same rare-word sums.
    """
    with rows_at_once(docs.sparkSession, BATCH_ROWS):
        return _score_texts(docs, training, vocabulary)


def _score_texts(docs: DataFrame, training: str, vocabulary: str) -> DataFrame:
    learned = docs.where(training).select("text")
    counts = materialize(learned.mapInArrow(_count_words, "key long, times long").groupBy(F.col("key").alias("word")).agg(F.sum("times").alias("times")), "word-counts")
    by_times = counts.groupBy(F.least("times", F.lit(10_000)).alias("times")).agg(F.count("*").alias("words"), F.sum("times").alias("tokens")).orderBy(F.desc("times")).collect()
    total, distinct = sum(r.tokens for r in by_times), sum(r.words for r in by_times)
    reach = np.cumsum([r.words for r in by_times])
    least = next((r.times for r, n in zip(reversed(by_times), reversed(reach.tolist())) if n <= FREQUENT), 10_001)
    frequent = counts.where(F.col("times") >= least).toArrow()
    known = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, known_times = known[order], frequent["times"].to_numpy()[order]
    known_logs = np.log10(known_times + SMOOTHING)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(vocabulary)[0]
        for batch in bounded(batches):
            words, bounds = word_hashes(batch.column("text"))
            words, bounds = np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            found = known[at] == words if len(known) else np.zeros(len(words), bool)
            logs = np.where(found, known_logs[at] if len(known) else 0.0, 0.0)
            rare = np.concatenate([[0], np.cumsum(~found)])[bounds]
            ids, ends = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learned"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(found.astype(np.int64), bounds[:-1])), pa.array(np.add.reduceat(logs, bounds[:-1])),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(words[~found].view(np.int64))), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                ["doc_id", "learned", "n_tokens", "n_known", "logs", "rare", "ids"],
            )

    encoded = docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(False)).alias("learned"))
    encoded = materialize(encoded.mapInArrow(encode, "doc_id long, learned boolean, n_tokens long, n_known long, logs double, rare array<long>, ids array<int>"), "subwords")
    shared, weights = _train(encoded.where("learned AND size(ids) > 0").select("ids"), vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared and shared.value.having(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = model.score(*_flat(part.column("ids"))) / np.log(10) if model else [None] * part.num_rows
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(scores, pa.float64())], ["doc_id", "n_tokens", "n_known", "logs", "score"])

    scored = encoded.select("doc_id", "n_tokens", "n_known", "logs", "ids").mapInArrow(score, "doc_id long, n_tokens long, n_known long, logs double, score double")
    scored = materialize(scored, "scores")
    if shared:
        shared.destroy()
    rest = encoded.select("doc_id", F.explode("rare").alias("word")).groupBy("doc_id", "word").agg(F.count("*").alias("n"))
    rest = rest.join(counts.where(F.col("times") < least), "word", "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("times").isNotNull(), F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("times", F.lit(0)) + SMOOTHING)).alias("more_logs"),
    )
    spread = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(rest, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"), "score",
    )


def _flat(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in one array, and the bounds between texts."""
    return ids.flatten().to_numpy(), bounds_of(ids.value_lengths().to_numpy())


def _train(texts: DataFrame, vocabulary: str) -> tuple[Broadcast | None, dict[str, np.ndarray]]:
    """A model with the counts of all texts, sent to all executors once, and the weights that it learned from all texts.

    First weights are fitted on about ``SAMPLE`` texts, picked row by row.
    """
    size = token_encoder(vocabulary)[1]
    end = size - 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(batch: pa.RecordBatch) -> np.ndarray:
            before, own, _ = framed(*_flat(batch.column("ids")), end)
            return before.astype(np.int64) * size + own

        token_encoder.cache_clear()  # all texts are encoded; what the encoder remembers would take the memory needed here
        return _tally(pairs(batch.slice(at, 256)) for batch in batches for at in range(0, batch.num_rows, 256))

    pairs = materialize(texts.mapInArrow(count_pairs, "key long, times long").groupBy("key").agg(F.sum("times").alias("times")), "subword-pairs")

    def tally(before: np.ndarray, own: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, second = np.divmod(batch.column("key").to_numpy(), size)
                yield pa.RecordBatch.from_arrays([pa.array(before[first].astype(np.int64) * shape[1] + own[second]), batch.column("times")], ["cell", "times"])

        cells = pairs.mapInArrow(label, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
        table = np.zeros(shape, np.float32)
        table.ravel()[cells["cell"].to_numpy()] = cells["times"].to_numpy()
        return table

    share = SAMPLE / max(texts.count(), 1)
    sample = texts.where(F.rand(0) < share).toArrow()
    model = AttentionModel(tally, *_flat(sample["ids"].combine_chunks()), size, end) if sample.num_rows else None
    if not model:
        return None, {}
    shared = texts.sparkSession.sparkContext.broadcast(model)
    return shared, _learn(shared, texts)[0]


def _learn(shared: Broadcast, texts: DataFrame) -> tuple[dict[str, np.ndarray], int]:
    """Weights after every window of all texts was learned from once, and the number of windows.

    Each task starts from the model's weights and learns from its own texts. The result
    is the mean over tasks, by their windows.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, windows = copy(shared.value), 0
        adam = Adam(model.weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                windows += model.learn(*_flat(batch.slice(at, 256).column("ids")), adam)
        found = np.concatenate([w.ravel() for w in model.weights.values()]).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found * windows), pa.array(np.full(len(found), windows))], ["place", "total", "windows"])

    sums = texts.mapInArrow(learn, "place long, total double, windows long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("windows").alias("windows"))
    sums = sums.orderBy("place").toArrow()
    means, weights = sums["total"].to_numpy() / sums["windows"].to_numpy(), {}
    for name, first in shared.value.weights.items():
        weights[name], means = means[: first.size].reshape(first.shape).astype(np.float32), means[first.size :]
    return weights, sums["windows"][0].as_py()
