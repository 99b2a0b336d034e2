"""Near duplicates: an exact join on the Jaccard similarity of word n-grams, by parity sketches.

**Sketches.** A document is the set of its distinct n-grams (64-bit hashes). Its
sketch has one word per band; every n-gram is XORed into the band that its hash
selects. Each n-gram that only one of two documents has changes at most one band,
so the bands in which two sketches differ are a lower bound of the symmetric
difference. Similar documents differ in a known number of n-grams at most. Each
document gives one band more than that, its fullest ones in an order that all share.
Of the bands in which two similar documents agree, the first in that order is then
among those of both (pigeonhole), and an equality join finds it. Full bands are rare
in unrelated documents. Size classes set the number of bands; a document whose partners
may belong to the next class joins there too. Pairs whose ``BITS``-bit sketches differ
in more bits than similar documents can differ in n-grams are dropped; the others' sets
are compared.

**Large buckets.** Thousands of near copies share bands. Their links to the smallest
document of the bucket, its hub, join most of them into one component. Only documents
that are still apart are compared further: in blocks of bounded size, spread over
tasks, by the Hamming distance of ``BITS``-bit sketches, which no more than the
symmetric difference allows. Pairs within that bound are verified on the full sets.
No link between components is lost, and no bucket is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm.words import BATCH_ROWS, bounded, mix, word_hashes
from tripfold.operators.components import connected_components
from tripfold.session import broadcast_if_small, materialize, rows_at_once

#: Buckets of so many documents at most are compared pair by pair at once.
FEW = 12
#: Bits of the sketches that tell documents of large buckets apart.
BITS = 1024
#: Documents on each side of a block of comparisons.
BLOCK = 2048
_ODD = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes; a text of fewer words has one for all of them."""
    words, bounds = word_hashes(texts)
    grams = words
    for k in range(1, n):
        grams = mix(grams[: len(words) - k] * _ODD + words[k:]) if len(words) > k else grams[:0]
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= n:
            own = np.sort(grams[start : end - n + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            whole = np.uint64(end - start)
            with np.errstate(over="ignore"):
                for word in words[start:end]:
                    whole = mix(np.array([whole * _ODD + word]))[0]
            sets.append(np.array([whole] * (end > start), np.uint64))
    return sets


class Bands:
    """The band keys by which sets with a similarity of ``percent`` or more find each other."""

    def __init__(self, percent: int):
        self._percent, self._counts = percent, {}

    def _count(self, most: int) -> int:
        """The number of bands of the class of sets up to ``most`` n-grams: enough full ones for the largest sets."""
        if most not in self._counts:
            apart = self._apart(most, most)
            spare, empty = 0, float(apart)
            while spare < min(apart, empty + 2 * np.sqrt(empty)):
                spare += max(1, spare // 16)
                empty = (apart + 1 + spare) * np.exp(-most / (apart + 1 + spare))
            self._counts[most] = apart + 1 + spare
        return self._counts[most]

    def _apart(self, one: int, other: int) -> int:
        """In how many n-grams similar sets of these sizes differ at most."""
        return (one + other) * (100 - self._percent) // (100 + self._percent)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """The keys of a set: for its own size class, and for those into which similar sets reach."""
        found = [np.zeros(0, np.uint64)]
        running = np.concatenate([found[0], [np.uint64(0)], np.bitwise_xor.accumulate(grams)]) if len(grams) else grams
        largest = len(grams) * 100 // self._percent
        for size_class in range(len(grams).bit_length(), largest.bit_length() + 1) if len(grams) else ():
            most = (1 << size_class) - 1
            apart = self._apart(len(grams), min(largest, most))
            if apart:  # else only equal sets are similar
                count = self._count(most)
                starts = (np.arange(count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
                cuts = np.append(np.searchsorted(grams, starts), len(grams))
                keys = mix((running[cuts[1:]] ^ running[cuts[:-1]]) + mix(starts + np.uint64(size_class)))
                few = np.uint64(255) - np.minimum(np.diff(cuts), 255).astype(np.uint64)
                found.append(np.partition(few << np.uint64(56) | keys >> np.uint64(8), apart)[: apart + 1])
        return np.concatenate(found)


def _sketch_table(docs: DataFrame, n: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in bounded(batches):
            sets = ngram_sets(batch.column("text"), n)
            prints = np.array([[np.bitwise_xor.reduce(s), np.add.reduce(mix(s))] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            keys = [bands.keys(s) for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            bits = [np.packbits(np.bincount((s & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS).astype(np.uint8) & 1).tobytes() for s in sets]
            flat = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.array(bits, pa.binary()), flat], ["doc_id", "grams", "print1", "print2", "bits", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, grams long, print1 long, print2 long, bits binary, bands array<long>")


def _set_table(docs: DataFrame, n: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in ngram_sets(batch.column("text"), n)], pa.binary())], ["doc", "grams"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc long, grams binary")


def _linked(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for ours, theirs in zip(batch.column("a_grams").to_pylist(), batch.column("b_grams").to_pylist()):
                a, b = np.frombuffer(ours, np.uint64), np.frombuffer(theirs, np.uint64)
                common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    involved = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")
    sets = _set_table(docs.select("doc_id", "text").join(broadcast_if_small(involved, 16), "doc_id", "left_semi"), n)
    sets = materialize(sets.dropDuplicates(["doc"]), "sets")
    side = lambda c: sets.select(F.col("doc").alias(c), F.col("grams").alias(f"{c}_grams"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_grams", "b_grams")
    return materialize(both.mapInArrow(compare, "a long, b long"), "links")


def _possible(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar by their sizes and sketches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("a_bits", "b_bits"))
            total = batch.column("total").to_numpy()
            apart = np.maximum(np.bitwise_count(ours ^ theirs).sum(axis=1, dtype=np.int64), batch.column("sizes_apart").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(apart * (100 + percent) <= total * (100 - percent)))

    side = lambda c: bits.select(F.col("first").alias(c), F.col("grams").alias(f"{c}_grams"), F.col("bits").alias(f"{c}_bits"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.select("a", "b", "a_bits", "b_bits", (F.col("a_grams") + F.col("b_grams")).alias("total"), F.abs(F.col("a_grams") - F.col("b_grams")).alias("sizes_apart"))
    return both.mapInArrow(compare, "a long, b long")


def _close_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket (key, size) that lie in different components and may be similar by their sketches."""

    def compare(block: pa.Table) -> pa.Table:
        doc, component, grams, own = (block[c].to_numpy() for c in ("doc", "component", "grams", "own"))
        bits = np.frombuffer(b"".join(block["bits"].to_pylist()), np.uint64).reshape(len(doc), -1)
        left, right = np.flatnonzero(own == block["low"][0].as_py()), np.flatnonzero(own == block["high"][0].as_py())
        found = []
        for at in range(0, len(left), 32):
            some = left[at : at + 32, None]
            apart = np.bitwise_count(bits[some] ^ bits[right]).sum(axis=2, dtype=np.int64)
            close = apart * (100 + percent) <= (grams[some] + grams[right]) * (100 - percent)
            x, y = np.nonzero(close & (component[some] != component[right]))
            found.append(np.stack([doc[some[x, 0]], doc[right[y]]]))
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return pa.table({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = members.withColumn("own", F.pmod(F.hash("doc"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = members.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return members.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _components(links: DataFrame) -> DataFrame:
    """``first`` and ``component`` of every linked document."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "first")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id.

    Two documents are linked if their sets of word ``n``-grams have a Jaccard
    similarity of ``percent`` / 100 or more. component_id is the smallest doc_id
    that links lead to, the document's own included. A text without words, or
    null, has no n-grams and no links; one of fewer than ``n`` words has a single
    n-gram. Letters A to Z count in lower case. Rows without doc_id are left out
    of the join and get null; rows that share a doc_id should share their text.
    """
    with rows_at_once(docs.sparkSession, BATCH_ROWS):
        return _near_duplicates(docs, n, percent)


def _near_duplicates(docs: DataFrame, n: int, percent: int) -> DataFrame:
    sketches = materialize(_sketch_table(docs, n, percent), "sketches")
    prints = ["grams", "print1", "print2"]
    same = sketches.where("grams > 0 AND doc_id IS NOT NULL").groupBy(*prints).agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size")
    sketches = sketches.join(broadcast_if_small(materialize(same, "equal-sets"), 48), prints, "left").withColumn("first", F.coalesce("first", "doc_id"))

    members = sketches.where("doc_id = first").select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"))
    buckets = members.groupBy("key").agg(F.count("*").alias("size"), F.min("doc").alias("hub"), F.max("doc").alias("last"))
    buckets = materialize(buckets.where("size > 1"), "buckets")
    inside = members.join(broadcast_if_small(buckets.where("size > 2").select("key", "size", "hub"), 32), "key")
    inside = materialize(inside, "bucket-members")
    few = inside.where(F.col("size") <= FEW)
    pairs = buckets.where("size = 2").select(F.col("hub").alias("a"), F.col("last").alias("b"))
    pairs = pairs.union(few.alias("x").join(few.alias("y"), "key").where("x.doc < y.doc").select("x.doc", "y.doc"))
    pairs = pairs.union(inside.where((F.col("size") > FEW) & (F.col("doc") != F.col("hub"))).select("hub", "doc")).distinct()
    bits = broadcast_if_small(sketches.where("doc_id = first").select("first", "grams", "bits"), BITS // 8 + 24)
    links = _linked(materialize(_possible(pairs, bits, percent), "pairs"), docs, n, percent)
    components = broadcast_if_small(_components(links), 24)

    large = inside.where(F.col("size") > FEW).select("key", "size", F.col("doc").alias("first"))
    large = materialize(large.join(components, "first", "left").withColumn("component", F.coalesce("component", "first")), "large-buckets")
    apart = large.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    large = large.join(broadcast_if_small(apart, 16), "key", "left_semi")
    close = materialize(_close_pairs(large.join(bits, "first").withColumnRenamed("first", "doc"), percent), "close-pairs")
    if not close.isEmpty():
        links = links.union(_linked(close, docs, n, percent))
        components = broadcast_if_small(_components(links), 24)
    result = sketches.join(components, "first", "left")
    return result.select("doc_id", F.col("grams").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
