"""Mixing sources to target weights by cutting each source's shuffled documents at its budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.session import broadcast_if_small, materialize

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
KEY_BITS = 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Per source: source_size and target, the words that the mix should take from it.

    Sources in order of code point, null last, get the weights in turn and share
    all words by weight. No target exceeds ``most_epochs`` times its source; the
    rest is shared again among the others. So the sources that stay below that
    limit get one common level times their weight. The level is found in one pass
    over the sources (a table of one row each) by the level that fills each.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    sources = sources.withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    level = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return sources.select("source", "source_size", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target and copies (how often the mix has it).

    A source gives all its documents for every whole time that its target holds
    it, and for the rest documents in the order of a hash of doc_id, up to the
    one at which the budget ends; that one goes in if at least half of it fits.
    Running sums over ranges of that hash (at most 2**16 a source) show the range
    with the end, and only that range is sorted by document. A null text has
    size 0; null is a source like the others; rows that share a doc_id are taken
    or left together. Runs agree, as the hash depends on doc_id and ``seed`` only.
    """
    sizes, cuts = _source_cuts(docs, weights, most_epochs, seed)
    return _with_copies(sizes, cuts).select(
        "doc_id", "size", F.col("t_source_size").alias("source_size"), F.col("t_target").alias("target"), "copies"
    )


def _places(seed: int) -> list[Column]:
    """A document's id and source, its place in the order of its source, and the range of places that holds it."""
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    return [F.col("doc_id"), F.col("source"), key.alias("key"), F.shiftright(key, 64 - KEY_BITS).alias("span")]


def _source_cuts(docs: DataFrame, weights: tuple[int, ...], most_epochs: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Every document's size and place, and one row per source that says where its budget ends."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = materialize(docs.select(*_places(seed), size.alias("size")), "document-sizes")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, most_epochs).withColumn("epochs", epochs)
    targets = materialize(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "source-targets")

    before = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("source", "span").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    ends_here = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    at_end = ranges.join(F.broadcast(_named(targets, "t")), F.col("source").eqNullSafe(F.col("t_source"))).withColumn("rest", F.col("t_rest")).where(ends_here)
    at_end = materialize(at_end.select("source", "span", "before", "rest"), "cut-ranges")

    last = sizes.join(F.broadcast(_named(at_end, "c")), F.col("source").eqNullSafe(F.col("c_source")) & (F.col("span") == F.col("c_span")))
    inside = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("c_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    last = last.withColumn("fits", middle <= F.col("c_rest")).groupBy("source").agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("last_key"))
    cuts = _named(at_end, "c").join(_named(last, "l"), F.col("c_source").eqNullSafe(F.col("l_source")), "left")
    cuts = _named(targets, "t").join(cuts, F.col("t_source").eqNullSafe(F.col("c_source")), "left").drop("c_source", "l_source")
    return sizes, materialize(cuts, "source-cuts")


def _with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds to rows with places how often the mix has them, and their source's cut."""
    in_rest = F.col("c_span").isNull() | (F.col("span") < F.col("c_span")) | (F.col("span") == F.col("c_span")) & F.coalesce(F.col("key") <= F.col("l_last_key"), F.lit(False))
    copies = F.col("t_epochs") + F.when(in_rest & (F.col("t_rest") > 0), 1).otherwise(0)
    return rows.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("t_source"))).withColumn("copies", copies.cast("int"))


def _named(table: DataFrame, prefix: str) -> DataFrame:
    return table.select(*[F.col(c).alias(f"{prefix}_{c}") for c in table.columns])


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them.

    A row's place and its source's cut decide, so whole texts are never shuffled. Only
    rows that share a doc_id but not a source may differ; all get the largest number.
    """
    sizes, cuts = _source_cuts(docs, weights, most_epochs, seed)
    shared = _with_copies(sizes, cuts).groupBy("doc_id").agg(F.min("copies").alias("least"), F.max("copies").alias("most"))
    shared = materialize(shared.where("least < most").select("doc_id", "most"), "shared-ids")
    rows = docs.select(F.struct("*").alias("doc"), *_places(seed))  # so that no column of docs can clash
    taken = _with_copies(rows, cuts).join(broadcast_if_small(shared, 16), "doc_id", "left")
    taken = taken.withColumn("copies", F.coalesce("most", "copies")).where("doc_id IS NOT NULL AND copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
