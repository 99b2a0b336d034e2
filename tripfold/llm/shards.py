"""Shards by jump consistent hashing, and a gapless slot for every row of a shard.

A key draws a fixed series of random numbers. They say at which numbers of shards it
moves, always to the shard that was added last. So no table of shards is needed, and
with one more shard only the rows that belong there move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.session import broadcast_if_small, materialize

#: Multiplier of the published method's generator. Loaders in other languages that use it find the same shards.
STEP = 2862933555777941757
#: Moves followed at once; a key makes about as many as the logarithm of the number of shards.
MOVES = 64
HALF = (1 << 32) - 1


def _product(a: Column, b: int) -> Column:
    """A number whose low 32 bits are those of a * b, for a and b of 32 bits each; it stays within 50 bits."""
    return a * (b & 0xFFFF) + F.shiftleft((a * (b >> 16)).bitwiseAND(HALF), 16)


def _move(last: Column, shards: int) -> Column:
    """Follows a key to its next shard, unless that is one too many. The generator's 64 bits are held as two halves."""
    high, low = last["high"], last["low"]
    lowest = low * (STEP & 0xFFFF) + 1
    middle = F.shiftright(lowest, 16) + low * (STEP >> 16 & 0xFFFF)
    new_low = F.shiftleft(middle.bitwiseAND(0xFFFF), 16).bitwiseOR(lowest.bitwiseAND(0xFFFF))
    new_high = (F.shiftright(middle, 16) + _product(low, STEP >> 32) + _product(high, STEP & HALF)).bitwiseAND(HALF)
    after = F.floor((last["after"] + 1) * float(1 << 31) / (F.shiftright(new_high, 1) + 1))
    moved = F.struct(new_high.alias("high"), new_low.alias("low"), last["after"].alias("shard"), after.alias("after"))
    return F.when(last["after"] < shards, moved).otherwise(last)


def with_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Adds ``shard`` (from 0) and ``grown_shard``, the shard if there were one more.

    ``key`` is a column of whole numbers; null counts as 0. Rows with equal keys share
    a shard. Columns of these names are replaced.
    """
    number = F.coalesce(F.col(key).cast("long"), F.lit(0).cast("long"))
    start = F.struct(
        F.shiftrightunsigned(number, 32).alias("high"), number.bitwiseAND(HALF).alias("low"),
        F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("after"),
    )
    follow = lambda start, moves: F.aggregate(F.sequence(F.lit(1), F.lit(moves)), start, lambda last, _: _move(last, shards))
    found = rows.withColumn("shard", follow(start, min(shards, MOVES)))
    if shards > MOVES:
        found = found.withColumn("shard", F.when(F.col("shard.after") < shards, follow(F.col("shard"), shards)).otherwise(F.col("shard")))
    grown = F.when(F.col("shard.after") == shards, F.lit(shards)).otherwise(F.col("shard.shard"))
    return found.withColumn("grown_shard", grown.cast("int")).withColumn("shard", F.col("shard.shard").cast("int"))


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """All rows with ``shard``, ``grown_shard`` and ``slot``, which numbers each shard's rows from 0 without gaps.

    The rows are written with those of one shard together in each file. A row's slot is
    its place in that run plus the length of the shard's runs in earlier files, so no
    shard passes through one task, however many rows share a key. Shards depend on the key
    alone; slots follow the files and may differ between calls. Columns of these names are
    replaced; repeated rows get a slot each, and an empty table stays empty.
    """
    others = [c for c in rows.columns if c.lower() not in ("shard", "grown_shard", "slot")]
    quoted = [f"`{c.replace('`', '``')}`" for c in others]
    placed = with_shards(rows.select(F.struct(*quoted).alias("row"), F.col(key).alias("key")), "key", shards).drop("key")
    placed = materialize(placed.sortWithinPartitions("shard"), "shards")
    place = placed.metadataColumn("_metadata")
    placed = placed.select("*", place["file_name"].alias("file"), place["row_index"].alias("at"))
    runs = placed.groupBy("shard", "file").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "file", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    found = placed.join(broadcast_if_small(materialize(runs, "shard-runs"), 256), ["shard", "file"])
    return found.select(*[F.col("row").getField(c).alias(c) for c in others], "shard", "grown_shard", (F.col("at") + F.col("shift")).alias("slot"))
