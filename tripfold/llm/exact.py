"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.session import broadcast_if_small, materialize

PREFIX = 256
WHITE_SPACE = " \t\n\x0b\f\r"


def without_space(text: str = "text") -> Column:
    """The text without ASCII white space; null counts as empty."""
    squeezed = F.coalesce(F.col(text), F.lit(""))
    for character in WHITE_SPACE:
        squeezed = F.replace(squeezed, F.lit(character), F.lit(""))
    return squeezed


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size and kept.

    Texts are equal if they differ in ASCII white space only; null equals empty.
    Of equal texts the one with the most characters stays, then the smallest
    doc_id. Lengths and prefix hashes are small and compared first, so full
    texts are read again and hashed only where both occur more than once.
    Repeated rows of one doc_id are counted each and kept or dropped together;
    a row without doc_id is a group of its own. Other columns are not read.
    """
    squeezed = docs.select("doc_id", without_space().alias("squeezed"))
    short = materialize(
        squeezed.select("doc_id", F.octet_length("squeezed").alias("size"), F.xxhash64(F.substring("squeezed", 1, PREFIX)).alias("prefix")),
        "text-lengths",
    )
    known = short.where(F.col("doc_id").isNotNull())
    same_size = known.groupBy("size").agg(F.count("*").alias("n")).where("n > 1").select("size")
    left = known.join(broadcast_if_small(same_size, 16), "size", "left_semi")
    same_prefix = left.groupBy("size", "prefix").agg(F.count("*").alias("n")).where("n > 1").select("size", "prefix")
    candidates = left.join(broadcast_if_small(same_prefix, 32), ["size", "prefix"], "left_semi").select("doc_id").distinct()
    candidates = broadcast_if_small(materialize(candidates, "candidates"), 16)

    hashed = docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
    hashed = hashed.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), F.sha2(without_space(), 256).alias("digest"))
    hashed = materialize(hashed, "full-hashes")
    best = F.struct(F.col("chars"), (-F.col("doc_id")).alias("id"))
    groups = hashed.groupBy("digest").agg((-F.max(best)["id"]).alias("keep_id"), F.count("*").alias("group_size"))
    members = hashed.join(broadcast_if_small(groups, 128), "digest").select("doc_id", "keep_id", "group_size")
    alone = short.join(candidates, "doc_id", "left_anti").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return members.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``duplicate_groups`` drops."""
    dropped = materialize(duplicate_groups(docs).where(~F.col("kept")).select("doc_id"), "dropped")
    return docs.join(broadcast_if_small(dropped, 16), "doc_id", "left_anti").select(*docs.columns)
