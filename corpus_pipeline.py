"""Prepares the documents of a folder for training a language model, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm import exact, jobs, languages, mixing, near, pieces
from tripfold.session import broadcast_if_small, materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones teach; those without a letter, or of unclear language, go."""
    found = languages.identify_languages(docs, languages.fit_languages(docs))
    unclear = materialize(found.where((F.col("lang_pred") == languages.UNKNOWN) | (F.col("score") < 0.5)).select("doc_id"), "unclear")
    return docs.join(broadcast_if_small(unclear, 16), "doc_id", "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its 5-word shingles."""
    groups = near.near_duplicates(docs, n=5, percent=80)
    dropped = materialize(groups.where("component_id <> doc_id").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(dropped, 16), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes and repeats documents until each source has its share of the words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns every text into subword ids."""
    return pieces.encode_pieces(docs, jobs.vocabulary("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("subword ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents, writing each stage's result before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
