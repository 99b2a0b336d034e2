"""Jobs over a folder's tables: each takes (spark, folder) and returns one row per document or result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm import clusters, exact, languages, licenses, mixing, near, pieces, scoring, shards, token_files, vector_codes, vectors
from tripfold.session import broadcast_if_small, materialize, scratch_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer's file, in the folder that TOKENIZER_DIR names on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of SentencePiece ids, their digest, and the digest of the text decoded from them."""
    encoded = pieces.encode_pieces(_documents(spark, folder), vocabulary("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document that stays for its text, the size of its group, and the digest of its text without white space."""
    docs = _documents(spark, folder)
    digests = docs.select("doc_id", F.sha2(exact.without_space(), 256).alias("text_sha256"))
    return exact.duplicate_groups(docs).join(digests, "doc_id").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    mix = mixing.mix_sources(_documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, from a model that saw four fifths of the labelled documents."""
    docs = _documents(spark, folder)
    model = languages.fit_languages(docs.where(_fold(5) != 0))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the places of the three base phrases, and the labels of all license signatures found."""
    return licenses.scan_licenses(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of 3-word shingles, and the first document of those that nine tenths similarity leads to."""
    return near.near_duplicates(_documents(spark, folder), n=3, percent=90)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability by word counts and by an attention model, learned from nine tenths of the documents."""
    docs = _documents(spark, folder)
    vocabulary_file = vocabulary("byte_bpe_50k.json")
    scores = scoring.score_texts(docs, "crc32(cast(doc_id AS string)) % 10 <> 0", vocabulary_file)
    return scores.withColumn("held_out", _fold(10) == 0)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vectors.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back: per document its place, its length and a checksum of its ids."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), vocabulary("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str, count: int = 8) -> DataFrame:
    """Per document: its shard by doc_id, its slot there, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    found = shards.shard_rows(docs, "doc_id", count)
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its code in 16 hex pairs, its error, its label's total error, and the codebooks' digest."""
    coded, codebooks = vector_codes.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    by_label = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    pairs = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(broadcast_if_small(by_label, 32), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(pairs, "").alias("code"), "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster, its squared distance from the centre, these distances' sums, and the centre's digest."""
    placed, centres = clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    sums = placed.groupBy(F.col("cluster").alias("of")).agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    digests = F.element_at(F.array(*[F.lit(_digest(c)) for c in centres] or [F.lit("")]), F.col("cluster") + 1)
    return placed.join(F.broadcast(sums), F.col("cluster") == F.col("of")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), digests.alias("centroid_sha256")
    )
