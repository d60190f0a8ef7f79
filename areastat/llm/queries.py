"""The operators over a folder of tables, with production settings.

Each function takes the session and the folder, and returns its whole result.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm import (decontamination, filter_audit, jaccard_join, licenses, lm, piece_sampling, quality, secrets,
                          token_files, top_k, whitening)
from areastat.session import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int, column: str = "doc_id"):
    """The fold of a document: the crc32 of its id's digits, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string")) % divisor


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled pieces of every document, and whether they decode to its text."""
    model = tokenizer("piece_bpe_32k.model")
    return piece_sampling.encode_and_check(table(spark, folder, "documents"), model)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicate_groups(table(spark, folder, "documents"), words=3, percent=90)


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: where each one's
    ids start, how many there are, and their checksum."""
    target = new_run_folder(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), target, tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores learnt from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    ranker = quality.fit_on_labels(docs, table(spark, folder, "labels"), id_remainder(3) != 1)
    return quality.score_quality(docs, ranker).select(
        "doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts, spans and a digest of the main kinds."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    main = secrets.KINDS[:3]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, main), F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*main))), 256)
                        .alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and score of each document."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document, learnt from six sevenths of them."""
    return lm.score_texts(table(spark, folder, "documents"), id_remainder(7) == 2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return top_k.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"), F.col("lang"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 16 leading components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
