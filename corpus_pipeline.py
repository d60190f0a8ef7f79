"""From raw documents to training tokens, in five stages.

Each stage is written as Parquet and read again as the next one's input. All but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastat.llm import decontamination, jaccard_join, piece_sampling, quality, secrets
from areastat.llm.queries import table, tokenizer
from areastat.session import new_run_folder
from pyspark.sql import functions as F


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. All labels are used."""
    ranker = quality.fit_on_labels(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return quality.keep_good(docs, ranker)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep the one
    with the smallest id. Rows are told apart by a key of their own, as sources
    can share ids or lack them; it is stored, so that it can't change between reads."""
    folder = new_run_folder(spark, "keyed")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    keyed = spark.read.parquet(f"{folder}/rows")
    groups = jaccard_join.near_duplicate_groups(keyed, words=5, percent=80, id_col="row_key")
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row_key"), "component_id").checkpoint()
    members = copies.unionByName(copies.select(F.col("component_id").alias("row_key"), "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = keyed.select("row_key", "doc_id").join(members, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    dropped = members.join(kept, "row_key", "left_anti").select("row_key")
    return keyed.join(dropped, "row_key", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts as sampled piece ids."""
    return piece_sampling.encode_and_check(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
