"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from areastat.llm import piece_sampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 500, words)).capitalize() + "."


def tables(spark, folder, docs, labels, benchmark):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    good = [(i, prose(i)) for i in range(40)]
    junk = [(100 + i, prose(i).upper().replace(" ", " | ") + "!!") for i in range(20)]
    leak, key = prose(900, 30), "AKIA" + "Q7" * 10  # a made-up access key
    special = [(200, good[3][1]), (201, good[4][1] + " more"), (202, prose(77) + " " + leak + " " + prose(78)), (203, prose(79) + f" id {key} end.")]
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in junk]
    tables(spark, tmp_path, good + junk + special, labels, [(1, leak), (2, None), (3, "")])
    encoded = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(encoded) == [*range(40), 203]
    assert all(r["lossless"] for r in encoded.values())
    sampler = piece_sampling.PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sampler.decode([encoded[203]["piece_ids"]]) == [prose(79) + " id [secret] end."]


def test_empty_tables_pass_through(spark, tmp_path):
    tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
