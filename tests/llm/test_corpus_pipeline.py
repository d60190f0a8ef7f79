"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def prose(seed: int) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 400, 100))


def test_one_row_of_each_group_stays_when_sources_share_ids(spark):
    texts = [(5, prose(1)), (3, prose(1) + " more"), (3, prose(2)), (3, prose(3)), (4, prose(2) + " more"), (4, prose(4)),
             (7, prose(5)), (7, prose(5)), (None, prose(6)), (None, prose(7)), (None, prose(5)), (8, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    expected = [texts[k] for k in (1, 2, 3, 5, 6, 8, 9, 11, 12)]
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted(expected, key=repr)
