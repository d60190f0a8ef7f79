"""Filter audit, whitening and order min-hash on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastat.llm import filter_audit, whitening
from areastat.llm.order_min_hash import TUPLES, add_fingerprint, likeness


def test_bit_counts_match_plain_counting():
    for n in (0, 1, 2, 3, 4, 1000):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [sum(int(w) >> bit & 1 for w in words) for bit in range(32)]


def audited(docs, labels):
    """Apply the filters one after the other, for each order and part."""
    failed, result = {}, {}
    for doc_id, text, part in docs:
        text, part = text or "", part or ""
        words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
        copy = any(other < doc_id and (same or "") == text for other, same, _ in docs)
        failed[doc_id] = part, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy}
    for part in {part for part, _ in failed.values()}:
        ids = [i for i, (p, _) in failed.items() if p == part]
        total = Counter()
        for order in permutations("ABCDE"):
            alive = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if failed[i][1][name]}
                out = failing & alive
                alive -= out
                total[name] += len(out)
                result[part, "".join(order), step] = [
                    len(alive), len(out), len(failing - out), sum(sum(failed[i][1].values()) == 1 for i in failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in out), sum(labels.get(i, (0, 0))[1] == 1 for i in out)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return result


def test_filter_audit_matches_filtering_in_every_order(spark):
    chance = random.Random(4)
    docs = [(1, None, "en"), (2, "", None), (3, " \t", ""), (4, "a " * 300, "en"), (5, "a " * 300, "de")]
    for i in range(6, 60):
        text = " ".join(chance.choices([f"w{k}" for k in range(chance.choice([40, 900]))], k=chance.choice([150, 250])))
        docs.append((i, text + chance.choice(["", " 5%", " " + "ABC" * 20]), chance.choice(["en", "de", None])))
        if chance.random() < 0.3:
            docs.append((100 + i, docs[-1][1], "en"))
    labels = {i: (chance.randint(0, 1), chance.randint(0, 1)) for i in range(3, 160, 2)}
    frame = spark.createDataFrame([(i, t, p, "x", 1) for i, t, p in docs], "doc_id long, text string, lang string, words string, failed int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(3, *labels[3]), (None, 1, 1), (4, None, None)],
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(frame, marks, F.col("lang")).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == audited(docs, labels)
    assert filter_audit.audit_filters(frame.limit(0), marks, F.col("lang")).count() == 0


def test_rows_that_share_an_id_are_no_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, "a", "p"), (1, "a", "p"), (2, "a", "p"), (None, "a", "p")], "doc_id long, text string, lang string")
    copies = filter_audit.failed_filters(docs, F.col("lang")).where("failed >= 16").collect()
    assert [r["doc_id"] for r in copies] == [2]


@pytest.mark.parametrize("width, count", [(5, 16), (40, 4), (200, 16)])
def test_eigenpairs_match_a_dense_solver(width, count):
    chance = np.random.default_rng(width)
    x = chance.normal(size=(600, width)) * np.linspace(1, 4, width)
    matrix = x.T @ x / len(x)
    values, vectors = whitening.leading_eigenpairs(lambda columns: matrix @ columns, width, count)
    exact = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.allclose(values, exact, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]


def test_whitening_matches_the_full_covariance(spark):
    chance = np.random.default_rng(5)
    vectors = (chance.normal(size=(300, 20)) * np.linspace(1, 3, 20)).astype(np.float32)
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [float("nan")] * 20, "x"), (1002, [None] + [0.0] * 19, "x"), (1003, [float("inf")] * 20, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, x string")
    got = whitening.whiten(frame, components=6).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(300)) and len(got) == 1800 and set(got["n"]) == {n}
    expected = (x - sums / n) @ axes[:, :6] / np.sqrt(values[:6])
    assert np.allclose(np.abs(table.to_numpy()), np.abs(expected), atol=1e-9)
    assert np.allclose(got["explained"][:6], values[:6] / values.sum()) and got["identity_error"].max() < 1e-9
    exact = {i: sum(int(v) ** 2 for v in n * row - sums) for i, row in enumerate(x)}
    assert all(int(d) == exact[i] for i, d in zip(got["vec_id"], got["deviation"]))


def test_whitening_of_few_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame.limit(0)).count() == 0
    alone = whitening.whiten(frame.where("vec_id = 2")).collect()
    assert len(alone) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in alone)
    two = whitening.whiten(frame.where("vec_id < 3")).where("component = 1").collect()
    assert sorted(round(abs(r["whitened"]), 9) for r in two) == [1, 1, 1]
    assert whitening.whiten(frame).count() == 8


def fingerprints(spark, texts):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, runs int")
    marked = add_fingerprint(frame)
    assert marked.columns == [*frame.columns, "fingerprint"]
    return [r["fingerprint"] for r in marked.orderBy("doc_id").collect()]


def test_fingerprints_fall_with_the_edits(spark):
    chance, texts = np.random.default_rng(6), []
    for _ in range(12):
        words = [f"w{i}" for i in chance.integers(0, 5000, 3000)]
        texts += [" ".join(words[:3000 - n] + [f"x{i}" for i in range(n)]) for n in (0, 60, 600, 1500, 3000)]
        texts.append(" ".join(words[1500:] + words[:1500]))  # the same runs in another order
    found = np.array(fingerprints(spark, texts)).reshape(12, 6, TUPLES)
    *near, moved = (found[:, 1:] == found[:, :1]).mean((0, 2))
    assert near == sorted(near, reverse=True) and near[0] > 0.8 and near[-1] == 0
    assert 0.3 < moved < 0.7


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "one", "one two", "a " * 5000, "a " * 5001, "漢字かな" * 50, "漢字かな" * 49 + "漢字", "a b c " * 3000]
    found = fingerprints(spark, texts)
    assert all(len(f) == TUPLES and None not in f for f in found)
    assert found[0] == found[1] == found[2] != found[3] == found[4] != found[5]
    assert np.mean([a == b for a, b in zip(found[6], found[7])]) > 0.8  # repeated runs are numbered
    assert np.mean([a == b for a, b in zip(found[8], found[9])]) > 0.5
    assert fingerprints(spark, []) == []


def test_likeness_is_the_share_of_equal_entries(spark):
    pair = spark.range(1).select(F.array(*[F.lit(i) for i in range(TUPLES)]).alias("a"), F.array(*[F.lit(i % 8) for i in range(TUPLES)]).alias("b"))
    assert pair.select(likeness(F.col("a"), F.col("b"))).first()[0] == 8 / TUPLES
