"""Quality classifier: document scores learnt from preference pairs.

A text is described by a few counts over all of its bytes, words and lines.
Each pair of a good and a bad labelled document says that the first should
score higher (the Bradley-Terry model): the weights minimise the logistic loss
on the difference of their features. The share of bad labels, as a quantile of
the training scores, gives the threshold, which becomes a score of one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.llm.text import LOWER, flat, id_and_text, map_texts, slices, span_hashes, word_spans

#: Labelled rows that the fit uses at most, chosen by a hash of their id.
LABELLED_ROWS = 20_000
PAIRS_PER_BAD = 8


def _classes() -> np.ndarray:
    """Byte classes: 0 other, 1 capital, 2 small letter, 3 digit, 4 sentence
    mark, 5 exclamation or question mark, 6 other ASCII sign, 7 white space,
    8 part of a non-ASCII character."""
    table = np.zeros(256, np.int64)
    table[33:127] = 6
    table[65:91], table[97:123], table[48:58] = 1, 2, 3
    table[[44, 46, 39, 45, 58, 59, 34]] = 4
    table[[33, 63]] = 5
    table[[9, 10, 13, 32]] = 7
    table[128:] = 8
    return table


CLASSES = _classes()


def features(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text; an empty one has zeros."""
    data, offsets = flat(column)
    n = len(column)
    size = np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    shares = np.bincount(row * 9 + CLASSES[data], minlength=9 * n).reshape(n, 9) / np.maximum(size, 1)[:, None]

    starts, ends, rows = word_spans(data, offsets)
    words = np.diff(rows)
    of = np.repeat(np.arange(n), words)
    many = np.maximum(words, 1)
    per_word = lambda flag: np.bincount(of, flag, n) / many
    hashes = span_hashes(LOWER[data], starts, ends)
    different = lambda row, keys: np.bincount(
        (np.unique((row.astype(np.uint64) << np.uint64(48)) | (keys >> np.uint64(16))) >> np.uint64(48)).astype(np.int64),
        minlength=n)  # a slice has fewer than 2**16 rows
    length = ends - starts
    last = CLASSES[data[ends - 1]] if len(ends) else length
    first = CLASSES[data[starts]] if len(starts) else length

    breaks = np.union1d(np.flatnonzero(data == 10), offsets[1:][size > 0] - 1)
    line_starts = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else breaks
    line_of = np.searchsorted(offsets, line_starts, "right") - 1
    lines = np.bincount(line_of, minlength=n)
    repeated = 1 - different(line_of, span_hashes(data, line_starts, breaks)) / np.maximum(lines, 1)
    return np.column_stack([
        shares, np.log1p(size), np.log1p(words), per_word(length), per_word(length == 1), per_word(length > 24),
        per_word((last == 5) | (last == 6)), per_word(first == 1), per_word((first == 6) & (length == 1)),
        np.where(words > 0, different(of, hashes) / many, 0) * np.log1p(words), repeated, np.log1p(lines)])


@dataclass
class Ranker:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        value = np.full(len(x), -self.threshold)
        for column, weight in zip(((x - self.center) / self.scale).T, self.weights):
            value += column * weight  # in one order for all rows, so that equal texts score alike
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit_ranker(x: np.ndarray, good: np.ndarray) -> Ranker:
    """Learn from features and labels; without both labels every score is one half."""
    if not len(x) or good.all() or not good.any():
        width = x.shape[1] if x.ndim == 2 else 0
        return Ranker(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    center, scale = x.mean(0), x.std(0) + 1e-9
    z = (x - center) / scale
    chance = np.random.default_rng(7)
    worse = np.repeat(np.flatnonzero(~good), PAIRS_PER_BAD)
    better = chance.choice(np.flatnonzero(good), len(worse))
    gap = z[better] - z[worse]
    weights = np.zeros(z.shape[1])
    for _ in range(30):  # Newton steps on the regularised logistic loss
        p = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
        slope = -(gap * p[:, None]).mean(0) + 1e-3 * weights
        curve = (gap * (p * (1 - p))[:, None]).T @ gap / len(gap) + 1e-3 * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights -= move
        if np.abs(move).max() < 1e-6:
            break
    value = np.sort(z @ weights)
    bad = int((~good).sum())
    return Ranker(center, scale, weights, float((value[bad - 1] + value[bad]) / 2))


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows: int = LABELLED_ROWS) -> Ranker:
    """Fit on at most ``rows`` labelled documents among the ``usable`` ones
    (a condition on ``doc_id``). Rows without a label don't count; a repeated
    label counts once."""
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
              .where(usable & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
              .dropDuplicates(["doc_id"]))
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("label", "text")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = features(batch["text"])
        return pa.record_batch({"label": batch["label"], "x": pa.array(list(x), pa.list_(pa.float64()))})

    found = map_texts(texts, describe, "label int, x array<double>").orderBy("x", "label").limit(2 * rows).toPandas()
    return fit_ranker(np.array(found["x"].tolist()), found["label"].to_numpy() == 1)


def score_quality(docs: DataFrame, ranker: Ranker, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row. The
    score depends on the text alone; a null text counts as empty."""
    docs = id_and_text(docs, id_col, text_col)

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(ranker.score(features(batch["text"])))})

    return map_texts(docs, rate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, ranker: Ranker, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least one half, with all their columns."""
    return docs.mapInArrow(
        lambda batches: (b.filter(pa.array(ranker.score(features(b[text_col])) >= 0.5)) for b in slices(batches, text_col)),
        docs.schema)
