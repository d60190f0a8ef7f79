"""Language-model scores from a probabilistic suffix tree.

A text is read as its lower-cased words, each spelled out byte by byte and
closed by a space, the last one by an end mark. The tree holds the contexts of
up to DEPTH symbols that occur often enough. A context has a next-symbol
distribution of its own where that diverges from its parent's (the context
without its oldest symbol) by more than the cost of keeping it; otherwise it
uses the parent's. All distributions are smoothed towards the parent's, so
every text has a probability.

Scoring follows the longest context of the tree that is a suffix of what was
read, by one table lookup a symbol.

Beside the model's score there is a plain word-frequency score, for which all
words of the corpus are counted. Frequent words (at most COMMON_WORDS) are
sent to the tasks; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.llm.automaton import run_lanes
from areastat.llm.text import LOWER, flat, map_texts, segments, slices, span_hashes, word_spans
from areastat.session import shared_folder

DEPTH = 6
#: A context must make up this share of all symbols, so at most
#: DEPTH / CONTEXT_SHARE contexts exist, whatever the corpus.
CONTEXT_SHARE = 1 / 65536
COMMON_WORDS = 50_000
END, SPACE = 10, 32
LANE = 512


def spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as symbols, where each text's symbols start (behind DEPTH end
    marks that serve as its first context), its words' hashes and their rows."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    n = np.diff(rows)
    size = ends - starts + 1
    total = np.concatenate([[0], np.cumsum(size)])
    per_row = np.maximum(total[rows[1:]] - total[rows[:-1]], 1) + DEPTH
    begin = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(n)), n)
    target = total[:-1] - total[rows[:-1]][row] + begin[row] + DEPTH
    symbols = np.full(begin[-1], END, np.uint8)
    word, place = segments(size - 1)
    symbols[target[word] + place] = data[starts[word] + place]
    closed = np.ones(len(starts), bool)
    closed[rows[1:][n > 0] - 1] = False  # a row's last word is closed by the end mark
    symbols[(target + size - 1)[closed]] = SPACE
    return symbols, begin, hashes, rows


def _counts(docs: DataFrame) -> DataFrame:
    """Counts over ``docs(text)``: kind 0 symbol runs of DEPTH + 1, kind 1
    words. Summed in each task before they are shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}

        def summed(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in held[kind]])
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], np.concatenate([n for _, n in held[kind]])[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return keys[first], np.add.reduceat(n, first)

        def flush() -> Iterator[pa.RecordBatch]:
            for kind in held:
                if held[kind]:
                    keys, n = summed(kind)
                    for i in range(0, len(keys), 100_000):
                        part = keys[i:i + 100_000]
                        yield pa.record_batch({"kind": pa.array(np.full(len(part), kind, np.int32)),
                                               "key": pa.array(part.view(np.int64)), "n": pa.array(n[i:i + 100_000])})
                    held[kind] = []

        for batch in slices(batches):
            symbols, begin, hashes, _ = spelled(batch["text"])
            grams = np.zeros(max(len(symbols) - DEPTH, 0), np.uint64)
            for k in range(DEPTH + 1):
                grams = (grams << np.uint64(8)) | symbols[k:len(symbols) - DEPTH + k]
            inside = np.ones(len(grams) + DEPTH, bool)
            inside[(begin[1:-1, None] - 1 - np.arange(DEPTH)).ravel()] = False  # runs that end in the next text's marks
            for kind, keys in ((0, grams[inside[:len(grams)]]), (1, hashes)):
                if len(keys):
                    held[kind].append(np.unique(keys, return_counts=True))
            if sum(len(k) for kind in held for k, _ in held[kind]) > 4_000_000:
                yield from flush()
        yield from flush()

    return docs.mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """``follow`` and ``log10`` by state and symbol class; state 0 is the empty
    context, class 0 stands for bytes that the corpus lacks."""

    classes: np.ndarray
    follow: np.ndarray
    log10: np.ndarray

    def score(self, symbols: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The log10 probability of each text."""
        rows, place = segments(np.maximum(-(-(np.diff(begin) - DEPTH) // LANE), 1))
        starts = begin[rows] + place * LANE  # each lane reads DEPTH symbols first, to find its context
        ends = np.minimum(starts + LANE + DEPTH, begin[rows + 1])
        state, total = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        width = int(self.classes.max()) + 1

        def step(lanes: np.ndarray, at: int, values: np.ndarray) -> None:
            cell = state[lanes] * width + values
            if at >= DEPTH:
                total[lanes] += self.log10[cell]
            state[lanes] = self.follow[cell]

        run_lanes(self.classes[symbols], starts, ends, step)
        return np.bincount(rows, total, len(begin) - 1)


def build_tree(runs: DataFrame, total: int) -> SuffixTree:
    """The tree from counted symbol runs ``(key, n)``; the contexts that reach
    the driver are bounded by CONTEXT_SHARE."""
    runs = runs.withColumn("symbol", F.col("key").bitwiseAND(255)).withColumn("key", F.shiftrightunsigned("key", 8))
    levels = []
    for depth in range(DEPTH + 1):
        context = F.col("key").bitwiseAND((1 << 8 * depth) - 1)
        counted = runs.groupBy(context.alias("context"), "symbol").agg(F.sum("n").alias("n"))
        often = (runs.groupBy(context.alias("context")).agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= total * CONTEXT_SHARE).select("context"))
        levels.append(counted.join(F.broadcast(often), "context").toPandas() if total else None)
    seen = np.unique(levels[0]["symbol"]) if total else np.zeros(0, np.int64)
    classes = np.zeros(256, np.int64)
    classes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1

    names = [np.zeros(1, np.int64)] + [np.unique(level["context"]) for level in levels[1:] if level is not None]
    first = np.concatenate([[0], np.cumsum([len(x) for x in names])])
    chance = np.empty((first[-1], width))
    parent = np.full(width, 1 / 257)
    for depth, known in enumerate(names):
        counts = np.zeros((len(known), width))
        if total:
            level = levels[depth]
            counts[np.searchsorted(known, level["context"]), classes[level["symbol"]]] = level["n"]
        n, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True) + 1
        if depth:
            shorter = known & ((1 << 8 * (depth - 1)) - 1)
            parent = chance[first[depth - 1] + np.searchsorted(names[depth - 1], shorter)]
        own = (counts + kinds * parent) / (n + kinds)
        gain = (counts * np.log(own / parent)).sum(1, keepdims=True)
        chance[first[depth]:first[depth + 1]] = np.where((gain > kinds * np.log(total + 2) / 2) | (depth == 0), own, parent)

    # From each context over each symbol to the longest context that fits.
    follow = np.zeros((first[-1], width), np.int32)
    for depth, known in enumerate(names):
        longer = (known[:, None] << 8) | seen[None, :]
        rest = np.zeros(longer.shape, np.int32)
        for length in range(1, min(depth + 1, len(names) - 1) + 1):
            wanted = longer & ((1 << 8 * length) - 1)
            spot = np.minimum(np.searchsorted(names[length], wanted), max(len(names[length]) - 1, 0))
            if len(names[length]):
                rest = np.where(names[length][spot] == wanted, first[length] + spot, rest)
        follow[first[depth]:first[depth + 1], 1:] = rest
    return SuffixTree(classes, follow.ravel(), np.log10(chance).astype(np.float32).ravel())


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the rows where ``held_out`` isn't true.

    Returns per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens that training rows have), ``train_tokens``,
    ``base_score`` (log10 by word frequencies, one added to each count) and
    ``score`` (log10 by the suffix tree). A null text counts as empty; repeated
    rows each count and are each returned.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counts = _counts(training.select("text")).checkpoint()
    sizes = {r["kind"]: (r["total"], r["different"]) for r in
             counts.groupBy("kind").agg(F.sum("n").alias("total"), F.count("*").alias("different")).collect()}
    ends = training.count()
    words, different = sizes.get(1, (0, 0))
    tokens, vocabulary = words + ends, different + (ends > 0)
    tree = build_tree(counts.where("kind = 0").select("key", "n"), sizes.get(0, (0, 0))[0])
    by_word = counts.where("kind = 1").select(F.col("key").alias("word"), "n")
    common = by_word.where(F.col("n") > words / COMMON_WORDS).toPandas().sort_values("word")
    common_words, common_n = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, begin, hashes, rows = spelled(batch["text"])
        hashes, n = hashes.view(np.int64), np.diff(rows)
        row = np.repeat(np.arange(len(n)), n)
        spot = np.minimum(np.searchsorted(common_words, hashes), max(len(common_words) - 1, 0))
        known = common_words[spot] == hashes if len(common_words) else np.zeros(len(hashes), bool)
        logs = np.bincount(row[known], np.log10(common_n[spot[known]] + 1.0), len(n)) + np.log10(ends + 1.0)
        rare = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=len(n)))])
        return pa.record_batch({
            "row": batch["row"], "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": pa.array(n + 1),
            "n_common": pa.array(np.bincount(row[known], minlength=len(n)) + (ends > 0)), "logs": pa.array(logs),
            "score": pa.array(tree.score(symbols, begin)),
            "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~known]))})

    scored = map_texts(docs.withColumn("row", F.monotonically_increasing_id()), score,
                       f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                       "n_tokens long, n_common long, logs double, score double, rare array<long>").checkpoint()
    rare = (scored.select("row", F.explode("rare").alias("word")).join(by_word, "word").groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs")))
    smoothed = float(np.log10(tokens + vocabulary + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * smoothed).alias("base_score"), "score")
