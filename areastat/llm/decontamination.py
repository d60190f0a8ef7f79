"""Benchmark decontamination: find benchmark passages in documents.

Texts are compared as sequences of lower-cased words; in scripts without spaces
each character counts as a word. Items below MIN_WORDS are found as exact copies
only, by a hash of all their words. For the others edits count: a random walk (the CGK
embedding) turns the edit distance of two windows into a Hamming distance: it
copies the word it stands on, then stays or moves on by a coin that the word
and the step decide, so two walks meet again behind an edit. Keys made of a few
sampled steps are then equal for similar windows with a good chance. WALKS
times SAMPLES keys per window, and every window of an item, find at least
RECALL of the passages that have as many random edits as are allowed.

An item's windows all have one size, the largest power of two that fits well
and has few edits to expect, so a long item gets many tries; a document is cut into windows of each size that the items have, a quarter of
a window apart. Windows with an equal key are verified by the exact edit
distance between the whole item and the passage.

The benchmark is handled in blocks of bounded size: each block's index is sent
to the tasks, and all documents are read against it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.llm.text import hashed_words, id_and_text, map_texts, mix, seeds, segments, slices

#: Items with fewer words would turn into other phrases by a single edit.
MIN_WORDS = 5
#: Edits (added, lost or changed words) that a leak may have, per item word.
TOLERANCE = 0.1
#: The share of passages with all allowed edits that is found at least, and the
#: edits that a window may be expected to hold for that (measured, for WALKS,
#: SAMPLES and SYMBOLS as below and windows a quarter apart).
RECALL = 0.95
WINDOW_EDITS = 1.6
WALKS, SAMPLES, SYMBOLS = 3, 3, 4
BLOCK_BYTES = 2_000_000


def window_size(words: int, tolerance: float = TOLERANCE) -> int:
    """The largest power of two whose windows, dealt a quarter apart, fall at
    least once inside a passage of so many words, and are expected to hold at
    most WINDOW_EDITS edits."""
    size = 4
    while 2 * size + 2 * size // 4 - 1 <= words and 2 * size * tolerance <= WINDOW_EDITS:
        size *= 2
    return size


def window_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The keys of the windows of ``size`` words at ``starts``, one row each."""
    steps = 2 * size
    keys = np.zeros((WALKS * SAMPLES, len(starts)), np.uint64)
    chance = np.random.default_rng(size)
    stop = starts + size
    padded = np.append(words, np.uint64(0))
    for walk in range(WALKS):
        sampled = [set(chance.choice(steps, SYMBOLS, replace=False).tolist()) for _ in range(SAMPLES)]
        at = starts.copy()
        for step in range(max(map(max, sampled)) + 1):
            if step % 64 == 0:
                coins = mix(padded + seeds(1, 1000 * walk + step)[0])
            for sample in range(SAMPLES):
                if step in sampled[sample]:
                    key = keys[walk * SAMPLES + sample]
                    key *= np.uint64(0xD1342543DE82EF95)
                    key += np.where(at < stop, padded[at], np.uint64(step))
            at += (coins[at] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
            np.minimum(at, stop, out=at)
    return mix(keys + seeds(WALKS * SAMPLES, size)[:, None]).T


def run_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A key of the ``length`` words from each start."""
    keys = words[starts]
    for place in range(1, length):
        keys = mix(keys) + words[starts + place]
    return keys


def fewest_edits(items: np.ndarray, lengths: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Exact edit distance of each item (a padded row of words) to the best
    matching stretch of its passage, for many pairs at once."""
    columns = np.arange(passages.shape[1] + 1)
    cost = np.zeros((len(items), len(columns)), np.int64)
    best = np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        changed = cost[:, :-1] + (passages != items[:, i:i + 1])
        new = cost + 1
        np.minimum(new[:, 1:], changed, out=new[:, 1:])
        cost = np.minimum.accumulate(new - columns, axis=1) + columns
        done = lengths == i + 1
        best[done] = cost[done].min(1)
    return best


@dataclass
class LeakIndex:
    """The items of one block, and their windows by key."""

    words: np.ndarray
    starts: np.ndarray
    tolerance: float

    def __post_init__(self) -> None:
        lengths = np.diff(self.starts)
        size = np.array([window_size(int(n), self.tolerance) for n in lengths], np.int64)
        parts = []
        self.sizes = np.unique(size[lengths >= MIN_WORDS]).tolist()
        for wide in self.sizes:
            chosen = np.flatnonzero((size == wide) & (lengths >= MIN_WORDS))
            item, offset = segments(lengths[chosen] - wide + 1)
            keys = window_keys(self.words, self.starts[chosen][item] + offset, wide)
            parts.append((keys.ravel(), np.repeat(chosen[item], keys.shape[1]), np.repeat(offset, keys.shape[1])))
        self.keys, self.item, self.offset = (
            np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(3))
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.item, self.offset = self.keys[order], self.item[order], self.offset[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.keys.astype(np.uint64) >> np.uint64(42)] = True
        self.short = []
        for length in range(1, MIN_WORDS):
            item = np.flatnonzero(lengths == length)
            if len(item):
                keys = run_keys(self.words, self.starts[item], length)
                order = np.argsort(keys, kind="stable")
                self.short.append((length, keys[order], item[order]))

    def exact_copies(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row, item and first word of every copy of an item below MIN_WORDS."""
        found = [np.zeros((0, 3), np.int64)]
        for length, known, item in self.short:
            row, place = segments(np.maximum(np.diff(rows) - length + 1, 0))
            starts = rows[row] + place
            keys = run_keys(words, starts, length)
            low = np.searchsorted(known, keys)
            hit, place = segments(np.searchsorted(known, keys, "right") - low)
            found.append(np.column_stack([row[hit], item[low[hit] + place], starts[hit]]))
        return np.concatenate(found)

    def leaks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, item, edits and first word of every leak in a text column; the
        best one for each row and item."""
        words, rows = hashed_words(column, part_unspaced=True)
        found = [np.zeros((0, 3), np.int64)]
        for wide in self.sizes:
            step = max(wide // 4, 1)
            row, place = segments(np.maximum((np.diff(rows) - wide) // step + 1, 0))
            starts = rows[row] + place * step
            keys = window_keys(words, starts, wide)
            window, number = np.nonzero(self.known[keys >> np.uint64(42)])
            keys = keys[window, number]
            low = np.searchsorted(self.keys, keys)
            hit, place = segments(np.searchsorted(self.keys, keys, "right") - low)
            entry, window = low[hit] + place, window[hit]
            found.append(np.column_stack([row[window], self.item[entry], starts[window] - self.offset[entry]]))
        pairs = np.unique(np.concatenate(found), axis=0)
        lengths = np.diff(self.starts)
        allowed = np.maximum((lengths * self.tolerance).astype(np.int64), 1)
        edits = np.empty(len(pairs), np.int64)
        wide_first = np.argsort(lengths[pairs[:, 1]], kind="stable")
        at = 0
        while at < len(pairs):
            group = wide_first[at:at + max(1, min(1000, 2_000_000 // (2 * int(lengths[pairs[wide_first[min(at + 999, len(pairs) - 1)], 1]]) + 1)))]
            at += len(group)
            row, item, first = pairs[group].T
            n, spare = lengths[item], allowed[item]
            places = (first - spare)[:, None] + np.arange((n + 2 * spare).max())
            inside = (places >= rows[row][:, None]) & (places < np.minimum(rows[row + 1], first + n + spare)[:, None])
            passages = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
            places = self.starts[item][:, None] + np.arange(n.max())
            edits[group] = fewest_edits(self.words[np.minimum(places, len(self.words) - 1)], n, passages)
        good = edits <= allowed[pairs[:, 1]]
        copies = self.exact_copies(words, rows)
        pairs, edits = np.concatenate([pairs[good], copies]), np.concatenate([edits[good], np.zeros(len(copies), np.int64)])
        order = np.lexsort((pairs[:, 2], edits, pairs[:, 1], pairs[:, 0]))
        pairs, edits = pairs[order], edits[order]
        first = np.flatnonzero(np.any(np.diff(pairs[:, :2], axis=0, prepend=-1) != 0, axis=1))
        pairs, edits = pairs[first], edits[first]
        return pairs[:, 0], pairs[:, 1], edits, np.maximum(pairs[:, 2] - rows[pairs[:, 0]], 0)


def indexes(benchmark: DataFrame, id_col: str, text_col: str, tolerance: float) -> Iterator[tuple[LeakIndex, pa.Array]]:
    """The benchmark in blocks of about BLOCK_BYTES, each with its items' ids."""
    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(text), {blocks}) = {block}")).distinct().toArrow().combine_chunks()
        if rows.num_rows:
            words, starts = hashed_words(rows["text"].combine_chunks(), part_unspaced=True)
            yield LeakIndex(words, starts, tolerance), rows["item_id"].combine_chunks()


def find_leaks(docs: DataFrame, benchmark: DataFrame, tolerance: float = TOLERANCE, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, word for word or, from MIN_WORDS on, with few edits.

    One row per document row and item: ``doc_id``, ``item_id``, ``edits``,
    ``item_words`` and ``first_word`` (where the passage starts). Null and
    empty texts hold nothing. Each character of a script without spaces is a word.
    """
    docs = id_and_text(docs, id_col, text_col)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id "
              f"{benchmark.schema[item_id_col].dataType.simpleString()}, edits long, item_words long, first_word long")
    result = docs.sparkSession.createDataFrame([], schema)
    for index, ids in indexes(benchmark, item_id_col, item_text_col, tolerance):
        def search(batch: pa.RecordBatch, index: LeakIndex = index, ids: pa.Array = ids) -> pa.RecordBatch:
            row, item, edits, first = index.leaks(batch["text"])
            return pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row)), "item_id": ids.take(pa.array(item)), "edits": pa.array(edits),
                "item_words": pa.array(np.diff(index.starts)[item]), "first_word": pa.array(first)})

        result = result.unionByName(map_texts(docs, search, schema))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, tolerance: float = TOLERANCE, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for index, _ in indexes(benchmark, item_id_col, item_text_col, tolerance):
        def clean(batches: Iterator[pa.RecordBatch], index: LeakIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_col):
                keep = np.ones(batch.num_rows, bool)
                keep[index.leaks(batch[text_col])[0]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
