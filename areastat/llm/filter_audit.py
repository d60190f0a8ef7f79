"""Filter interaction audit: what each filter removes, in every order of applying them.

Five filters make 32 subsets. Each document becomes a 32-bit word whose bit S says
whether it survives when exactly the filters of subset S are applied. Summing
each bit over all documents of a part gives the survivors of every subset, and
these give all counts for all orders. The sums are positional popcounts: carry-save
adders fold three words into a sum and a carry word, so few words are counted bit
by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Under which condition a document fails each filter, given its text and words.
#: The last filter, COPY, fails documents whose text a smaller id has too.
TEXT_FILTERS = {
    "A": lambda text, words: F.size(words) < 200,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
    "C": lambda text, words: 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 3 * F.length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
COPY = "E"
NAMES = [*TEXT_FILTERS, COPY]
SUBSETS = np.arange(1 << len(NAMES))
#: For each set of failed filters, the word of the subsets that the document survives.
SURVIVES = np.array([sum(1 << int(s) for s in SUBSETS if not s & failed) for failed in SUBSETS], np.uint32)

ORDERS = list(permutations(range(len(NAMES))))
ORDER_NAMES = ["".join(NAMES[f] for f in order) for order in ORDERS]
FILTER = np.array(ORDERS).ravel()
AFTER = np.cumsum(1 << np.array(ORDERS), axis=1).ravel()
BEFORE = AFTER - (1 << FILTER)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third:2 * third], words[2 * third:3 * third], words[3 * third:]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, rest])
        total += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & np.uint32(1)).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset per part and label, for each batch."""
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        group = parts.indices.to_numpy().astype(np.int64) * 4 + batch["label"].to_numpy()
        words = SURVIVES[batch["failed"].to_numpy()]
        order = np.argsort(group, kind="stable")
        group, words = group[order], words[order]
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        counts = [bit_counts(words[a:b]) for a, b in zip(heads, [*heads[1:], len(group)])]
        for head, count in zip(heads, counts):
            good, toxic = group[head] & 1, group[head] >> 1 & 1
            part = parts.dictionary[int(group[head] // 4)].as_py()
            yield pa.record_batch({"part": pa.array([part] * 32, pa.string()), "subset": pa.array(SUBSETS, pa.int32()),
                                   "n": pa.array(count), "good": pa.array(count * good), "toxic": pa.array(count * toxic)})


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part, order and step from the survivors of all subsets."""
    everything = len(SUBSETS) - 1
    for batch in batches:
        for row in batch.to_pylist():
            n, good, toxic = (np.array([s[name] for s in row["survivors"]]) for name in ("n", "good", "toxic"))
            removed = n[BEFORE] - n[AFTER]
            yield pa.record_batch({
                "part": pa.array([row["part"]] * len(FILTER), pa.string()),
                "filter_order": pa.array(np.repeat(ORDER_NAMES, len(NAMES)).tolist()),
                "step": pa.array(np.tile(np.arange(1, len(NAMES) + 1), len(ORDERS)), pa.int32()),
                "kept": pa.array(n[AFTER]), "removed": pa.array(removed),
                "redundant": pa.array(n[0] - n[1 << FILTER] - removed),
                "unique_fails": pa.array(n[everything - (1 << FILTER)] - n[everything]),
                "good_lost": pa.array(good[BEFORE] - good[AFTER]), "toxic_lost": pa.array(toxic[BEFORE] - toxic[AFTER]),
                "shapley": pa.array(np.bincount(FILTER, removed).astype(np.int64)[FILTER])})


def failed_filters(docs: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the set of failed filters as bits.

    A null text counts as empty. A copy is a row whose text a row with a smaller
    id has too; rows without an id are no copies, and rows that share an id
    aren't copies of each other.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    first = (texts.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .where("doc_id is not null").withColumn("first", F.lit(True)))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    bits = [F.when(fails(F.col("text"), F.col("words")), 1 << i).otherwise(0) for i, fails in enumerate(TEXT_FILTERS.values())]
    judged = texts.withColumn("words", words).select("doc_id", "part", digest, sum(bits[1:], bits[0]).alias("failed"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << NAMES.index(COPY)).otherwise(0)
    # The id is part of the key, so a text with very many copies is spread.
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text",
                  good_col: str = "quality", toxic_col: str = "toxic") -> DataFrame:
    """What each filter does in each order, for every value of ``part``.

    Returns per part, ``filter_order`` and ``step`` these counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter,
    but were removed earlier), ``unique_fails`` (fail its filter alone),
    ``good_lost`` and ``toxic_lost`` (removed ones whose label is 1) and
    ``shapley`` (removed by its filter, summed over all orders). A null part is
    ''. Documents may lack a label; a repeated label counts once, as 1 if any
    says so. No documents give no rows.
    """
    one = lambda column: F.max(F.coalesce(F.col(column) == 1, F.lit(False)).cast("int"))
    marked = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id"))
              .agg((one(good_col) + 2 * one(toxic_col)).alias("label")))
    labelled = (failed_filters(docs, part, id_col, text_col).join(marked, "doc_id", "left")
                .select("part", "failed", F.coalesce("label", F.lit(0)).alias("label")))
    survivors = (labelled.mapInArrow(_survivors, "part string, subset int, n long, good long, toxic long")
                 .groupBy("part", "subset").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
                 .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("survivors")))
    return survivors.mapInArrow(_steps, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                        "unique_fails long, good_lost long, toxic_lost long, shapley long")
