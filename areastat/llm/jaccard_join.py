"""N-gram Jaccard join: groups of documents whose word n-grams nearly agree.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their sets
of distinct word n-grams. The join runs in four steps:

1. Every text is reduced to its set size, a set fingerprint and a few min-hash
   keys. Equal sets collapse to one representative before anything else.
2. Representatives that share a key are gathered into candidate groups. The
   number of keys is set so that a pair at the threshold misses all of them
   with a probability below MISS.
3. Each candidate group is cut into blocks of bounded size. For each pair of
   blocks, one side's sets are stored in a prefix tree, most frequent n-gram
   first. The other side's sets walk down the tree together, sharing the
   overlap counted so far. A subtree is dropped once the n-grams left on
   either side cannot lift the overlap to the threshold.
4. The links become connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.llm.components import connected_components
from areastat.llm.text import SLICE_BYTES, SLICE_ROWS, hashed_words, id_and_text, map_texts, mix, seeds, segments
from areastat.session import shared_folder

MISS = 1e-9
MAX_KEYS = 40
BLOCK_SETS = 512
BLOCK_GRAMS = 200_000
#: The n-gram hash keeps 48 bits, so that a row number fits above it.
GRAM_BITS = np.uint64(48)


def key_plan(percent: int) -> tuple[int, int]:
    """Min-hashes per key, and keys per set: the most selective keys of which
    MAX_KEYS still find a pair at the threshold, but for a share of MISS."""
    rows, keys = 1, 1
    for r in range(1, 33):
        n = math.ceil(math.log(MISS) / math.log1p(-min((percent / 100) ** r, 1 - 1e-12)))
        if n <= MAX_KEYS or r == 1:
            rows, keys = r, n
    return rows, keys


def gram_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row, sorted by hash, and where each row's
    set starts. Fewer words than ``words`` make one n-gram; none, an empty set."""
    if len(column) >= 1 << 16:  # more rows than fit above the n-gram hash
        half = len(column) // 2
        (grams, starts), (more, further) = (gram_sets(part, words) for part in (column[:half], column[half:]))
        return np.concatenate([grams, more]), np.concatenate([starts, len(grams) + further[1:]])
    hashes, rows = hashed_words(column)
    lengths = np.diff(rows)
    row, place = segments(lengths)
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k, factor in enumerate(seeds(words, 23)):
        total += np.where(place + k < lengths[row], padded[k:k + len(hashes)] * factor, 0).astype(np.uint64)
    whole = (place + words <= lengths[row]) | (place == 0)
    keys = np.sort((row[whole].astype(np.uint64) << GRAM_BITS) | (mix(total[whole]) >> np.uint64(16)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(lengths) + 1, dtype=np.uint64) << GRAM_BITS)
    return keys & np.uint64((1 << 48) - 1), starts


def fingerprints(grams: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set that tell different sets apart."""
    out = []
    for salt in seeds(2, 31):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams * salt), dtype=np.uint64)])
        out.append((total[starts[1:]] - total[starts[:-1]]).view(np.int64))
    return out[0], out[1]


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: set size, fingerprint and keys."""
    per_key, n_keys = key_plan(percent)
    factors = (seeds(per_key * n_keys, 41) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    offsets = (seeds(per_key * n_keys, 43) >> np.uint64(32)).astype(np.uint32)
    weights = seeds(per_key, 47)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, starts = gram_sets(batch["text"], words)
        full = np.flatnonzero(np.diff(starts))
        small = (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        keys = np.zeros((len(full), n_keys), np.uint64)
        for i in range(per_key * n_keys if len(full) else 0):
            least = np.minimum.reduceat(small * factors[i] + offsets[i], starts[full])
            keys[:, i // per_key] += mix(least.astype(np.uint64) + weights[i % per_key])
        keys = mix(keys + np.arange(n_keys, dtype=np.uint64)).view(np.int64)
        sizes = np.where(np.diff(starts) > 0, n_keys, 0)
        a, b = fingerprints(grams, starts)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(keys.ravel()))
        return pa.record_batch({"doc_id": batch["doc_id"], "n_grams": pa.array(np.diff(starts)), "set_a": pa.array(a),
                                "set_b": pa.array(b), "keys": lists})

    return map_texts(docs, sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_grams long, set_a long, "
                                 "set_b long, keys array<long>")


def tree_links(unit: np.ndarray, stored: np.ndarray, probing: np.ndarray, grams: np.ndarray, starts: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All links between a stored and a probing set of the same unit.

    The prefix tree is built and walked one level at a time, for all units and
    probes at once. Below the root of a unit, a node stands for the n-grams
    that its sets share so far. ``(node, probe, overlap)`` triples move down
    to the children whose sets can still reach the threshold.
    """
    size = np.diff(starts)
    row, _ = segments(size)
    # Number the n-grams of each unit by falling frequency: the global order.
    pair = mix(grams + mix(unit.astype(np.uint64))[row])
    _, which, count = np.unique(pair, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    gram = rank[which]
    gram = gram[np.lexsort((gram, row))]
    known = np.sort(row * len(count) + gram)  # (set, n-gram), to look members up

    tree = np.flatnonzero(stored & (size > 0))
    node = np.unique(unit[tree], return_inverse=True)[1]  # of each stored set; at first its unit's root
    probes = np.flatnonzero(probing & (size > 0) & np.isin(unit, unit[tree]))
    at = np.searchsorted(np.unique(unit[tree]), unit[probes])
    order = np.argsort(at, kind="stable")
    at, probe, overlap = at[order], probes[order], np.zeros(len(probes), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    depth = 0
    while len(tree) and len(at):
        token = gram[starts[tree] + depth]
        child, inverse = np.unique(node * len(count) + token, return_inverse=True)
        parent, token = child // len(count), child % len(count)
        longest, shortest = np.zeros(len(child), np.int64), np.full(len(child), 1 << 40)
        np.maximum.at(longest, inverse, size[tree])
        np.minimum.at(shortest, inverse, size[tree])
        low = np.searchsorted(at, parent)
        width = np.searchsorted(at, parent, "right") - low
        new, place = segments(width)
        source = low[new] + place
        who, have = probe[source], overlap[source]
        key = who * len(count) + token[new]
        spot = np.minimum(np.searchsorted(known, key), len(known) - 1)
        have = have + (known[spot] == key)
        most = have + np.minimum(longest[new] - depth - 1, size[who] - have)
        least_union = np.maximum(size[who] + shortest[new] - most, np.maximum(size[who], shortest[new]))
        keep = 100 * most >= percent * least_union
        at, probe, overlap = new[keep], who[keep], have[keep]
        depth += 1
        # Sets that end at this depth meet the probes that reached their node.
        ended = np.flatnonzero(size[tree] == depth)
        low = np.searchsorted(at, inverse[ended])
        which_end, place = segments(np.searchsorted(at, inverse[ended], "right") - low)
        source = low[which_end] + place
        left, right = tree[ended[which_end]], probe[source]
        linked = 100 * overlap[source] >= percent * (size[left] + size[right] - overlap[source])
        linked &= left != right
        found.append((left[linked], right[linked]))
        going = size[tree] > depth
        tree, node = tree[going], inverse[going]
        live = np.isin(node, at)
        tree, node = tree[live], node[live]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1, the smallest node reachable over the links."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _unit_links(words: int, percent: int):
    """Work on rows sorted by unit; a unit is never cut."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        grams, starts = gram_sets(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()), words)
        a, _ = fingerprints(grams, starts)
        same = a == rows["set_a"].to_numpy()  # a repeated id can bring a text of another set along
        unit = np.unique(rows["unit"].to_numpy(), return_inverse=True)[1]
        side, ids = rows["side"].to_numpy(), rows["doc_id"].to_numpy()
        left, right = tree_links(unit, same & (side != 1), same & (side != 0), grams, starts, percent)
        label = smallest_reachable(rows.num_rows, left, right)
        joined = np.flatnonzero(label != np.arange(rows.num_rows))
        return pa.record_batch({"a": pa.array(ids[joined]), "b": pa.array(ids[label[joined]])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, count, last = 0, 0, None
        for batch in batches:
            units = batch["unit"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(units)) + 1), len(units)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                if (size > SLICE_BYTES or count > SLICE_ROWS) and units[i] != last:
                    yield solve(pa.Table.from_batches(held))
                    held, size, count = [], 0, 0
                held.append(part := batch.slice(i, j - i))
                size, count, last = size + part["text"].nbytes, count + j - i, units[j - 1]
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents by n-gram similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the set's size)
    and ``component_id``, the smallest id reachable over links, the document
    itself included. A null, empty or blank text has no n-grams and links with
    nothing. Rows that repeat an id are judged each by its own text. A row
    without an id is returned with the group of its text.
    """
    shared_folder(docs.sparkSession)
    docs = id_and_text(docs, id_col, text_col)
    signed = signatures(docs, words, percent).checkpoint()
    same_set = ["set_a", "set_b"]
    sets = (signed.where("n_grams > 0").groupBy(*same_set)
            .agg(F.min("doc_id").alias("rep"), F.first("n_grams").alias("n_grams"), F.first("keys").alias("keys"))
            .where("rep is not null"))
    keyed = sets.select("rep", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(keyed.join(hubs, "key").select(F.col("rep").alias("a"), F.col("hub").alias("b")))

    members = sets.drop("keys").join(candidates.withColumnRenamed("node", "rep"), "rep")
    members = members.withColumnRenamed("component", "cluster")
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    members = members.join(blocks, "cluster").select(
        F.col("rep").alias("doc_id"), "cluster", "set_a", "blocks", F.expr("int(pmod(xxhash64(rep), blocks))").alias("own"))
    placed = docs.join(members, "doc_id").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    units = placed.select(
        "doc_id", "text", "set_a", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
        F.expr("case when own = other then 2 when own < other then 0 else 1 end").alias("side"))
    links = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _unit_links(words, percent), "a {0}, b {0}".format(docs.schema["doc_id"].dataType.simpleString()))

    groups = connected_components(links).withColumnRenamed("node", "rep")
    named = sets.select(*same_set, "rep").join(groups, "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component_id"))
    grouped = signed.drop("keys").join(named, same_set, "left")
    return grouped.select("doc_id", F.col("n_grams").alias("n_shingles"), F.when(
        F.col("n_grams") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
