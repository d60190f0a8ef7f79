"""Token files: the token ids of a corpus, entropy-coded in independent blocks.

The coder is a static range asymmetric numeral system. One frequency table
serves all blocks. A block holds whole documents; its tokens are dealt over
many interleaved coder states, so that a block is coded and decoded with
array operations. Each block records where its tokens stand in its partition,
the states to start from, and a checksum, so any block can be read alone and
all of them in parallel.

Layout of a token folder (Parquet files, readable by any store Spark reads):

* ``blocks``: ``part`` (rising with the document id), ``start`` (ids before the
  block in its part), ``doc_ids``, ``doc_tokens``, ``lanes``, ``states``
  (unsigned 64-bit, little-endian), ``words`` (unsigned 32-bit, little-endian)
  and ``crc32`` of the ids as little-endian unsigned 32-bit integers.
* ``table``: ``token`` and its ``share`` of 2**SHARE_BITS.
* ``parts``: ``part`` and ``base``, the ids in all parts before it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areastat.llm.text import flat, id_and_text, segments, slices, span_hashes
from areastat.session import shared_folder

SHARE_BITS = 22
BLOCK_TOKENS = 1 << 18
LANES = 2048
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
KNOWN_WORDS = 400_000
WORDS_AT_ONCE = 1000


def _opens_word() -> np.ndarray:
    """Bytes before which a space belongs to the next word: signs, letters and
    digits, and leading bytes of characters that are never white space. A
    byte-level tokenizer never joins what stands before and behind such a space."""
    opens = np.zeros(256, bool)
    opens[33:127] = opens[0xC3:0xF5] = True
    opens[0xE1:0xE4] = False
    return opens


def _ascii_kinds() -> np.ndarray:
    """1 for ASCII letters, 2 for digits, 3 for signs, 0 for all other bytes."""
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = 3
    kinds[48:58] = 2
    kinds[65:91] = kinds[97:123] = 1
    return kinds


OPENS_WORD = _opens_word()
KINDS = _ascii_kinds()
APOSTROPHE, LINE_END, SPACE = 39, 10, 32


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer is sure to part the texts: before a
    word with its space, between ASCII letters, digits and signs (but for an
    apostrophe and its letters), and around a single line end."""
    cuts = np.zeros(len(data) + 1, bool)
    kind, line_end = KINDS[data], data == LINE_END
    known = kind > 0
    cuts[:-2] = (data[:-1] == SPACE) & OPENS_WORD[data[1:]]
    cuts[1:-1] |= known[:-1] & known[1:] & (kind[:-1] != kind[1:]) & ((data[:-1] != APOSTROPHE) | (kind[1:] != 1))
    cuts[1:-1] |= known[:-1] & line_end[1:]
    cuts[2:-1] |= known[:-2] & line_end[1:-1] & known[2:]
    cuts[offsets] = True
    return np.flatnonzero(cuts)


class WordEncoder:
    """Encodes texts word by word, each different word once.

    Words are told apart by their hash. New ones are joined and encoded in one
    go; the lengths of the tokens tell where each word ends. The tokenizer's
    added tokens, such as an end mark spelled out in a text, are words with an
    id of their own.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder()
        if any(token.lstrip or token.rstrip or token.single_word for token in added.values()):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {token.content.encode(): number for number, token in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(b"|".join(map(re.escape, longest_first))) if self.added else None
        self.tokenizer.encode_special_tokens = True  # the words between them hold none
        # A byte-level token has one character for each of its bytes.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        stops = np.cumsum([len(token) for token in self.added], dtype=np.int64)
        hashes = span_hashes(np.frombuffer(b"".join(self.added), np.uint8), np.append(0, stops)[:len(stops)], stops)
        self.start = np.argsort(hashes)
        self.known, self.size = hashes[self.start], np.ones(len(hashes), np.int64)
        self.ids = np.array(list(self.added.values()), np.uint32)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start, with each added token as one word."""
        raw = data.tobytes()
        if not self.added or not self.added_pattern.search(raw):
            return word_cuts(data, offsets)
        spans = [m.span() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for m in self.added_pattern.finditer(raw, a, b)]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        cuts = word_cuts(data, np.unique(np.concatenate([offsets, starts, ends])))
        token = np.searchsorted(starts, cuts, "left") - 1  # the last one that starts before the cut
        return cuts[(token < 0) | (cuts >= np.append(ends, 0)[token])]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        # Words with their space stay apart in a joined text (0), others when a
        # line end precedes each (1). Those that start with white space stand alone (2).
        opens = OPENS_WORD[data[starts]]
        spaced = (data[starts] == SPACE) & (ends - starts > 1) & OPENS_WORD[data[np.minimum(starts + 1, len(data) - 1)]]
        group = np.where(spaced, 0, np.where(opens, 1, 2))
        order = np.argsort(group, kind="stable")
        hashes, starts, ends, group = hashes[order], starts[order], ends[order], group[order]
        parted = group == 1
        size = ends - starts + parted
        stops = np.cumsum(size)
        word, place = segments(size)
        joined = data[starts[word] + place - parted[word]]
        joined[(stops - size)[parted]] = LINE_END
        number = np.arange(len(group))
        last = (number % WORDS_AT_ONCE == WORDS_AT_ONCE - 1) | (group == 2) | (np.append(group[1:], 3) != group)
        raw, cuts = joined.tobytes(), [0, *stops[last].tolist()]
        coded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(c.ids for c in coded), np.uint32)
        behind = np.searchsorted(np.cumsum(self.lengths[ids]), stops) + 1
        first = np.concatenate([[0], behind[:-1]])
        known = np.concatenate([self.known, hashes])
        rank = np.argsort(known)
        self.start = np.concatenate([self.start, len(self.ids) + first + parted])[rank]
        self.known, self.size = known[rank], np.concatenate([self.size, behind - first - parted])[rank]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and where each
        text's ids start (with the end of the last one)."""
        data, offsets = flat(column)
        cuts = self._cuts(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = span_hashes(data, starts, ends)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        spot = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[spot] != hashes)
        if len(new):
            fresh, first = np.unique(hashes[new], return_index=True)
            self._learn(fresh, data, starts[new[first]], ends[new[first]])
            spot = np.searchsorted(self.known, hashes)
        size = self.size[spot]
        word, place = segments(size)
        ids = self.ids[self.start[spot][word] + place]
        total = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(starts, offsets)]
        return np.insert(ids, total[1:], end_id), total + np.arange(len(offsets))


@lru_cache(1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return WordEncoder(tokenizer_file)


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**SHARE_BITS, at least 1 for each token seen."""
    total = 1 << SHARE_BITS
    seen = counts > 0
    scaled = np.where(seen, np.maximum(counts * (total - int(seen.sum())) // max(int(counts.sum()), 1), 1), 0)
    if seen.any():
        scaled[np.argmax(scaled)] += total - int(scaled.sum())
    return scaled.astype(np.uint64)


def code_block(ids: np.ndarray, share: np.ndarray, before: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Code ``ids`` backwards over interleaved states: lanes, final states and
    the emitted words. ``before`` holds the shares of all smaller tokens."""
    lanes = min(LANES, max(1, len(ids) // 64))
    states = np.full(lanes, LOW)
    words: list[np.ndarray] = []
    for start in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        token = ids[start:start + lanes]
        state, part = states[:len(token)], share[token]
        full = state >= part << np.uint64(63 - SHARE_BITS)
        if full.any():
            words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
            state = np.where(full, state >> WORD_BITS, state)
        whole = state // part
        states[:len(token)] = (whole << np.uint64(SHARE_BITS)) + before[token] + (state - whole * part)
    return lanes, states, np.concatenate(words) if words else np.zeros(0, np.uint32)


def decode_block(n: int, states: np.ndarray, words: np.ndarray, share: np.ndarray, before: np.ndarray,
                 token_at: np.ndarray, checksum: int) -> np.ndarray:
    """The ``n`` ids of a block; ``token_at`` gives the token of each slot.
    A damaged block raises a ValueError."""
    states, lanes, left = states.copy(), len(states), len(words)
    ids = np.empty(n, np.uint32)
    for start in range(0, n, lanes):
        state = states[:min(lanes, n - start)]
        slot = state & np.uint64((1 << SHARE_BITS) - 1)
        ids[start:start + len(state)] = token = token_at[slot]
        state = share[token] * (state >> np.uint64(SHARE_BITS)) + slot - before[token]
        short = state < LOW
        if (k := int(short.sum())) > left:
            raise ValueError("a token block is damaged: it ends too early")
        if k:
            state[short] = (state[short] << WORD_BITS) | words[left - k:left]
            left -= k
        states[:len(state)] = state
    if crc32(ids) != checksum:
        raise ValueError("a token block is damaged: its checksum is wrong")
    return ids


def crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def id_width(tokenizer_file: str, end_id: int) -> str:
    """The narrowest number type that holds all ids, for the rows between the passes."""
    largest = max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id)
    return "<u2" if largest < 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, width: str) -> DataFrame:
    """Texts by rising id as (part, start, doc_id, ids), each id of type ``width``."""
    id_bytes = np.dtype(width).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, first = _encoder(tokenizer_file).encode(batch["text"], end_id)
            raw = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((id_bytes * first).astype(np.int32)), pa.py_buffer(ids.astype(width))])
            yield pa.record_batch({"part": pa.array(np.full(batch.num_rows, part, np.int32)), "start": pa.array(start + first[:-1]),
                                   "doc_id": batch["doc_id"], "ids": raw})
            start += len(ids)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, f"part int, start long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _count(batches: Iterator[pa.RecordBatch], width: str) -> Iterator[pa.RecordBatch]:
    total, part, ids_here = np.zeros(0, np.int64), None, 0
    for batch in batches:
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), width)
        if len(ids):
            now = np.bincount(ids)
            total = now + np.pad(total, (0, len(now) - len(total))) if len(now) > len(total) else total + np.pad(now, (0, len(total) - len(now)))
            part, ids_here = batch["part"][0].as_py(), ids_here + len(ids)
    if part is not None:
        seen = np.flatnonzero(total)
        yield pa.record_batch({"part": pa.array([-1] * len(seen) + [part], pa.int32()),
                               "token": pa.array([*seen.tolist(), -1], pa.int64()), "n": pa.array([*total[seen].tolist(), ids_here], pa.int64())})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of all texts, by rising id, to a new ``folder``.

    Every text is closed by ``end_id``; a null text counts as empty. Rows that
    repeat an id are all written, next to each other; those without one come first.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    width = id_width(tokenizer_file, end_id)
    id_bytes = np.dtype(width).itemsize
    tokens = tokenized(id_and_text(docs, id_col, text_col), tokenizer_file, end_id, width).checkpoint()
    counts = tokens.mapInArrow(lambda batches: _count(batches, width), "part int, token long, n long").groupBy("part", "token").agg(F.sum("n").alias("n")).toPandas()
    of_tokens, of_parts = counts[counts["token"] >= 0], counts[counts["token"] < 0].sort_values("part")
    seen = np.zeros(int(of_tokens["token"].max()) + 1 if len(of_tokens) else 1, np.int64)
    seen[of_tokens["token"].to_numpy(np.int64)] = of_tokens["n"]
    share = shares(seen)
    before = np.cumsum(share) - share

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(r[3] for r in rows), width)
            lanes, states, words = code_block(ids, share, before)
            return pa.record_batch({
                "part": pa.array([rows[0][0]], pa.int32()), "start": pa.array([rows[0][1]], pa.int64()),
                "doc_ids": pa.array([[r[2] for r in rows]], pa.list_(kind)),
                "doc_tokens": pa.array([[len(r[3]) // id_bytes for r in rows]], pa.list_(pa.int64())),
                "lanes": pa.array([lanes], pa.int32()), "states": pa.array([states.astype("<u8").tobytes()]),
                "words": pa.array([words.astype("<u4").tobytes()]), "crc32": pa.array([crc32(ids)], pa.int64())})

        rows, size = [], 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                size += len(row[3]) // id_bytes
                if size >= BLOCK_TOKENS:
                    yield block(rows)
                    rows, size = [], 0
        if rows:
            yield block(rows)

    tokens.mapInArrow(encode, f"part int, start long, doc_ids array<{id_type}>, doc_tokens array<long>, lanes int, "
                              "states binary, words binary, crc32 long").write.parquet(f"{folder}/blocks")
    kept = np.flatnonzero(share).tolist()
    spark.createDataFrame([(i, int(share[i])) for i in kept], "token long, share long").write.parquet(f"{folder}/table")
    base = (of_parts["n"].cumsum() - of_parts["n"]).tolist()
    spark.createDataFrame(list(zip(of_parts["part"].tolist(), base)), "part int, base long").write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a token folder: ``doc_id``, ``start`` (ids before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit). A block whose
    checksum is wrong stops the job."""
    table = spark.read.parquet(f"{folder}/table").toPandas()
    share = np.zeros(int(table["token"].max()) + 1 if len(table) else 1, np.uint64)
    share[table["token"].to_numpy(np.int64)] = table["share"]
    before = np.cumsum(share) - share

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_at = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch[name][row].as_py()
                sizes = np.array(get("doc_tokens"))
                ids = decode_block(int(sizes.sum()), np.frombuffer(get("states"), "<u8"), np.frombuffer(get("words"), "<u4"),
                                   share, before, token_at, get("crc32"))
                cuts = np.cumsum(sizes)
                yield pa.record_batch({
                    "part": pa.array([get("part")] * len(sizes), pa.int32()), "doc_id": batch["doc_ids"][row].values,
                    "start": pa.array(get("start") + cuts - sizes), "n_tokens": pa.array(sizes),
                    "ids": pa.array([x.astype("<u4").tobytes() for x in np.split(ids, cuts[:-1])], pa.binary())})

    blocks = spark.read.parquet(f"{folder}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = blocks.mapInArrow(decode, f"part int, doc_id {id_type}, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")
