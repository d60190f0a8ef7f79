"""SentencePiece encoding by sampling, and decoding.

A text can be cut into the pieces of a vocabulary in many ways. The encoder
draws one of them: a forward pass over the lattice of all pieces that fit sums
up the weight of every way to reach each position, and a backward pass draws
the pieces from the end to the start in proportion. The random numbers depend
on the row's key and the position only, so a row is always cut in the same way.

No piece crosses the start of a word, so the forward pass is made once for each
different word of a slice, and the backward pass walks all words at once.
Characters that no piece covers become byte pieces; decoding gives every text
back unchanged.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from areastat.llm.text import map_texts, mix, seeds, segments

SPACE = "▁"
#: Stands for a space mark that is part of a text; no valid text holds it.
LITERAL = "\ud800"
HASH_BASE = np.uint64(0xD1342543DE82EF95)
#: Text that is encoded at once; its lattice takes about a hundred times as much memory.
SLICE_BYTES = 500_000
#: Words with more characters (text without spaces) are cut where no piece crosses.
LONG_WORD = 64
#: A word, with the spaces before it.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceSampler:
    """The lattice of a SentencePiece model with byte pieces.

    ``sharpness`` scales the pieces' log weights: a large one favours long,
    frequent pieces, zero draws all cuts alike. A unigram model's scores are
    log probabilities; a merge model's are ranks, for which the weight is one
    over the rank, as word frequencies fall.
    """

    def __init__(self, model: str | bytes, sharpness: float = 1.0):
        self.processor = (SentencePieceProcessor(model_proto=model) if isinstance(model, bytes)
                          else SentencePieceProcessor(model_file=model))
        model = self.processor
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        ranked = bool(len(scores)) and bool((scores == np.round(scores)).all())
        weights = -np.log(2 + np.clip(-scores, 0, len(scores))) if ranked else scores
        self.weights = np.zeros(model.get_piece_size())
        self.weights[plain] = sharpness * weights
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.lengths = np.ones(model.get_piece_size(), np.int64)
        for i in plain:
            self.lengths[i] = len(model.id_to_piece(i))
        self.table = self._table(plain)
        self.covered = np.zeros(0x110000, bool)  # the characters that are pieces
        self.covered[[ord(model.id_to_piece(i)) for i in plain if self.lengths[i] == 1]] = True

    def _table(self, plain: list[int]) -> list[tuple[np.uint64, np.ndarray]]:
        """Pieces by the top bits of their hash; those that share a slot with
        another one go to a further table with another multiplier."""
        joined = np.frombuffer("".join(map(self.processor.id_to_piece, plain)).encode("utf-32-le"), np.uint32)
        ids, start = np.array(plain), np.cumsum(self.lengths[plain]) - self.lengths[plain]
        self.hashes = np.zeros(len(self.lengths) + 1, np.uint64)
        for place in range(int(self.lengths.max())):
            rows = self.lengths[ids] > place
            self.hashes[ids[rows]] = self.hashes[ids[rows]] * HASH_BASE + joined[start[rows] + place] + np.uint64(1)
        tables, salts = [], iter(seeds(64, 5))
        while len(ids):
            salt, table = next(salts), np.full(1 << 20, len(self.lengths), np.int32)
            slot = self.hashes[ids] * salt >> np.uint64(44)
            table[slot] = ids
            tables.append((salt, table))
            ids = ids[table[slot] != ids]
        return tables

    def lattice(self, joined: str, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces inside the words that start at ``first``: end, begin,
        piece (-1: a character in bytes) and word, by end."""
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(first) - 1), np.diff(first))
        begin, found = np.arange(len(codes)), []
        stop, value = first[word + 1], np.zeros(len(codes), np.uint64)
        for length in range(1, int(self.lengths.max()) + 1):
            value = value * HASH_BASE + codes[begin + length - 1] + np.uint64(1)
            for salt, table in self.table:
                piece = table[value * salt >> np.uint64(44)]
                hit = np.flatnonzero((self.hashes[piece] == value) & (piece < len(self.lengths)))
                found.append((begin[hit], piece[hit].astype(np.int64), np.full(len(hit), length)))
            going = begin + length < stop
            begin, stop, value = begin[going], stop[going], value[going]
        bare = np.flatnonzero(~self.covered[codes])
        found.append((bare, np.full(len(bare), -1), np.ones(len(bare), np.int64)))
        begin, piece, length = (np.concatenate([f[i] for f in found]) for i in range(3))
        order = np.argsort((begin + length) * 256 - length)
        begin, piece, end = begin[order], piece[order], (begin + length)[order]
        return end, begin, piece, word[end - 1]

    def shares(self, end: np.ndarray, begin: np.ndarray, piece: np.ndarray, word: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Forward pass: of all the ways to reach a piece's end, the share
        that comes through this piece. All words advance together."""
        weight = np.where(piece >= 0, self.weights[piece], self.weights.min())
        place = end - first[word]
        order = np.argsort(place.astype(np.uint16) if place.max() < 65536 else place, kind="stable")
        end, source, weight, place = end[order] + word[order], begin[order] + word[order], weight[order], place[order]
        reach = np.zeros(first[-1] + len(first))  # position p of word w is at p + w: a word's end isn't the next one's start
        share = np.empty(len(end))
        cuts = np.searchsorted(place, np.arange(1, place[-1] + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            value = reach[source[a:b]] + weight[a:b]
            heads = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            width = np.diff(np.append(heads, b - a))
            top = np.maximum.reduceat(value, heads)
            value = np.exp(value - np.repeat(top, width))
            total = np.add.reduceat(value, heads)
            reach[end[a + heads]] = top + np.log(total)
            share[a:b] = value / np.repeat(total, width)
        out = np.empty(len(share))
        out[order] = share
        return out

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """The drawn piece ids of each text; ``keys`` seed the draws."""
        used = [WORD.findall(SPACE + t.replace(SPACE, LITERAL).replace(" ", SPACE)) if t else [] for t in texts]
        words = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(used)))}
        if not words:
            return [np.zeros(0, np.int32)] * len(texts)
        which = np.fromiter(map(words.__getitem__, chain.from_iterable(used)), np.int64)
        text, _ = segments(np.fromiter(map(len, used), np.int64, len(used)))
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64))])
        joined = "".join(words)
        end, begin, piece, word = self.lattice(joined, first)
        if np.diff(first).max() > LONG_WORD:
            # All ways through a long word meet where no piece crosses, so its parts
            # can be walked side by side like words.
            crossed = np.cumsum(np.bincount(begin + 1, minlength=first[-1] + 2) - np.bincount(end, minlength=first[-1] + 2))[:first[-1] + 1]
            cuts = (crossed == 0) & np.append(np.repeat(np.diff(first) > LONG_WORD, np.diff(first)), True)
            cuts[first] = True
            parts = np.flatnonzero(cuts)
            low = np.searchsorted(parts, first)
            whole, place = segments(np.diff(low)[which])
            which, text, first = low[which][whole] + place, text[whole], parts
            word = np.searchsorted(first, end, "left") - 1
        share = self.shares(end, begin, piece, word, first)
        options = np.searchsorted(end, np.arange(first[-1] + 2))  # where the pieces that end at a position start

        # Backward: draw the last piece of every word, then the one before it, and so on.
        length = (first[1:] - first[:-1])[which]
        shift = np.cumsum(length) - length
        shift -= shift[np.searchsorted(text, text)]  # characters before the word in its text
        now, low, active = first[which + 1], first[which], np.arange(len(which))
        shift -= low
        seed, drawn = mix(keys.astype(np.uint64))[text], []
        while len(active):
            at = now + shift
            chance = (mix(seed + at.astype(np.uint64)) >> np.uint64(11)) / 2.0 ** 53
            edge, last = options[now], options[now + 1] - 1
            open_ = np.flatnonzero((chance >= share[edge]) & (edge < last))
            while len(open_):
                chance[open_] -= share[edge[open_]]
                edge[open_] += 1
                open_ = open_[(chance[open_] >= share[edge[open_]]) & (edge[open_] < last[open_])]
            drawn.append(((text[active] << 40) | at, edge))
            now = begin[edge]
            going = now > low
            now, low, shift, seed, active = now[going], low[going], shift[going], seed[going], active[going]
        place, edge = (np.concatenate([d[i] for d in drawn]) for i in range(2))
        order = np.argsort(place)
        edge, text = edge[order], place[order] >> 40
        ids, size = piece[edge], np.ones(len(edge), np.int64)
        if (ids < 0).any():  # spell the characters without a piece
            spelled = {i: SPACE if joined[begin[i]] == LITERAL else joined[begin[i]] for i in set(edge[ids < 0].tolist())}
            size[ids < 0] = [len(spelled[i].encode()) for i in edge[ids < 0].tolist()]
            raw = np.frombuffer("".join(spelled[i] for i in edge[ids < 0].tolist()).encode(), np.uint8)
            ids, text = np.repeat(ids, size), np.repeat(text, size)
            ids[ids < 0] = self.bytes[raw]
        return np.split(ids.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts))))

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids)


@lru_cache(2)
def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    return PieceSampler(model, sharpness)


def _columns(sampler: PieceSampler, batch: pa.RecordBatch) -> tuple[list[str | None], list[np.ndarray], pa.Array]:
    texts = batch["text"].to_pylist()
    ids = sampler.encode([t or "" for t in texts], batch["seed"].to_numpy())
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]), pa.int32())
    empty = pa.array([t is None for t in texts])
    return texts, ids, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)), mask=empty)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def _seeded(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col).cast("string")).alias("seed"))


def encode_texts(docs: DataFrame, model_file: str, sharpness: float = 1.0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and the drawn ``piece_ids`` of every text, one row per input row.

    Rows are seeded by their id, so repeated rows are cut alike. A null text
    has null ids and an empty one has none.
    """
    model = _read(model_file)
    docs = _seeded(docs, id_col, text_col)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"], "piece_ids": _columns(_sampler(model, sharpness), batch)[2]})

    return map_texts(docs, encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>", most=SLICE_BYTES)


def encode_and_check(docs: DataFrame, model_file: str, sharpness: float = 1.0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """As ``encode_texts``, with ``n_pieces`` and ``lossless``: whether decoding
    the ids gives the text back."""
    model = _read(model_file)
    docs = _seeded(docs, id_col, text_col)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        sampler = _sampler(model, sharpness)
        texts, ids, column = _columns(sampler, batch)
        same = [(t or "") == back for t, back in zip(texts, sampler.decode([x.tolist() for x in ids]))]
        return pa.record_batch({"doc_id": batch["doc_id"], "piece_ids": column, "n_pieces": pa.array([len(x) for x in ids], pa.int64()),
                                "lossless": pa.array(same)})

    return map_texts(docs, encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, n_pieces long, "
                                   "lossless boolean", most=SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a column ``text`` decoded from ``piece_ids``; null ids
    give a null text."""
    model = _read(model_file)

    def decode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part["piece_ids"].to_pylist()
                texts = _sampler(model, 1.0).decode([x or [] for x in ids])
                texts = pa.array([None if x is None else t for x, t in zip(ids, texts)], pa.string())
                yield pa.record_batch([*part.columns, texts], names=[*part.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, text string")
