"""Whole texts as flat byte arrays: slicing, word spans and word hashes.

The functions work on Arrow batches inside Spark tasks. Memory is bounded by
cutting a batch into slices of a few megabytes; a single longer text makes a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000
SLICE_ROWS = 20_000

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` reproducible odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)) | np.uint64(1)


BYTE_VALUES = seeds(256, 11)
BASE = np.uint64(0xD1342543DE82EF95)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece holds about ``most`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.maximum(np.cumsum(size) // most, np.arange(len(size)) // SLICE_ROWS)
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(size)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (with the end
    of the last one). A null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _unspaced() -> np.ndarray:
    """The first two bytes (as 256 * first + second) of the characters of scripts
    that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese."""
    found = np.zeros(1 << 16, bool)
    for low, high in ((0x0E00, 0x0F00), (0x1000, 0x1080), (0x1780, 0x1800), (0x2E80, 0xA000), (0xF900, 0xFB00), (0xFF00, 0xFFC0),
                      (0x20000, 0x40000)):
        for point in range(low, high, 64):
            first, second, *_ = chr(point).encode()
            found[256 * first + second] = True
    return found


UNSPACED = _unspaced()


def unspaced_cuts(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces start and end."""
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    lead = lead[UNSPACED[data[lead].astype(np.int64) * 256 + data[lead + 1]]]
    return np.concatenate([lead, lead + np.where(data[lead] >= 0xF0, 4, 3)])


def word_spans(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run without ASCII white space, also parted
    at ``cuts``, and the first word of each row (with the number of words at
    the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~WHITE[data]
    first = np.zeros(len(data) + 1, bool)  # a row's first byte starts a word even when the row before ends in one
    first[offsets[:-1]] = True
    if cuts is not None:
        first[cuts] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(before & (first | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.multiply.accumulate(steps, out=steps)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running polynomial sum."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(BYTE_VALUES[data], _powers(BASE, len(data)), out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[ends] - total[starts]) * _powers(BASE_INVERSE, len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def hashed_words(column: pa.Array, part_unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column (A-Z lower-cased), and the first
    word of each row (with the number of words at the end). With
    ``part_unspaced`` each character of a script without spaces is a word."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, unspaced_cuts(data) if part_unspaced else None)
    return span_hashes(data, starts, ends), rows


def segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given lengths: each element's group and place in it."""
    group = np.repeat(np.arange(len(lengths)), lengths)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch] | pa.RecordBatch],
              schema: str, text: str = "text", most: int = SLICE_BYTES) -> DataFrame:
    """Run ``work`` over bounded slices of the rows, in parallel."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text, most):
            yield work(piece)

    return df.mapInArrow(run, schema)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator needs, under fixed names, so that no
    other column of the input can clash with its own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
