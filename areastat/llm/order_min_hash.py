"""Document fingerprints by order min-hash: alike when few edits part two texts.

A text's runs of SHINGLE words are numbered by occurrence, so a repeated run counts
as often as it stands there. The runs with the smallest hashes make a sample. Each of
the TUPLES entries of a fingerprint takes the two runs of the sample whose hashes are
nearest to a number of its own, puts them in text order and hashes the pair. Moving
passages around thus changes a fingerprint, unlike one of mere sets.

All work is in DataFrame functions. Hashes and places share one long integer, so that
sorting is sorting numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 3
TUPLES = 32
SAMPLE = 64
#: Bits for a word's place in its text, and for a run's place in the sample.
PLACE_BITS, SAMPLE_BITS = 30, 6
#: Thai, Lao, Burmese, Khmer, Chinese and Japanese have no spaces between words, so
#: each of their characters counts as a word. All of them are beyond ASIAN.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
ASIAN = r"[\u0E00-\x{3FFFF}]"


def _marked(value: Column, place: Column, bits: int) -> Column:
    """``value`` with its lowest bits replaced by ``place``."""
    return value.bitwiseAND(F.lit(-(1 << bits))).bitwiseOR(place.cast("long"))


def _place(marked: Column, bits: int) -> Column:
    return marked.bitwiseAND(F.lit((1 << bits) - 1)).cast("int")


def _run(marked: Column) -> Column:
    return F.shiftright(marked, PLACE_BITS)


def _starts(runs: str) -> Column:
    """The indexes in sorted ``runs`` at which another run starts."""
    start = lambda x, i: F.when((i == 0) | (_run(x) != _run(F.get(runs, i - 1))), i)
    return F.filter(F.transform(runs, start), lambda i: i.isNotNull())


def _numbered(runs: str, starts: str) -> Column:
    """The sorted ``runs``, hashed anew with their occurrence numbers."""
    alike = lambda start, i: F.slice(runs, start + 1, F.coalesce(F.get(starts, i + 1), F.size(runs)) - start)
    number = lambda x, n: _marked(F.xxhash64(_run(x), n), _place(x, PLACE_BITS), PLACE_BITS)
    return F.flatten(F.transform(starts, lambda start, i: F.transform(alike(start, i), number)))


def _pair(number: int) -> Column:
    """The hash of the two runs in ``sample`` that are nearest to ``number``."""
    ranked = F.sort_array(F.transform("sample", lambda x: x.bitwiseXOR(F.lit(number))))
    first, second = (_place(F.get(ranked, F.lit(i)), SAMPLE_BITS) for i in range(2))
    return F.hash(*(F.shiftright(F.get("sample", i), SAMPLE_BITS) for i in (F.least(first, second), F.greatest(first, second))))


def _numbers() -> list[int]:
    """One number for each entry, spread over all hashes; the place bits are zero."""
    step = 0x9E3779B97F4A7C15
    return [((i * step) % (1 << 64) - (1 << 63)) >> SAMPLE_BITS << SAMPLE_BITS for i in range(1, TUPLES + 1)]


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a column ``name``: TUPLES integers that describe the text.

    Equal texts have equal fingerprints. A null text counts as empty; texts without
    words share one fingerprint. Fewer words than SHINGLE make one run.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.when(text.rlike(ASIAN), F.split(text, rf"\s+|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(text, r"\s+"))
    worded = docs.select(F.struct("*").alias("row"), F.array_remove(words, "").alias("words"))
    run = F.transform("words", lambda word, i: _marked(
        F.xxhash64(word, *(F.get("words", i + k) for k in range(1, SHINGLE))), i, PLACE_BITS))
    runs = worded.select("row", F.sort_array(F.slice(run, 1, F.greatest(F.size("words") - SHINGLE + 1, F.lit(1)))).alias("runs"))
    # The first occurrence of a run keeps its hash; few runs stand in a text again.
    again = lambda x, i: (i > 0) & (_run(x) == _run(F.get("runs", i - 1)))
    parted = runs.select("row", F.slice(F.filter("runs", lambda x, i: ~again(x, i)), 1, SAMPLE).alias("first"),
                         F.filter("runs", again).alias("more")).select("*", _starts("more").alias("starts"))
    smallest = F.slice(F.sort_array(F.concat("first", _numbered("more", "starts"))), 1, SAMPLE)
    by_place = F.sort_array(F.transform(smallest, lambda x: F.struct(_place(x, PLACE_BITS).alias("place"), _run(x).alias("run"))))
    # The smallest hashes lie close together; hashed again they are spread evenly.
    sampled = parted.select("row", F.transform(by_place, lambda x, i: _marked(F.xxhash64(x["run"]), i, SAMPLE_BITS)).alias("sample"))
    return sampled.select("row.*", F.array(*map(_pair, _numbers())).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal entries of two fingerprints, 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.lit(float(TUPLES))
