"""Secret scans: one automaton for all rules reads every text once.

The rule patterns are compiled into one transition table (see ``automaton``).
A text is cut behind bytes that no match can contain, and the pieces step
through the table side by side, long ones in several lanes. Only pieces in which a rule can match are then
matched exactly, which gives the spans. A private key runs over many lines, so a
text in which its first line is found is matched whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areastat.llm.automaton import Automaton, compile_rules, run_lanes
from areastat.llm.text import flat, id_and_text, map_texts, segments, slices

KEYWORD = rb"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
#: Kind, what every match contains (for the automaton; kept short, as its states
#: multiply with the lengths it counts), the exact pattern, and the least length
#: of its group. The first three kinds are matched from left to right
#: without overlaps, and matches that are too short are dropped afterwards.
RULES = (
    ("assign", rb"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9+/_.=-]",
     KEYWORD + rb"([A-Za-z0-9+/_.=-]+)", 12),
    ("access", rb"AKIA[A-Z0-9]{4}", rb"(AKIA[A-Z0-9]+)", 18),
    ("hex", rb"[0-9a-f]{16}", rb"([0-9a-f]+)", 16),
    ("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", rb"(-----BEGIN [A-Z ]*PRIVATE KEY-----)", 1),
    ("code_host", rb"gh[pousr]_[A-Za-z0-9]{4}", rb"(gh[pousr]_[A-Za-z0-9]+)", 40),
    ("chat", rb"xox[abprs]-[A-Za-z0-9]{4}", rb"(xox[abprs]-[A-Za-z0-9-]+)", 15),
)
KINDS = tuple(kind for kind, *_ in RULES)
PIECE = 256
#: A longer piece is read in lanes of this many bytes.
LANE = 4096

#: A key up to its end line. Without one before the next key begins, it is the
#: runs of base64 that follow: long ones anywhere, shorter ones alone on a line, and a
#: last line of any length. Quotes, indents and escaped line ends may stand between.
_EDGE = rb"""[ \t"'`>#|*,;+]"""
_LINE = rb"(?:" + _EDGE + rb"*(?:[\r\n]|\\+[nr]))+" + _EDGE + rb"*"
_ALONE = rb"""={0,2}(?=["'`]|""" + _EDGE + rb"*(?:[\r\n\\]|\Z))"
PRIVATE_KEY = re.compile(
    rb"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    rb"(?:[^-]++|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rb"|(?:" + _LINE + rb"(?:Proc-Type|DEK-Info):[^\r\n\\]*)*"
    rb"(?:(?:" + _EDGE + rb"|[\r\n]|\\+[nr])*[A-Za-z0-9+/]{40,}+={0,2}|" + _LINE + rb"[A-Za-z0-9+/]{16,}+" + _ALONE + rb")++"
    rb"(?:" + _LINE + rb"[A-Za-z0-9+/]++" + _ALONE + rb")?|)")


@lru_cache(1)
def scanner() -> tuple[Automaton, list[re.Pattern[bytes]]]:
    return compile_rules([scan for _, scan, _, _ in RULES]), [re.compile(exact) for _, _, exact, _ in RULES]


def rules_seen(automaton: Automaton, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each piece between two cuts, the rules that can match in it, as bits.

    A lane starts in state 0 at first. Where the lane before it ended elsewhere, it is
    read again from there, until all lanes fit together. Few are: a rule soon forgets
    what came before.
    """
    piece, place = segments(np.maximum(-(-np.diff(cuts) // LANE), 1))
    starts = cuts[piece] + place * LANE
    ends = np.minimum(starts + LANE, cuts[piece + 1])
    entry, left, seen = (np.zeros(len(starts), np.int64) for _ in range(3))
    todo = np.arange(len(starts))
    while len(todo):
        state, rules = entry[todo], np.zeros(len(todo), np.int64)

        def step(lanes: np.ndarray, _: int, values: np.ndarray) -> None:
            state[lanes] = now = automaton.table[state[lanes] * 256 + values]
            rules[lanes] |= automaton.accepts[now]

        run_lanes(data, starts[todo], ends[todo], step)
        left[todo], seen[todo] = state, rules
        before = np.where(place > 0, np.roll(left, 1), 0)
        todo = np.flatnonzero(before != entry)
        entry[todo] = before[todo]
    return np.bitwise_or.reduceat(seen, np.flatnonzero(place == 0))


def secret_spans(column: pa.Array) -> tuple[list[list[tuple[int, int, int]]], np.ndarray, np.ndarray]:
    """For each text its secrets as (start byte, kind number, end byte) in
    order, and the texts' bytes and offsets."""
    automaton, exact = scanner()
    data, offsets = flat(column)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    free = np.flatnonzero(automaton.resets[data]) + 1
    free = free[np.diff(free // PIECE, prepend=-1) > 0]  # the first cut in each stretch is enough
    cuts = np.unique(np.concatenate([free, offsets]))
    if len(cuts) < 2:
        return found, data, offsets
    seen = rules_seen(automaton, data, cuts)
    hits = np.flatnonzero(seen)
    rows = np.searchsorted(offsets, cuts[hits], "right") - 1
    with_key: set[int] = set()
    for piece, row in zip(hits.tolist(), rows.tolist()):
        begin = int(cuts[piece])
        text = data[begin:cuts[piece + 1]].tobytes()
        for kind, (_, _, _, least) in enumerate(RULES):
            if KINDS[kind] == "private_key":
                if seen[piece] >> kind & 1:
                    with_key.add(row)
            elif seen[piece] >> kind & 1:
                found[row] += [(begin + m.start(), kind, begin + m.end()) for m in exact[kind].finditer(text)
                               if len(m[1]) >= least]
    for row in with_key:
        begin = int(offsets[row])
        found[row] += [(begin + m.start(), KINDS.index("private_key"), begin + m.end())
                       for m in PRIVATE_KEY.finditer(data[begin:offsets[row + 1]].tobytes())]
    for spans in found:
        spans.sort()
    return found, data, offsets


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every text, one row per input row.

    Returns ``doc_id`` and ``secrets``, an array of (kind, start, end) by
    start, then kind; offsets count code points, the end is exclusive. A null
    or empty text has none. Repeated rows are each returned.
    """
    docs = id_and_text(docs, id_col, text_col)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, data, offsets = secret_spans(batch["text"])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        rows = [[{"kind": KINDS[kind], "start": int(points[a] - points[base]), "end": int(points[b] - points[base])}
                 for a, kind, b in spans] for spans, base in zip(found, offsets[:-1].tolist())]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(rows, kind)})

    return map_texts(docs, scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                 "secrets array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, each secret in ``text_col`` replaced by
    ``mark``; overlapping ones by a single mark. A null text stays null."""
    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in slices(batches, text_col):
            place = batch.schema.get_field_index(text_col)
            found, data, offsets = secret_spans(batch[text_col])
            if any(found):
                texts = batch[text_col].to_pylist()
                for row, spans in enumerate(found):
                    if spans:
                        parts, at = [], int(offsets[row])
                        for a, _, b in spans:
                            if a >= at:
                                parts += [data[at:a].tobytes(), mark.encode()]
                            at = max(at, b)
                        texts[row] = (b"".join(parts) + data[at:offsets[row + 1]].tobytes()).decode()
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield batch

    return docs.mapInArrow(redacted, docs.schema)


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
