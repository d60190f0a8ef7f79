"""Quotation linking: reply-ordered conversations from messages that quote.

A message quotes another one in lines that start with ``>``, nested quotes with
several of them. Each quoted passage (the lines of one level that stand
together) is normalised and hashed, and so are each message's own text and its
single lines. Joining the hashes links a message to the one that it answers:
the latest earlier one that said a directly quoted passage.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.llm.text import flat, map_texts, span_hashes
from areastat.session import shared_folder

LEVEL = re.compile(r"[ \t]*((?:>[ \t]?)+)")


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The text without its quotes, and the quoted passages with their levels."""
    own: list[str] = []
    quoted: list[tuple[int, list[str]]] = []
    last = 0
    for line in text.split("\n"):
        found = LEVEL.match(line)
        level = found[1].count(">") if found else 0
        rest = line[found.end():] if found else line
        if not level:
            own.append(line)
        elif level == last:
            quoted[-1][1].append(rest)
        else:
            quoted.append((level, [rest]))
        last = level
    return "\n".join(own).strip("\n") if quoted else text, [(level, "\n".join(lines)) for level, lines in quoted]


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def _hashes(texts: list[str]) -> np.ndarray:
    data, offsets = flat(pa.array(texts, pa.string()))
    return span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)


def link_quotes(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """Order messages by what they answer, and take the quotes out.

    Returns one row per input row: ``conv_id``, ``turn``, ``role``, ``text``
    (without quotes), ``reply_to`` (the turn it answers, or null), ``thread``
    (the turn that its chain of replies starts from) and ``depth`` in it. Sorted
    by conversation, thread and turn, each message follows the one it answers.
    Only earlier turns of the same conversation count as originals. Rows that
    repeat a turn share its links; rows without a conversation or turn have none.
    A null text stays null.
    """
    shared_folder(messages.sparkSession)
    kinds = {c: messages.schema[c].dataType.simpleString() for c in (conversation_col, turn_col, role_col)}
    messages = messages.select(*(F.col(c).alias(n) for c, n in zip((conversation_col, turn_col, role_col, text_col),
                                                                  ("conv_id", "turn", "role", "text"))))

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, said, quoted = [], [], []
        for text in batch["text"].to_pylist():
            own, quotes = parse_quotes(text or "")
            texts.append(None if text is None else own)
            parts = {normalised(p) for p in (own, *own.split("\n"))} - {""}
            said.append(sorted(parts))
            # A passage is looked up whole, and by its lines for quotes of a part.
            direct = {normalised(p) for level, q in quotes if level == 1 for p in (q, *q.split("\n"))} - {""}
            quoted.append(sorted(direct))
        lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(x) for x in some])]), pa.int32()),
                                          pa.array(_hashes([y for x in some for y in x]))) for some in (said, quoted)]
        return pa.record_batch([batch["conv_id"], batch["turn"], batch["role"], pa.array(texts, pa.string()), *lists],
                               names=["conv_id", "turn", "role", "text", "said", "quoted"])

    parsed = map_texts(messages, parse, f"conv_id {kinds[conversation_col]}, turn {kinds[turn_col]}, role {kinds[role_col]}, "
                                        "text string, said array<long>, quoted array<long>").checkpoint()
    asked = parsed.select("conv_id", "turn", F.explode("quoted").alias("passage"))
    # Sorted by turn, each quote follows all that was said before it.
    said = parsed.select("conv_id", "turn", F.explode("said").alias("passage"), F.col("turn").alias("source"))
    met = said.unionByName(asked.withColumn("source", F.lit(None).cast(kinds[turn_col])))
    before = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    links = (met.withColumn("latest", F.max("source").over(before)).where("source is null and latest is not null")
             .groupBy("conv_id", "turn").agg(F.max("latest").alias("reply_to")))

    # Each round doubles the length of the chain that a message knows. Chains that
    # have reached their start are only looked up from then on.
    chains = links.select("conv_id", "turn", F.col("reply_to").alias("top"), F.lit(1).alias("steps"), F.lit(False).alias("done")).checkpoint()
    while not chains.where("not done").isEmpty():
        above = chains.select("conv_id", F.col("turn").alias("top"), F.col("top").alias("higher"), F.col("steps").alias("more"),
                              F.col("done").alias("ended"))
        longer = chains.where("not done").join(above, ["conv_id", "top"], "left").select(
            "conv_id", "turn", F.coalesce("higher", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("ended", F.lit(True)).alias("done"))
        chains = chains.where("done").unionByName(longer).checkpoint()
    chains = chains.drop("done")
    return (parsed.drop("said", "quoted").join(links, ["conv_id", "turn"], "left").join(chains, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "text", "reply_to", F.coalesce("top", "turn").alias("thread"),
                    F.coalesce("steps", F.lit(0)).alias("depth")))
