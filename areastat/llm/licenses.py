"""License scans over a positional index of rare words.

The index holds, for each word of the known license notices but the most common
ones, the notices and places where it stands. Every text looks up all its
license words, so that no notice takes another one's place. Words that agree on
where a notice would start support it together, each by its inverse document
frequency in the corpus; a notice counts when enough of its weight is in place
and its key phrase is there.

All work is in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.session import shared_folder

#: Label, notice and the key phrase that it can't lack. The notices are sentences that
#: stand in the usual file headers and license texts.
NOTICES = (
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
     "agreed to in writing"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
     "endorse or promote products"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial 4"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "without fee"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
     "must not be misrepresented"),
)
#: Label and words of the phrases that make a label on their own.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Too common to tell anything about a license.
STOP_WORDS = {"a", "an", "and", "any", "are", "as", "be", "for", "from", "in", "into", "is", "it", "its", "may", "must", "name", "names",
              "not", "of", "on", "or", "that", "the", "this", "to", "under", "use", "used", "with", "you"}
NEEDED = 0.6
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """ASCII letters and digits and everything beyond ASCII, lower-cased."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def phrase_starts(phrase: str) -> Column:
    """Where the words of ``phrase`` stand consecutively in ``words``; the
    places of its last word are in ``hits``."""
    *rest, last = phrase.split()
    ends = F.filter("hits", lambda hit: (hit["word"] == last) & _preceded(hit["place"], rest))
    return F.transform(ends, lambda hit: hit["place"] - len(rest))


def _preceded(place: Column, rest: list[str]) -> Column:
    found = F.lit(True)
    for back, word in enumerate(reversed(rest), 1):
        found = found & F.coalesce(F.get("words", place - back) == word, F.lit(False))
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every text, one row per input row.

    Returns ``doc_id``, ``n_words``, ``places`` (where one of PHRASES starts, in
    words from 0), ``phrase_labels``, ``labels`` (these and the notices'; both
    sorted) and ``score``, the greatest share of a notice's weight found in
    place. A null or empty text has no words and no labels.
    """
    shared_folder(docs.sparkSession)
    indexed = sorted({w for _, notice, _ in NOTICES for w in notice.split()} - STOP_WORDS)
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    hits = split.withColumn("hits", F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("place")))),
        lambda hit: hit.isNotNull()))
    phrases = sorted({phrase for _, _, phrase in NOTICES} | {phrase for _, phrase in PHRASES})
    read = hits.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"), "hits",
        *(phrase_starts(phrase).alias(phrase.replace(" ", "_")) for phrase in phrases)).checkpoint()

    # The weight of a word falls with the number of texts that have it.
    documents = read.count()
    counted = read.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect()
    texts_with = {r["word"]: r["count"] for r in counted}
    weight = {w: math.log((documents + 1) / (texts_with.get(w, 0) + 0.5)) for w in indexed}
    postings = [(w, number, place, weight[w] / sum(weight[v] for v in notice.split() if v in weight))
                for number, (_, notice, _) in enumerate(NOTICES) for place, w in enumerate(notice.split()) if w in weight]
    postings = docs.sparkSession.createDataFrame(postings, "word string, notice int, offset int, share double")

    looked_up = (read.select("row", F.explode("hits").alias("hit"))
                 .select("row", "hit.word", "hit.place").join(F.broadcast(postings), "word"))
    placed = (looked_up.groupBy("row", "notice", (F.col("place") - F.col("offset")).alias("start"))
              .agg(F.sum("share").alias("share")).groupBy("row")
              .agg(F.max("share").alias("score"), F.collect_set(F.when(F.col("share") >= NEEDED, F.col("notice"))).alias("notices")))

    label_if = lambda label, there: F.when(there, F.lit(label))
    distinct = lambda *labels: F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
    has = lambda phrase: F.size(phrase.replace(" ", "_")) > 0
    by_phrase = [label_if(label, has(phrase)) for label, phrase in PHRASES]
    by_notice = [label_if(label, F.coalesce(F.array_contains("notices", number), F.lit(False)) & has(phrase))
                 for number, (label, _, phrase) in enumerate(NOTICES)]
    return read.join(placed, "row", "left").select(
        "doc_id", "n_words", F.array_sort(F.concat(*(F.col(p.replace(" ", "_")) for _, p in PHRASES))).alias("places"),
        distinct(*by_phrase).alias("phrase_labels"), distinct(*by_phrase, *by_notice).alias("labels"),
        F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
