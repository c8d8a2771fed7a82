"""License notices in texts: exact phrases, and short notices with a few edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.store import read
from fareflow.llm.text import utf8

# Phrases that count wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices searched with edits, as lower-case words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license version 3": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "licensed under the gnu affero general public license": "agpl",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable": "zlib",
    "distributed under the boost software license version 1 0": "bsl-1.0",
    "subject to the terms of the common development and distribution license": "cddl",
    "made available under the terms of the eclipse public license": "epl",
    "this font software is licensed under the sil open font license version 1 1": "ofl-1.1",
    "licensed under the european union public licence": "eupl",
    "has waived all copyright and related or neighboring rights to this work": "cc0-1.0",
}
LETTERS_PER_EDIT = 12

# Bytes of words in lower case: digits, a-z and all of UTF-8's bytes from 80 on.
WORD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
             for c in range(256))
HIT = "struct<label:string,fuzzy:boolean,word:long,words:int,edits:int,score:double>"


@lru_cache(maxsize=4)
def _search(notices: tuple[tuple[str, str], ...], letters_per_edit: int):
    """The automaton of exact seeds, and each notice's pattern, edits and label.

    A notice with at most k edits keeps one of k + 1 parts unchanged.
    """
    import ahocorasick
    import regex

    seeds: dict[str, list[tuple[int, int]]] = {}
    patterns = []
    for n, (notice, label) in enumerate(notices):
        edits = len(notice) // letters_per_edit
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            seeds.setdefault(notice[a:b], []).append((n, a))
        patterns.append((regex.compile(f"(?b)(?:{regex.escape(notice, special_only=True)}){{e<={edits}}}"),
                         len(notice), edits, label))
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(seed, (len(seed), places))
    automaton.make_automaton()
    return automaton, patterns


def word_gaps(text: str) -> np.ndarray:
    """Where the spaces of ``text`` stand, so that a place's word is found by binary search."""
    return np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)


def phrase_hits(text: str, gaps: np.ndarray) -> Iterator[tuple]:
    """Every place of a phrase in ``text``, words between single spaces and at both ends."""
    for phrase, label in PHRASES.items():
        places, at = [], text.find(f" {phrase} ")
        while at >= 0:
            places.append(at)
            at = text.find(f" {phrase} ", at + 1)
        for word in np.searchsorted(gaps, places).tolist():
            yield label, False, word, phrase.count(" ") + 1, 0, 1.0


def notice_hits(text: str, gaps: np.ndarray, notices: dict[str, str], letters_per_edit: int) -> Iterator[tuple]:
    """Best match of each notice around its seeds, one for each stretch of text."""
    automaton, patterns = _search(tuple(notices.items()), letters_per_edit)
    windows: dict[int, list[list[int]]] = {}
    for end, (size, places) in automaton.iter(text):
        for n, offset in places:
            _, length, edits, _ = patterns[n]
            start = max(0, end + 1 - size - offset - edits)
            stop = start + length + 2 * edits + 1
            own = windows.setdefault(n, [])
            if own and start <= own[-1][1]:
                own[-1][1] = max(own[-1][1], stop)
            else:
                own.append([start, stop])
    for n, own in windows.items():
        pattern, length, _, label = patterns[n]
        for start, stop in own:
            for m in pattern.finditer(text, start, min(stop, len(text))):
                edits = sum(m.fuzzy_counts)
                first = int(np.searchsorted(gaps, m.start() + 1)) - (text[m.start()] != " " if m.end() > m.start() else 0)
                yield label, True, max(0, first), len(m.group().split()), edits, 1 - edits / length


def notices_in(docs: DataFrame, notices: dict[str, str] | None = None,
               letters_per_edit: int = LETTERS_PER_EDIT) -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits`` of every row.

    A hit has its label, first word (from 0), number of words, edits and
    score (1 less the share of edited letters).  Phrases of ``PHRASES`` match
    exactly; ``notices`` with up to one edit per ``letters_per_edit`` letters.
    Null and empty texts have no words and no hits.
    """
    known = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("label", "fuzzy", "word", "words", "edits", "score")
        kind = pa.list_(pa.struct([("label", pa.string()), ("fuzzy", pa.bool_()), ("word", pa.int64()),
                                   ("words", pa.int32()), ("edits", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            sizes, hits = [], []
            for raw in utf8(batch.column("text")):
                words = raw.translate(WORD).split()
                text = f" {b' '.join(words).decode()} "
                gaps = word_gaps(text)
                sizes.append(len(words))
                hits.append([dict(zip(names, h)) for h in
                             (*phrase_hits(text, gaps), *notice_hits(text, gaps, known, letters_per_edit))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(hits, kind)],
                ["doc_id", "n_words", "hits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_words long, hits array<{HIT}>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all ``documents``, with the places of exact phrases."""
    exact = F.filter("hits", lambda h: ~h["fuzzy"])
    places = F.transform(exact, lambda h: h["word"])

    def names(hits):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")

    return notices_in(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        names(exact).alias("base_labels"), names(F.col("hits")).alias("labels"),
        F.coalesce(F.array_max(F.transform("hits", lambda h: h["score"])), F.lit(0.0)).alias("score"))
