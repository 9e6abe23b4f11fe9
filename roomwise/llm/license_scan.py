"""License notices in documents: phrase places, and an exact containment join with notice templates."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import text_slices, utf8_texts

# Phrases whose places are counted, and the license each one names.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common license notices, by license.
TEMPLATES = (
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "Licensed under CC BY-NC 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
# Share of a template's different words that a block of text must hold.
CONTAINMENT = 0.9
# A block of text may have this many times the words of its template: room for a name or a year, not for other sentences.
ROOM = 1.2
# A text is searched in spans of this many words that overlap by half, so every block lies whole in one of them.
SPAN_WORDS = 128

# Upper-case ASCII letters become lower-case; other ASCII characters that are no
# letters or digits separate words.
_FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
_PHRASE = re.compile(b"(?<![^ ])(?=(" + b"|".join(p.encode() for p in PHRASES) + b")(?![^ ]))")

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
          "matches array<struct<label:string,first_word:long,containment:double>>")


def template_words(text: str) -> frozenset[bytes]:
    return frozenset(text.encode().translate(_FOLD).split())


class TemplateIndex:
    """Templates by their rarest words, for an exact containment join.

    Words are ordered by how often the corpus has them, rarest first.  A text
    that holds the needed share of a template must hold one of its first words,
    because too few words come after them.
    """

    def __init__(self, frequency: dict[bytes, int], templates=TEMPLATES, containment: float = CONTAINMENT):
        words = sorted({w for _, t in templates for w in template_words(t)}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(words)}
        self.templates = []
        self.prefixes = defaultdict(list)
        for label, text in templates:
            ranks = sorted(self.rank[w] for w in template_words(text))
            need = math.ceil(containment * len(ranks) - 1e-9)
            for place in range(len(ranks) - need + 1):
                self.prefixes[words[ranks[place]]].append((len(self.templates), place))
            size = len(text.encode().translate(_FOLD).split())
            self.templates.append((label, frozenset(ranks), need, math.ceil(ROOM * size)))

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Number and shared words of every template of which the words hold enough, wherever they stand."""
        if self.prefixes.keys().isdisjoint(words):
            return
        held = sorted({self.rank[w] for w in words if w in self.rank})
        place_in_span = {r: i for i, r in enumerate(held)}
        tried = set()
        for word in sorted(self.prefixes.keys() & set(words)):
            for template, place in self.prefixes[word]:
                _, ranks, need, _ = self.templates[template]
                # Length filter, then positional filter: no more words can be
                # shared than remain in either order before and after this one.
                at = place_in_span[self.rank[word]]
                most = min(place, at) + 1 + min(len(ranks) - place - 1, len(held) - at - 1)
                if template in tried or len(held) < need or most < need:
                    continue
                tried.add(template)
                shared = len(ranks.intersection(held))
                if shared >= need:
                    yield template, shared

    def blocks(self, words: list[bytes]) -> Iterator[tuple[str, int, float]]:
        """Label, first word and containment of the best block for every template that one meets.

        A block has at most ``ROOM`` times the template's words, so the words of a notice
        must stand together.
        """
        for template, _ in self.candidates(words):
            label, ranks, need, size = self.templates[template]
            places = [(i, self.rank[w]) for i, w in enumerate(words) if self.rank.get(w) in ranks]
            inside, first, best = Counter(), 0, (0, 0)
            for i, rank in places:
                inside[rank] += 1
                while i - places[first][0] >= size:
                    inside[places[first][1]] -= 1
                    if not inside[places[first][1]]:
                        del inside[places[first][1]]
                    first += 1
                best = max(best, (len(inside), -places[first][0]))
            if best[0] >= need:
                yield label, -best[1], best[0] / len(ranks)


def scan(text: bytes, index: TemplateIndex) -> tuple:
    """Word count, phrase places and template matches of one UTF-8 text."""
    folded = text.translate(_FOLD)
    words = folded.split()
    places, labels = [], set()
    if b"license" in folded:
        joined = b" ".join(words)
        last, at = 0, 0
        for found in _PHRASE.finditer(joined):
            at += joined.count(b" ", last, found.start())
            last = found.start()
            places.append(at)
            labels.add(PHRASES[found[1].decode()])
    matches = set()
    if not index.prefixes.keys().isdisjoint(words):
        # Spans run on over line ends, because notices are wrapped.
        for at in range(0, max(1, len(words) - SPAN_WORDS // 2), SPAN_WORDS // 2):
            matches |= {(label, at + first, share) for label, first, share in index.blocks(words[at:at + SPAN_WORDS])}
    return (len(words), len(places), places[0] if places else None, places[-1] if places else None, sorted(labels),
            [dict(zip(("label", "first_word", "containment"), m)) for m in sorted(matches)])


def template_word_counts(documents: DataFrame) -> dict[bytes, int]:
    """How often all documents use each template word; at most one row per template word reaches the driver."""
    wanted = frozenset(w for _, t in TEMPLATES for w in template_words(t))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for part in text_slices(batches, text=0):
            for text in utf8_texts(part.column(0)):
                total.update(filter(wanted.__contains__, text.translate(_FOLD).split()))
        yield pa.record_batch([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                              ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def license_scan(documents: DataFrame) -> DataFrame:
    """Find license phrases and notices in every document.

    Takes ``doc_id`` and ``text``.  Returns per document: ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``, the number and the first and last place of the
    phrases in ``PHRASES`` (places are word positions from 0, null if none);
    ``base_labels``; and ``matches``, the blocks of text that hold at least
    ``CONTAINMENT`` of a template's different words and are little longer than it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A null or empty text has no words and no matches; repeated rows
    stay repeated; an empty table gives no rows.
    """
    index = TemplateIndex(template_word_counts(documents))
    schema = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
                        ("matches", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                        ("containment", pa.float64())])))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            columns = zip(*(scan(t, index) for t in utf8_texts(part.column(1))))
            yield pa.record_batch([part.column(0), *(pa.array(c, f.type) for c, f in zip(columns, schema))],
                                  ["doc_id", *schema.names])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, RESULT)
