"""License notices in texts: an exact set-similarity join against short templates.

A template is found in a text when some block of consecutive words, at most a quarter longer
than the template, holds at least ``threshold`` of the template's distinct words. Every such
block is returned: for each last word the longest one, from template word to template word. Two
filters keep this exact and cheap. Template words are ordered by how often they occur in all
documents, rarest first. Prefix: a block that lacks few enough words must hold one of the
template's first words in that order, so only the places of those are looked at. Length: no
block is longer than its template allows.

Phrases are templates whose words must also stand consecutively. Null and empty texts have
no words and no labels.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.words import plain_words

# Phrases that name a license, with the label of each.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Opening words of common license notices, with the label of each.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", "mit"),
    ("licensed under the apache license you may not use this file except in compliance with "
     "the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms "
     "of the gnu general public license", "gpl"),
    ("this work is licensed under the gnu general public license", "gpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution noncommercial license",
     "cc-by-nc"),
)
LONGEST_BLOCK = 1.25  # words of a block for each word of its template

RESULT = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
          "base_labels:array<string>,labels:array<string>,score:double,"
          "blocks:array<struct<start:bigint,end:bigint,label:string,share:double>>>")


def _template_words(templates) -> set[bytes]:
    return {word for text, _ in templates for word in plain_words(text)}


def word_counts(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of a bounded set of words occurs in all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(words.__contains__, plain_words(text.as_py() or "")))
        yield pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.binary()),
                                          "n": pa.array(total.values(), pa.int64())})

    rows = (docs.select("text").mapInArrow(counted, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(row["word"]): row["n"] for row in rows}


class Templates:
    """An index from each template's rarest words to the template."""

    def __init__(self, counts: dict[bytes, int], phrases=PHRASES, notices=NOTICES,
                 threshold: float = 0.8):
        self.threshold = threshold
        rarest = lambda words: sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        self.phrases: dict[bytes, list] = defaultdict(list)
        for text, label in phrases:
            words = plain_words(text)
            word = rarest(words)[0]  # a whole phrase lacks no word: the prefix is one word
            self.phrases[word].append((words.index(word), words, label))
        self.notices: dict[bytes, list] = defaultdict(list)
        for text, label in notices:
            words = plain_words(text)
            order = rarest(words)
            needed = math.ceil(threshold * len(order) - 1e-9)
            reach = math.floor(LONGEST_BLOCK * len(words))
            for word in order[:len(order) - needed + 1]:
                self.notices[word].append((frozenset(order), reach, label))
        self.first = self.phrases.keys() | self.notices.keys()

    def contained(self, words: list[bytes], places: list[int], template: frozenset,
                  reach: int) -> Iterator[tuple[int, int, float]]:
        """Start, end and share of the template of each block that holds one of ``places``."""
        held: deque = deque()  # places of template words in the block
        count: Counter = Counter()
        done = 0
        for at, following in zip(places, [*places[1:], len(words)]):
            # Blocks that end before the next place; those after it are told there.
            for end in range(max(done, at - reach + 1), min(following, at + reach)):
                if words[end] in template:
                    held.append(end)
                    count[words[end]] += 1
                while held and held[0] <= end - reach:
                    word = words[held.popleft()]
                    count[word] -= 1
                    if not count[word]:
                        del count[word]
                if end >= at and words[end] in template:
                    yield held[0], end + 1, len(count) / len(template)
                done = end + 1

    def scan(self, text: str) -> dict:
        words = plain_words(text)
        places, base, blocks, score = [], set(), [], 0.0
        near: dict[tuple, list[int]] = defaultdict(list)
        for at in [i for i, word in enumerate(words) if word in self.first]:
            for offset, phrase, label in self.phrases.get(words[at], ()):
                start = at - offset
                if start >= 0 and words[start:start + len(phrase)] == phrase:
                    places.append(start)
                    base.add(label)
                    blocks.append((start, start + len(phrase), label, 1.0))
                    score = 1.0
            for notice in self.notices.get(words[at], ()):
                near[notice].append(at)
        for (template, reach, label), found in near.items():
            for start, end, share in self.contained(words, found, template, reach):
                score = max(score, share)
                if share >= self.threshold:
                    blocks.append((start, end, label, share))
        return {"n_words": len(words), "n_base": len(places),
                "first_word": min(places, default=None), "last_word": max(places, default=None),
                "base_labels": sorted(base), "labels": sorted({label for _, _, label, _ in blocks}),
                "score": score, "blocks": [dict(zip(("start", "end", "label", "share"), b))
                                           for b in sorted(blocks)]}


def licenses(text: Column | str, templates: Templates) -> Column:
    """Column function: phrases, labels, the best containment and all matching blocks of each text."""

    @F.arrow_udf(RESULT)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = pa.list_(pa.string())
        block = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                           ("share", pa.float64())])
        kind = pa.struct([*((n, pa.int64()) for n in ("n_words", "n_base", "first_word",
                                                      "last_word")),
                          ("base_labels", strings), ("labels", strings),
                          ("score", pa.float64()), ("blocks", pa.list_(block))])
        for texts in batches:
            yield pa.array([templates.scan(t.as_py() or "") for t in texts], kind)

    return found(text)


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES,
                  threshold: float = 0.8) -> DataFrame:
    """License labels of every document's whole text."""
    counts = word_counts(docs, _template_words((*phrases, *notices)))
    found = docs.select("doc_id", licenses("text", Templates(counts, phrases, notices, threshold))
                        .alias("found")).select("doc_id", "found.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
