"""Toxicity scores from a weighted lexicon, matched with an Aho-Corasick automaton.

Look-alike letters, digit substitutions and case are folded first. The lexicon holds words
and word beginnings that are far more frequent in documents labelled toxic, weighted by
their log odds. A text's density is the weight of its matches over its words (plus a
constant, so that one match in a short text isn't decisive); a logistic curve fitted on the
sample turns it into a score. Matches inside exception phrases don't count.

Null, empty and wordless texts have density 0 and get the curve's value there.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.samples import labelled_sample, remainder

# Digits and signs written for letters, then Cyrillic and Greek look-alikes of Latin letters.
FOLDED = str.maketrans(
    "013457@$" "авеіјкмнорсѕтух" "αεικνορτυχ",
    "oieastas" "abeijkmhopcstyx" "aeiknoptux",
    "­​‌‍⁠﻿")  # characters without width go
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown")

BEGINNINGS = range(4, 10)  # lengths of word beginnings that may enter the lexicon
EXTRA_WORDS = 20           # added to each text's word count
_WORDS = re.compile(r"[^\W\d_]+")


def folded_words(text: str) -> list[str]:
    return _WORDS.findall(text.lower().translate(FOLDED))


def _entries(word: str) -> set[str]:
    """What a word can match: its beginnings, and itself with an end mark."""
    return {f" {word[:n]}" for n in BEGINNINGS if n <= len(word)} | {f" {word} "}


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    middle: float = 5.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (weight, len(entry)))
        for phrase in self.exceptions:
            found.add_word(entry := f" {' '.join(folded_words(phrase))} ", (None, len(entry)))
        found.make_automaton()
        return found

    def density(self, text: str, automaton: ahocorasick.Automaton) -> float:
        words = folded_words(text)
        best: dict[int, float] = {}
        excepted: list[tuple[int, int]] = []
        if len(automaton):
            for end, (weight, size) in automaton.iter(f" {' '.join(words)} "):
                start = end + 1 - size
                if weight is None:
                    excepted.append((start, end))
                else:
                    best[start] = max(weight, best.get(start, 0.0))
        for start, end in excepted:
            for at in range(start, end):
                best.pop(at, None)
        return 100 * sum(best.values()) / (len(words) + EXTRA_WORDS)

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(min(700.0, self.slope * (self.middle - density))))


def fit_lexicon(sample: Iterable[tuple[int, str]], exceptions: tuple[str, ...] = EXCEPTIONS,
                ) -> Lexicon:
    """Weights and score curve from (label, text) rows, label 1 being toxic.

    With only one label in the sample the lexicon is empty and every score is 0.
    """
    rows = list(sample)
    texts, seen = Counter(bool(label) for label, _ in rows), {True: Counter(), False: Counter()}
    for label, text in rows:
        seen[bool(label)].update(set().union(*map(_entries, set(folded_words(text)))))
    if len(texts) < 2:
        return Lexicon({}, exceptions, 1.0, 1000.0)
    weights = {}
    for entry, toxic in seen[True].items():
        clean = seen[False][entry]
        odds = math.log((toxic + .5) / (texts[True] + 1) * (texts[False] + 1) / (clean + .5))
        if toxic >= 3 and odds > 1.5 and odds > 3.5 * math.sqrt(1 / (toxic + .5) + 1 / (clean + .5)):
            weights[entry] = odds
    lexicon = Lexicon(weights, exceptions)
    automaton = lexicon.automaton()
    density = np.array([lexicon.density(text, automaton) for _, text in rows])
    toxic = np.array([bool(label) for label, _ in rows])
    # The middle makes the fewest errors, halfway in the widest such gap.
    cuts = np.unique(density)
    wrong = (np.searchsorted(np.sort(density[toxic]), cuts, "right")
             + (~toxic).sum() - np.searchsorted(np.sort(density[~toxic]), cuts, "right"))
    upper = np.append(cuts[1:], cuts[-1] + 1)
    width = np.where(wrong == wrong.min(), upper - cuts, -1)
    lexicon.middle = float(cuts[width.argmax()] + upper[width.argmax()]) / 2
    return lexicon


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Column function: the score of each text, from 0 to 1."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pa.array((lexicon.score(lexicon.density(t.as_py() or "", automaton))
                            for t in texts), pa.float64())

    return scored(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5,
                   per_label: int = 2000) -> DataFrame:
    """Score every document with a lexicon learned outside the held-out fold 0.

    ``per_label`` bounds the sample: at most so many documents of each label are read for
    fitting. ``labels`` has ``doc_id`` and ``toxic``.
    """
    known = (labels.where(remainder("doc_id", folds) != 0)
             .select("doc_id", F.col("toxic").alias("label")))
    lexicon = fit_lexicon(labelled_sample(docs, known, per_label))
    return (docs.select("doc_id", (remainder("doc_id", folds) == 0).alias("held_out"),
                        toxicity("text", lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
