"""Removes passages that stand more than once in a corpus, every occurrence of them.

A window is ``size`` consecutive words of one document. Every word goes that a window covers
whose words also start anywhere else, in the same document or another. Windows are judged on the
documents as they came. Null texts have no words; white space is space, tab and line breaks.

1. Texts with exact copies are repeated as a whole; from here on each different text counts once.
2. Every window has an anchor, the eight-word sequence in it with the least hash. A window can
   only repeat if its anchor does, so the other windows are never listed.
3. The remaining windows are counted by content, which partial counts make even however many
   documents share a passage.
4. The windows that most documents share, at most ``reference_windows`` of them whatever the
   corpus, are the reference: one copy of each passage becomes a suffix automaton that every
   executor gets. Documents stream through it, and wherever the words matched so far reach
   ``size``, they go. All other repeated windows return to their documents by a join, in which
   no window can be frequent any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.words import sequence_hashes
from demandlab.session import materialize

WINDOW = 35
ANCHOR_WORDS = 8
REFERENCE_WINDOWS = 1 << 14
_LOW = np.uint64(0xFFFFFFFF)


class SuffixAutomaton:
    """Follows the longest run of words that also stands in one of its passages."""

    def __init__(self, passages: Iterable[list[bytes]]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.shorter = [-1]
        self.length = [0]
        for passage in passages:
            state = 0
            for word in passage:
                state = self._extended(state, word)

    def _state(self, length: int, steps: dict, shorter: int) -> int:
        self.steps.append(steps)
        self.shorter.append(shorter)
        self.length.append(length)
        return len(self.length) - 1

    def _fitting(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is that of ``state`` and the word."""
        known, length = self.steps[state][word], self.length[state] + 1
        if self.length[known] == length:
            return known
        copy = self._state(length, dict(self.steps[known]), self.shorter[known])
        self.shorter[known] = copy
        while state >= 0 and self.steps[state].get(word) == known:
            self.steps[state][word] = copy
            state = self.shorter[state]
        return copy

    def _extended(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._fitting(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            self.shorter[new] = self._fitting(last, word)
        return new

    def spans(self, words: list[bytes], least: int) -> Iterator[tuple[int, int]]:
        """Start and end of the matches of ``least`` words or more, longest ones first seen."""
        steps, state, size = self.steps, 0, 0
        for end, word in enumerate(words, 1):
            following = steps[state].get(word)
            while following is None and state:
                state = self.shorter[state]
                size = self.length[state]
                following = steps[state].get(word)
            if following is not None:
                state, size = following, size + 1
                if size >= least:
                    yield end - size, end


def _words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    words = (text or "").encode().split()  # of bytes, only ASCII white space splits
    return words, pd.util.hash_array(np.array(words, object)) if words else np.zeros(0, np.uint64)


def _anchors(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchor at each place, and the place of every window's anchor."""
    grams = sequence_hashes(hashes, ANCHOR_WORDS)
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    span, length = size - ANCHOR_WORDS + 1, 1
    while 2 * length <= span:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    if span > length:
        least = np.minimum(least[:length - span], least[span - length:])
    return grams.view(np.int64), (least & _LOW).astype(np.int64)


def _list(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = pa.array(np.cumsum([0, *map(len, values)]).astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(
        np.concatenate([np.zeros(0, np.int64), *values]), pa.int64()).cast(kind))


def _found_anchors(text: str, size: int) -> Column:
    """Places of the text's anchors and their hashes; none for a text without a window."""

    @F.arrow_udf("struct<places:array<int>,grams:array<bigint>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            places, grams = [], []
            for text in texts:
                hashes = _words(text.as_py())[1]
                at, all_grams = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if len(hashes) >= size:
                    all_grams, anchors = _anchors(hashes, size)
                    at = np.unique(anchors)
                places.append(at)
                grams.append(all_grams[at])
            yield pa.StructArray.from_arrays(
                [_list(places, pa.int32()), _list(grams, pa.int64())], ["places", "grams"])

    return found(text)


def _candidates(text: str, repeated: str, size: int) -> Column:
    """Windows whose anchors are among the places ``repeated``: start, hash, and a part of the
    anchor's hash, which keeps apart windows whose hashes happen to be equal."""

    @F.arrow_udf("struct<starts:array<int>,windows:array<bigint>,checks:array<int>>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marks in batches:
            starts, windows, checks = [], [], []
            for text, places in zip(texts, marks, strict=True):
                hashes = _words(text.as_py())[1]
                grams, anchors = _anchors(hashes, size)
                kept = np.flatnonzero(np.isin(anchors, places.values.to_numpy()))
                starts.append(kept)
                windows.append(sequence_hashes(hashes, size).view(np.int64)[kept])
                checks.append(grams[anchors[kept]] >> 32)
            yield pa.StructArray.from_arrays(
                [_list(starts, pa.int32()), _list(windows, pa.int64()), _list(checks, pa.int32())],
                ["starts", "windows", "checks"])

    return found(text, repeated)


def _passages(text: str, starts: str, size: int) -> Column:
    """The text's words from each start on, overlapping windows as one passage."""

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            found = []
            for text, at in zip(texts.to_pylist(), places, strict=True):
                words, at = _words(text)[0], np.unique(at.values.to_numpy())
                runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)
                found.append([b" ".join(words[run[0]:run[-1] + size]).decode() for run in runs])
            yield pa.array(found, pa.list_(pa.string()))

    return cut(text, starts)


_AUTOMATA: dict[str, SuffixAutomaton] = {}


def _cut(text: str, copied: str, starts: str, reference, size: int) -> Column:
    """The text without its repeated passages, its number of words and of removed words.

    ``starts`` is null for texts in which nothing but a copy of the whole can repeat.
    """

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        name, passages = reference.value
        if name not in _AUTOMATA:
            _AUTOMATA.clear()
            _AUTOMATA[name] = SuffixAutomaton(p.encode().split() for p in passages)
        for texts, whole, places in batches:
            sizes, removed, kept = [], [], []
            for text, copy, at in zip(texts, whole.to_pylist(), places, strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if copy and len(words) >= size:
                    words = []
                elif at.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    begins = at.values.to_numpy()
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, begins + size, -1)
                    for start, end in _AUTOMATA[name].spans(words, size):
                        edges[start] += 1
                        edges[end] -= 1
                    if edges.any():
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["n_words", "n_removed", "text"])

    return cut(text, copied, starts)


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW,
                           reference_windows: int = REFERENCE_WINDOWS) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining text of every row of ``docs``."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.unhex(F.sha1(
        F.coalesce("text", F.lit("")).cast("binary"))).alias("key"))
    anchors = texts.select("doc_id", "key", _found_anchors("text", size).alias("found"))
    distinct = materialize(
        anchors.where(F.size("found.places") > 0).groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), (F.count("*") > 1).alias("copied"),
             F.any_value("found").alias("found"))
        .withColumn("row", F.monotonically_increasing_id()))

    # Anchors that stand in more than one place, and the windows that have them.
    grams = distinct.select("row", F.explode(F.arrays_zip("found.places", "found.grams")).alias("a")
                            ).select("row", "a.places", "a.grams")
    # Stored, so that Spark sees both sides of the join and can split an anchor of many texts.
    repeated = materialize(grams.groupBy("grams").agg(F.count("*").alias("n")).where("n > 1")
                           .select("grams"))
    marks = (grams.join(repeated, "grams", "left_semi").groupBy("row")
             .agg(F.collect_list("places").alias("places")))
    marked = distinct.select("row", "key", "doc_id", "copied").join(marks, "row")
    same = [texts["key"] == marked["key"], texts["doc_id"].eqNullSafe(marked["doc_id"])]
    candidates = materialize(
        texts.join(marked, same).select("row", marked["key"], "copied",
                                        _candidates("text", "places", size).alias("found"))
        .where(F.size("found.starts") > 0))
    windows = candidates.select("row", "copied", F.explode(F.arrays_zip(
        "found.starts", "found.windows", "found.checks")).alias("w")).select("row", "copied", "w.*")
    identity = ["windows", "checks"]
    counts = materialize(windows.groupBy(identity).agg(F.count("*").alias("n")).where("n > 1"))

    # Fewer than reference_windows windows can stand in so many places each.
    places = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > places // reference_windows
    shared = F.broadcast(counts.where(frequent).select(identity))
    first = (windows.join(shared, identity).groupBy(identity)
             .agg(F.min(F.struct("row", "starts")).alias("at"))
             .groupBy("at.row").agg(F.collect_list("at.starts").alias("starts")))
    sources = F.broadcast(first.join(distinct.select("row", "key", "doc_id"), "row"))
    same = [texts["key"] == sources["key"], texts["doc_id"].eqNullSafe(sources["doc_id"])]
    passages = {p for found in texts.join(sources, same).select(
        _passages("text", "starts", size).alias("p")).collect() for p in found.p}
    reference = spark.sparkContext.broadcast((uuid.uuid4().hex, sorted(passages)))

    rest = (windows.where("not copied").join(shared, identity, "left_anti")
            .join(counts.where(~frequent), identity, "left_semi")
            .groupBy("row").agg(F.collect_list("starts").alias("starts")))
    copied = distinct.where("copied").select("key", "copied", F.lit(None).cast("array<int>").alias("starts"))
    parts = (candidates.where("not copied").select("row", "key").join(rest, "row", "left")
             .select("key", F.lit(False).alias("copied"),
                     F.coalesce("starts", F.array().cast("array<int>")).alias("starts")))
    found = copied.unionByName(parts.dropDuplicates(["key"]))
    return (texts.join(found, "key", "left")
            .select("doc_id", _cut("text", "copied", "starts", reference, size).alias("cut"))
            .select("doc_id", "cut.*"))


def repetition_report(docs: DataFrame, size: int = WINDOW,
                      reference_windows: int = REFERENCE_WINDOWS) -> DataFrame:
    """Words and removed words of every document, and a digest of what remains."""
    return drop_repeated_passages(docs, size, reference_windows).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
