"""Stretches of a text that repeat with a period, found while reading its words once.

A run is a stretch of at least ``LEAST_WORDS`` words that holds its smallest period twice or
more and that neither neighbouring word extends. Reading from left to right, every word is
compared with the words that lie an active lag before it: each match lengthens the lag's
diagonal, and a diagonal that ends is a run.

Only diagonals that become runs are ever started. A run of period ``d`` matches itself over
``d`` words, so the last ``size`` words (``size`` <= ``d`` < 2 ``size``) have an earlier
occurrence ``d`` words before; the sizes double, so a text of n words takes log n passes over
hashes, and texts without such occurrences are never read word by word. Multiples of a smaller
period follow from it and are not started. Hashes only suggest diagonals: the words decide.

A null text is an empty text. Words are cut by space, tab and line breaks alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.words import joined_hashes, sequence_hashes

LEAST_WORDS = 12
_LEAST_MATCH = LEAST_WORDS // 2
RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,n_words:bigint,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _begins(ids: np.ndarray, hashes: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(first matching word, lag) of the diagonals whose lag belongs to ``size``."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    gaps = np.where(ranked[1:] == ranked[:-1], np.diff(order), len(ids))
    at = np.flatnonzero(gaps < 2 * size) + 1
    if not len(at):
        return
    gaps = np.concatenate([[len(ids)], gaps])
    # Where the series of equally distant occurrences begins that ends with each one.
    steady = np.concatenate([[0], np.where(gaps[1:] == gaps[:-1], 0, np.arange(1, len(gaps)))])
    series = np.maximum.accumulate(steady)
    before, first = at - 1, True
    while len(at):
        start, earlier = order[at], order[before]
        lag = start - earlier
        near = (ranked[at] == ranked[before]) & (lag < 2 * size)
        at, before, start, earlier, lag = (a[near] for a in (at, before, start, earlier, lag))
        need = np.maximum(LEAST_WORDS - lag, lag)
        fits = (start + need <= len(ids)) & ((lag >= size) | (size == _LEAST_MATCH))
        fits &= (earlier == 0) | (ids[start - 1] != ids[earlier - 1])
        start, lag, need = start[fits], lag[fits], need[fits]
        last = start + need - size
        whole = hashes[last] == hashes[last - lag]
        yield from zip(start[whole].tolist(), lag[whole].tolist(), strict=True)
        before = (series[at] - 2) if first else before - 1
        first = False
        at, before = at[before >= 0], before[before >= 0]


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence of word numbers, in order."""
    begins, size = defaultdict(set), _LEAST_MATCH
    if len(ids) < LEAST_WORDS:
        return []
    hashes = sequence_hashes(ids.astype(np.uint64), size)
    while 2 * size <= len(ids):
        for start, lag in _begins(ids, hashes, size):
            begins[start].add(lag)
        hashes = joined_hashes(hashes[:-size], hashes[size:])
        size *= 2
    if not begins:
        return []
    found, active, words = [], {}, [*ids.tolist(), -1]
    ahead = sorted(begins, reverse=True)
    at = ahead[-1]
    while active or ahead:
        if not active:
            at = ahead[-1]
        if ahead and ahead[-1] == at:
            for lag in begins[ahead.pop()]:
                active.setdefault(lag, at)
        word = words[at]
        ended = [lag for lag in active if words[at - lag] != word]
        if ended:
            known = set()
            for lag in sorted(ended):
                start = active.pop(lag) - lag
                if start not in known and at - start >= max(LEAST_WORDS, 2 * lag):
                    known.add(start)
                    found.append((start, at - start, lag))
        at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(text: str) -> tuple[list[tuple[int, int, int]], int, str]:
    """Runs, number of words, and the words outside what runs repeat."""
    words = text.encode().split()  # of bytes, only ASCII white space splits
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    runs = find_runs(ids)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, len(ids), b" ".join(words).decode()


def periodic_runs(text: Column | str) -> Column:
    """Struct of the text's runs, its number of words, and the text with each run kept once."""

    @F.arrow_udf(RUNS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, sizes, kept = [], [], []
            for text in texts:
                spans, size, rest = _collapsed(text.as_py() or "")
                runs.append([dict(zip(("start", "length", "period"), s, strict=True)) for s in spans])
                sizes.append(size)
                kept.append(rest)
            yield pa.StructArray.from_arrays(
                [pa.array(runs, pa.list_(_RUN)), pa.array(sizes, pa.int64()), pa.array(kept, pa.string())],
                ["runs", "n_words", "collapsed"])

    return found(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the longest one, and digests of runs and rest.

    The longest run is that with the smallest start, then period, among equals; its columns are
    null where a text has no run.
    """
    lines = F.transform("found.runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    ranked = F.transform("found.runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    longest = F.array_max(ranked)
    return (docs.select("doc_id", periodic_runs("text").alias("found"))
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"),
                    longest.alias("longest"), lines.alias("lines"), "found.collapsed")
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("lines", lambda x: F.concat(x, F.lit("\n"))), "")
                           .cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
