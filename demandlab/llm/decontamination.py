"""Benchmark items hidden in documents: containment search with size-partitioned MinHash.

An item leaks into a document when the document holds at least ``threshold`` of the item's
shingles (five consecutive words; a shorter item is one shingle). Containment is measured
against the short item, so a long document hides nothing.

Each item is sketched by the shingles with the smallest hash values. How many are kept
depends on the size partition the item falls into: one more than the most shingles that a
leaked item of that partition may lack, so every leak shares a sketch entry. Documents look
up their shingles in the sketches and count exact containment for the items they hit.

Only words of the items matter: a shingle with any other word can't match. Items are sent to
the executors in blocks of at most ``block_bytes`` of text; each block is one pass over the
documents, so any number of items can be searched.

Null and wordless texts and items match nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.words import plain_words

SHINGLE_WORDS = 5
LEAST_WORDS = 3      # of an item that can leak
MATCHES = "array<struct<item_id:bigint,containment:double>>"


def _shingles(words: list, size: int) -> list[tuple]:
    return list(zip(*(words[i:] for i in range(size)), strict=False))


class Sketches:
    """Shingles of a block of items, and the sketch entries that lead to them."""

    def __init__(self, items: Iterable[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.ids: dict[bytes, int] = {}
        self.shingles: dict[int, set[tuple]] = {}
        self.entries: dict[int, dict[tuple, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in plain_words(text.lower())]
            if not words:
                continue
            size = min(SHINGLE_WORDS, len(words))
            found = self.shingles[item] = set(_shingles(words, size))
            partition = 1 << (len(found) - 1).bit_length()  # sizes up to this power of two
            lacking = math.floor((1 - threshold) * partition + 1e-9)
            for shingle in sorted(found, key=self._hash)[:lacking + 1]:
                self.entries[size][shingle].append(item)
        self.entries = {size: dict(entries) for size, entries in self.entries.items()}

    @staticmethod
    def _hash(shingle: tuple) -> bytes:
        return hashlib.blake2b(repr(shingle).encode(), digest_size=8).digest()

    def matches(self, text: str) -> list[tuple[int, float]]:
        """(item, containment) of every item that leaks into the text."""
        words = list(map(self.ids.get, plain_words(text.lower())))
        found = []
        for size, entries in self.entries.items():
            held = set(_shingles(words, size))
            hit = {item for shingle in held & entries.keys() for item in entries[shingle]}
            for item in hit:
                share = len(self.shingles[item] & held) / len(self.shingles[item])
                if share >= self.threshold:
                    found.append((item, share))
        return sorted(found)


def leaked_items(text: Column | str, sketches) -> Column:
    """Items that leak into each text; ``sketches`` is a broadcast of one block."""

    @F.arrow_udf(MATCHES)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block: Sketches = sketches.value
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        for texts in batches:
            yield pa.array([[{"item_id": i, "containment": c}
                             for i, c in block.matches(t.as_py() or "")] for t in texts], kind)

    return found(text)


def item_blocks(items: DataFrame, threshold: float, block_bytes: int) -> Iterator[Sketches]:
    """Sketches of the items, a block of bounded size at a time.

    Items of fewer than ``LEAST_WORDS`` words are left out: they stand in texts by chance.
    """
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    sizes = (items.where("text is not null and item_id is not null").where(words >= LEAST_WORDS)
             .select("item_id", "text", F.octet_length("text").alias("size"))
             .groupBy("text").agg(F.min("item_id").alias("item_id"), F.max("size").alias("size")))
    block, held = [], 0
    for row in sizes.orderBy("item_id").toLocalIterator():
        if block and held + row["size"] > block_bytes:
            yield Sketches(block, threshold)
            block, held = [], 0
        block.append((row["item_id"], row["text"]))
        held += row["size"]
    yield Sketches(block, threshold)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8,
               block_bytes: int = 8_000_000) -> DataFrame:
    """One row for each document and item that leaks into it: doc_id, item_id, containment.

    Of items with equal texts, the one with the smallest id stands for all.
    """
    context = docs.sparkSession.sparkContext
    passes = [docs.select("doc_id", F.explode(leaked_items("text", context.broadcast(block)))
                          .alias("leak")).select("doc_id", "leak.item_id", "leak.containment")
              for block in item_blocks(items, threshold, block_bytes)]
    return reduce(DataFrame.unionByName, passes)


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = 0.8,
                block_bytes: int = 8_000_000) -> DataFrame:
    """The documents into which no item leaks, with all their columns."""
    context = docs.sparkSession.sparkContext
    for block in item_blocks(items, threshold, block_bytes):
        docs = docs.where(F.size(leaked_items("text", context.broadcast(block))) == 0)
    return docs
