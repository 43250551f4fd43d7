"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

Two documents link when ``100 * shared >= percent * union`` over their distinct n-grams; a text
of fewer words counts as one n-gram, and one without words links with nothing. A group is
everything reachable by links. The result is exact, with no bound on group sizes.

1. Equal sets are one class, found by a 128-bit digest.
2. A set may lack at most ``(100 - percent) %`` of its n-grams in a partner. Sets with more
   n-grams that no other set holds have no partner. A part of all n-grams, chosen by hash and
   larger than the share that may lack (a sixth at 90 %, a third at 80 %), shows that for nearly
   all documents without copies; the rest are counted in full.
3. N-grams are ordered by how many sets hold them, rarest first. Partners share one of the
   first ``lacking + 1`` n-grams in that order, and two of the first ``lacking + 2``. Rare
   n-grams are indexed alone. In short sets frequent ones are indexed as pairs, since a
   frequent n-gram alone says little there; long sets, whose pairs would be many, index them
   alone as well (and short sets of nearly that length do both).
4. In every index entry all sets are first compared with its centre, the one that has the fewest
   n-grams of its own, and groups are formed from the links found. Only sets of different groups
   are compared further. So a large group of copies needs about as many comparisons as it has
   members.
5. A set that is not similar to the centre can only have partners that differ from the centre in
   a common n-gram: if there is none, the centre lies between the two and is nearer to each than
   they are to each other. In entries of frequent n-grams such sets therefore meet by the
   n-grams that they have added to the centre or left out of it, again only the first few.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.components import components
from demandlab.session import materialize

WORDS = 3
PERCENT = 90
RARE = 32      # n-grams held by more sets are frequent
SHORT = 60     # sets below this size pair their frequent n-grams
_REMEMBERED = 300_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        digest = hashlib.blake2b(word, digest_size=8).digest()
        self[word] = value = int.from_bytes(digest, "little")
        return value

    def ngrams(self, text: str, size: int) -> np.ndarray:
        """Sorted distinct hashes of the text's n-grams."""
        words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
        if not words:
            return np.zeros(0, np.int64)
        if len(self) > _REMEMBERED:
            self.clear()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        count = max(1, len(words) - size + 1)
        mixed = np.full(count, min(len(words), size), np.uint64)
        for place in range(min(len(words), size)):
            mixed = (mixed ^ hashes[place:place + count]) * _FACTORS[place % len(_FACTORS)]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed.view(np.int64))


_HASHES = _WordHashes()
PRINT = "struct<n:int,d1:bigint,d2:bigint,some:array<bigint>>"


def _fingerprints(text: Column | str, size: int, percent: int) -> Column:
    """Set size, digest, and the n-grams that take part in the screening."""
    # One n-gram in so many: about 1.7 times as many as a set may lack in a partner.
    screen = max(1, 60 // max(1, 100 - percent))

    @F.arrow_udf(PRINT)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, digests, some = [], [], []
            for text in texts:
                grams = _HASHES.ngrams(text.as_py() or "", size)
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                some.append(grams[grams % screen == 0])
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ends = np.cumsum([0, *map(len, some)])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                     np.concatenate([np.zeros(0, np.int64), *some])))],
                ["n", "d1", "d2", "some"])

    return found(text)


def _all_ngrams(text: Column | str, size: int) -> Column:

    @F.arrow_udf("array<bigint>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_HASHES.ngrams(t.as_py() or "", size) for t in texts],
                           pa.list_(pa.int64()))

    return found(text)


def _lacking(n: Column, percent: int) -> Column:
    """The most n-grams that a set of ``n`` may lack in a partner."""
    return F.floor(n * (100 - percent) / 100 + 1e-9).cast("int")


def _stored(table: DataFrame) -> DataFrame:
    """Store a table, then let Spark delete the shuffle files that led to it.

    Spark deletes them once the driver's garbage collector finds their tables unused. That can
    take half an hour by itself, in which the files of finished steps would pile up.
    """
    table = materialize(table)
    gc.collect()
    table.sparkSession.sparkContext._jvm.System.gc()
    return table


def _screened(prints: DataFrame, percent: int) -> DataFrame:
    """doc_id and size of one document for each set that may have a partner."""
    # An n-gram is single when all documents that hold it have the same set.
    single = (prints.select("d1", F.explode("some").alias("gram")).groupBy("gram")
              .agg(F.min("d1").alias("d1"), F.max("d1").alias("last")).where("d1 = last")
              .groupBy("d1").agg(F.count("*").alias("single")))
    return (prints.where("n > 0").groupBy("d1", "d2")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
             .join(single, "d1", "left")
             .where(F.coalesce("single", F.lit(0)) <= _lacking(F.col("n"), percent))
             .select("doc_id", "n"))


def _ngrams_of(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    return (docs.select("doc_id", "text").join(chosen.hint("shuffle_hash"), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "n", _all_ngrams("text", size).alias("grams")))


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may still have a partner: doc_id, n, own and shared n-grams, rarest first.

    ``own`` counts the n-grams that no other of these sets holds.
    """
    grams = sets.select("doc_id", "n", F.explode("grams").alias("gram"))
    held = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    return (grams.join(held.hint("shuffle_hash"), "gram").groupBy("doc_id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
            .withColumn("own", F.col("n") - F.size("shared"))
            .where(F.col("own") <= _lacking(F.col("n"), percent)))


def _entries(sets: DataFrame, percent: int) -> DataFrame:
    """Index entries of every set: key, doc_id, n, own."""
    lacking, short = _lacking(F.col("n"), percent), F.col("n") < SHORT
    front = lambda more: F.slice("shared", F.lit(1), lacking - F.col("own") + more)
    frequent = lambda s: s["sets"] > RARE
    alone = F.filter(front(F.when(short, 2).otherwise(1)), lambda s: ~frequent(s))
    long = F.when(F.col("n") >= F.floor(F.lit(SHORT * percent / 100)),
                  F.filter(front(1), frequent)).otherwise(F.slice("shared", 1, 0))
    paired = F.when(short, F.filter(front(2), frequent)).otherwise(F.slice("shared", 1, 0))
    pairs = F.flatten(F.transform("paired", lambda a, i: F.transform(
        F.slice("paired", i + 2, F.size("paired")), lambda b: F.xxhash64(a["gram"], b["gram"]))))
    keys = F.concat(F.transform(F.concat(alone, long), lambda s: s["gram"]), pairs)
    return (sets.withColumn("paired", paired)
            .select("doc_id", "n", "own", F.explode(F.array_distinct(keys)).alias("key")))


def _possible(percent: int) -> Column:
    """Whether sets a and b are near enough in size, and share enough at most, to link."""
    most = F.least(F.col("a.n") - F.col("a.own"), F.col("b.n") - F.col("b.own"))
    return (100 + percent) * most >= percent * (F.col("a.n") + F.col("b.n"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really are similar."""
    side = lambda name: sets.select(
        F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"),
        F.transform("shared", lambda s: s["gram"]).alias(f"grams_{name}"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b")))
            .select("a", "b"))


def _differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Where members of an index entry meet: its centre and an n-gram that only one of both holds.

    N-grams that a member has added come first, rarest first, then those it lacks, the most common
    first. Partners differ in at most ``(100 - percent) / percent`` of a set's size, so the first
    common difference is no later than that. What only the centre holds, all others lack; it
    counts as one n-gram at the end.
    """
    loose = members.where("not central").select("centre").distinct()
    grams = F.transform("shared", lambda s: s["gram"])
    own = F.when(F.col("own") > 0, F.array(F.lit(0).cast("long"))).otherwise(F.slice(grams, 1, 0))
    most = F.floor(F.col("a.n") * (100 - percent) / percent + 1e-9).cast("int") - F.col("a.own")
    differ = F.concat(F.array_except("grams", "held"), F.reverse(F.array_except("held", "grams")), "rest")
    return (members.join(loose, "centre", "left_semi")
            .join(sets.select(F.col("doc_id").alias("centre"), grams.alias("held"), own.alias("rest")), "centre")
            .join(sets.select("doc_id", grams.alias("grams")), F.col("a.doc_id") == F.col("doc_id"))
            .withColumns({"lost": F.array_except("held", "grams"), "all": F.size("held")})
            .withColumn("added", F.size("grams") - F.col("all") + F.size("lost"))
            .select(F.col("centre").alias("place"), "a", "group", "central", "all", "added",
                    _marks(F.col("lost")).alias("lost"),
                    F.explode(F.slice(differ, F.lit(1), most + 1)).alias("gram")))


def _marks(grams: Column) -> Column:
    """64 bits that n-grams set by their hash: never more bits than there are n-grams."""
    bit = lambda gram: F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(gram, F.lit(64)).cast("int"))
    return F.aggregate(grams, F.lit(0).cast("long"), lambda marks, gram: marks.bitwiseOR(bit(gram)))


def _room(percent: int, b: str) -> Column:
    """Whether two members can link, by what they lost of the centre's n-grams and added to them.

    What either has lost they can't share; the marks of both tell apart most of it.
    """
    other = lambda name: F.col(b.format(name))
    most = (F.col("all") - F.bit_count(F.col("lost").bitwiseOR(other("lost")))
            + F.least(F.col("added"), other("added")))
    return (100 + percent) * most >= percent * (F.col("a.n") + F.col("b.n"))


def _similar_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every group of similar sets."""
    entries = _entries(sets, percent)
    centres = (entries.groupBy("key")
               .agg(F.count("*").alias("size"), F.min(F.struct("own", "n", "doc_id")).alias("b"))
               .where("size > 1"))
    met = materialize(entries.join(centres, "key").select(
        "key", "size", F.struct("doc_id", "n", "own").alias("a"), "b"))
    ids = [F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")]
    first = materialize(_links(met.where((F.col("a.doc_id") != F.col("b.doc_id"))
                                         & _possible(percent)).select(*ids).distinct(),
                               sets, percent))
    groups = materialize(components(first))
    group = lambda side: groups.select(F.col("node").alias(f"node_{side}"),
                                       F.col("component").alias(f"group_{side}"))
    members = (met.where("size > 2 and a.doc_id <> b.doc_id")
               .join(group("a"), F.col("a.doc_id") == F.col("node_a"), "left")
               .join(group("b"), F.col("b.doc_id") == F.col("node_b"), "left")
               .withColumn("group", F.coalesce("group_a", "a.doc_id"))
               .withColumn("central", F.col("group") == F.coalesce("group_b", "b.doc_id"))
               .select("key", "size", "a", "group", "central", F.col("b.doc_id").alias("centre")))
    frequent = members.where(F.col("size") > RARE).drop("key", "size").distinct()
    met = materialize(
        members.where(F.col("size") <= RARE)
        .select(F.col("key").alias("place"), F.lit(0).cast("long").alias("gram"), "a", "group", "central",
                F.col("a.n").alias("all"), F.lit(0).alias("added"), F.lit(0).cast("long").alias("lost"))
        .unionByName(_differences(frequent, sets, percent)))
    # Here too, members first meet one of them, which joins most of their groups.
    hubs = (met.groupBy("place", "gram").agg(F.count("*").alias("size"), F.min(F.struct(
        "a.own", "a.n", "a.doc_id", "group", "lost", "added")).alias("b")).where("size > 1"))
    near = materialize(_links(met.join(hubs, ["place", "gram"]).where(
        (F.col("group") != F.col("b.group")) & _possible(percent)
        & _room(percent, "b.{}")).select(*ids).distinct(), sets, percent))
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = materialize(components(known.unionByName(near)))
    met = materialize(met.join(groups, F.col("a.doc_id") == F.col("node"), "left")
                      .withColumn("group", F.coalesce("component", "group")).drop("node", "component"))
    # Members outside their centre's group meet all members of other groups but the centre.
    others = met.select("place", "gram", F.col("a").alias("b"), F.col("group").alias("group_b"),
                        F.col("central").alias("central_b"), F.col("lost").alias("lost_b"),
                        F.col("added").alias("added_b"))
    second = (met.where("not central").drop("central").join(others, ["place", "gram"])
              .where((F.col("group") != F.col("group_b"))
                     & (F.col("central_b") | (F.col("a.doc_id") < F.col("b.doc_id")))
                     & _possible(percent) & _room(percent, "{}_b")).select(*ids).distinct())
    return (groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            .unionByName(_links(second, sets, percent)))


def similar_documents(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles (set size) and component_id of every document.

    ``docs`` has doc_id (unique) and text. component_id is the smallest doc_id of the group.
    """
    prints = materialize(docs.select("doc_id", _fingerprints("text", size, percent).alias("p"))
                         .select("doc_id", "p.*"))
    sets = _stored(_ngrams_of(docs, _stored(_screened(prints, percent)), size))
    sets = _stored(_with_partners(sets, percent))
    groups = components(_similar_pairs(sets, percent))
    classes = (prints.where("n > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("node"))
               .join(groups, "node", "left")
               .select("d1", "d2", F.coalesce("component", "node").alias("found")))
    return (prints.select("doc_id", "n", "d1", "d2").join(classes, ["d1", "d2"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("found", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without those that are similar to one with a smaller doc_id in their group."""
    copies = similar_documents(docs, size, percent).where("component_id <> doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
