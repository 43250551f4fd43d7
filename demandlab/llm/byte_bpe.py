"""Byte-level BPE encoding and decoding with a table of last tokens per byte prefix.

A sequence of tokens is what BPE produces for its bytes exactly when every
adjacent pair is what BPE produces for that pair's bytes. So each byte prefix has
one valid last token, and a prefix table filled from left to right gives the whole
encoding: appending bytes only adds entries, and an edit recomputes entries from the
edited place until the table agrees with the old one again.

Null texts are encoded as empty texts (no ids). Any bytes decode to themselves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How a text is cut into pieces before merging (the pattern published with the vocabulary).
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded pieces a worker remembers before it starts afresh.
REMEMBERED_PIECES = 300_000
# Pairs of tokens whose check it remembers.
REMEMBERED_PAIRS = 300_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixTable:
    """The last token of every byte prefix of one piece of text."""

    def __init__(self, coder: PrefixCoder, data: bytes = b""):
        self.coder = coder
        self.data = b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self.coder.fill(self.data, self.last)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of bytes start to end; returns the entries recomputed.

        Entries depend on at most ``longest`` entries before them, so once that many in a
        row equal the old ones, the old tail holds for the rest.
        """
        old, tail = self.last, self.data[end:]
        self.data = self.data[:start] + data + tail
        self.last = old[:start + 1]
        shift, same, done = end - start - len(data), 0, start
        clean = start + len(data) + self.coder.longest
        while done < len(self.data):
            done += 1
            self.coder.fill(self.data[:done] if done < len(self.data) else self.data,
                            self.last)
            same = same + 1 if done > clean and self.last[done] == old[done + shift] else 0
            if same >= self.coder.longest:
                self.last += old[done + shift + 1:]
                break
        return done - start

    def ids(self) -> list[int]:
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.coder.tokens[self.last[at]])
        return found[::-1]


class PrefixCoder(dict):
    """Encodes pieces; as a dict it remembers the packed ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[int, bool] = {}
        self.edges: dict[int, tuple[list, list]] = {}

    def parts(self, token: int) -> list[bytes]:
        """What merging the token's bytes leaves just before the token's own merge."""
        data = self.tokens[token]
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, token), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= token:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def borders(self, token: int) -> tuple[list, list]:
        """Tokens that stand first and last while merging builds ``token``.

        Two lists of (bytes, rank of the merge that ends them), in order of time. Both are
        empty for a token that merging never produces from its own bytes.
        """
        if token not in self.edges:
            parts = self.parts(token)
            if len(parts) == 1:
                edges = ([], [])
            elif len(parts) == 2:
                first, last = (self.borders(self.ranks[p])[side] for side, p in enumerate(parts))
                edges = tuple([*e[:-1], (p, token)] if e else [] for e, p
                              in zip((first, last), parts, strict=True))
            else:
                edges = None
            if edges is not None and (len(parts) == 1 or all(edges)):
                end = (self.tokens[token], len(self.ranks))
                self.edges[token] = ([*edges[0], end], [*edges[1], end])
            else:
                self.edges[token] = ([], [])
        return self.edges[token]

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two.

        It does unless, at some time, the tokens beside the border merge with each other
        before either merges inwards; at equal ranks the merge further left comes first.
        """
        ours, theirs = self.borders(left)[1], self.borders(right)[0]
        if not theirs:
            return False
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ours[i], theirs[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == len(self.ranks):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def fill(self, data: bytes, last: list[int]) -> None:
        """Extend the table of last tokens to the whole of ``data``."""
        get, pairs = self.ranks.get, self.pairs
        if len(pairs) > REMEMBERED_PAIRS:
            pairs.clear()
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = get(data[start:end])
                if token is None:
                    continue
                key = last[start] << 32 | token
                fits = pairs.get(key)
                if fits is None:
                    fits = pairs[key] = (self.follows(last[start], token) if start
                                         else bool(self.borders(token)[0]))
                if fits:
                    break
            last.append(token)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        token = self.ranks.get(data)
        ids = PrefixTable(self, data).ids() if token is None else [token]
        self[piece] = packed = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_PIECES = regex.compile(SPLIT_PATTERN)
_CODERS: dict[str, PrefixCoder] = {}


class ByteBpe:
    """Column functions over one vocabulary, sent to each executor once.

    The vocabulary is a file of fixed size (under 1 MB), whatever the data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        self._ranks = spark.sparkContext.broadcast((path, load_ranks(path)))

    def encode(self, text: Column | str) -> Column:
        """Token ids of each text, as binary little-endian unsigned 32-bit integers."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = _coder(ranks)
            for texts in batches:
                yield pa.array((coder.encode(t.as_py() or "") for t in texts), pa.binary())

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for; null ids give no bytes."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = _coder(ranks)
            for rows in batches:
                yield pa.array((coder.decode(r.as_py() or b"") for r in rows), pa.binary())

        return decoded(ids)


def _coder(ranks) -> PrefixCoder:
    """One coder in each worker process, kept between tasks for the pieces it remembers."""
    path, known = ranks.value
    if path not in _CODERS:
        _CODERS.clear()
        _CODERS[path] = PrefixCoder(known)
    return _CODERS[path]


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    bpe = ByteBpe(docs.sparkSession, vocabulary)
    ids = docs.select("doc_id", bpe.encode("text").alias("ids"))
    return (ids.withColumn("decoded", bpe.decode("ids"))
            .select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
