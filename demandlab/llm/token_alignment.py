"""Which tokens of two tokenizers cover the same bytes of a text.

The left tokenizer is a byte-level BPE, the right one a piece model that puts a space before the
text; both read the text with that space. Every token start is looked up among the other side's
starts (``merge_asof`` over a batch of texts, keyed by document): the last one at or before it
belongs to the token that covers it. Both directions together give every pair of tokens that
share bytes, since such a pair shares the later one of its two starts. Where both sides start a
token at the same byte, a new group begins: the smallest stretches that both cut alike.

Texts that are null or empty, or that the piece model changes (so that its tokens don't spell
the text), have no tokens here: zeros, and an empty digest.

Counts over all documents follow in a second step over the stored pairs of each document. They
join by pair, so Spark broadcasts the table of pairs only while it is small.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.byte_bpe import SPLIT_PATTERN
from demandlab.session import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Characters of text that are aligned at once; a longer text is a batch of its own.
BATCH_CHARS = 1 << 20
_COLUMNS = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs array<bigint>, times array<bigint>")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabularies of byte-level BPE."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _digits(count: int) -> np.ndarray:
    """Decimal digits of 0 to count - 1 as ASCII codes, zeros on the left."""
    return np.array([str(i).encode().rjust(len(str(count)), b"\0") for i in range(count)]
                    ).view(np.uint8).reshape(count, -1)


class _Side:
    """Bytes, byte lengths and printed numbers of one tokenizer's tokens."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.digits = _digits(len(tokens))
        self.widths = (self.digits != 0).sum(axis=1) + 1


class Aligner:
    """Both tokenizers, loaded once in each worker process."""

    def __init__(self, vocabulary: bytes, model: bytes):
        stored, letters = json.loads(vocabulary), _byte_letters()
        added = {token["content"] for token in stored["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): rank
                 for token, rank in stored["model"]["vocab"].items() if token not in added}
        self.left_coder = tiktoken.Encoding("left", pat_str=SPLIT_PATTERN,
                                            mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.left = _Side(tokens)
        self.right_coder = pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.right = _Side([bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
                            else pieces.id_to_piece(i).replace("▁", " ").encode()
                            for i in range(pieces.vocab_size())])

    def encode(self, texts: list[str]) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
        """Places of the texts that both sides spell, and their tokens on each side."""
        places, left, right = [], [], []
        for place, ids in enumerate(self.right_coder.encode(texts, num_threads=1)):
            spaced = " " + texts[place]
            if b"".join(map(self.right.tokens.__getitem__, ids)) == spaced.encode():
                places.append(place)
                left.append(self.left_coder.encode_to_numpy(spaced))
                right.append(np.array(ids))
        return places, left, right

    def align(self, texts: list[str]) -> dict[int, tuple]:
        """The values of ``_COLUMNS`` for every text that both sides spell, by its place."""
        places, left, right = self.encode(texts)
        if not places:
            return {}
        a, a_doc, a_start = _flat(left, self.left.sizes)
        b, b_doc, b_start = _flat(right, self.right.sizes)
        rows = pd.DataFrame({"doc": a_doc, "start": a_start, "place": np.arange(len(a))})
        others = pd.DataFrame({"doc": b_doc, "start": b_start, "place": np.arange(len(b))})
        over_a = pd.merge_asof(rows[["doc", "start"]], others, on="start", by="doc")["place"].to_numpy()
        over_b = pd.merge_asof(others[["doc", "start"]], rows, on="start", by="doc")["place"].to_numpy()
        a_new, b_new = b_start[over_a] == a_start, a_start[over_b] == b_start
        within = ~b_new  # equal starts are already among the pairs of the left side
        width = len(self.right.tokens)
        codes = np.concatenate([a * width + b[over_a], a[over_b[within]] * width + b[within]])
        docs = np.concatenate([a_doc, b_doc[within]])
        span = len(self.left.tokens) * width
        keys, times = np.unique(docs * span + codes, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(places) + 1) * span)
        digests = self._digests(a, a_doc, a_new, b, b_doc, b_new, len(places))
        n_groups = np.bincount(a_doc[a_new], minlength=len(places))
        return {place: (len(left[i]), len(right[i]), int(n_groups[i]),
                        len(left[i]) + len(right[i]) - int(n_groups[i]), digests[i],
                        keys[bounds[i]:bounds[i + 1]] - i * span, times[bounds[i]:bounds[i + 1]])
                for i, place in enumerate(places)}

    def _digests(self, a, a_doc, a_new, b, b_doc, b_new, docs: int) -> list[str]:
        """Digest of ``a1,a2|b1;a3|b2`` for each document, ``;`` between its groups."""
        a_group, b_group = np.cumsum(a_new) - 1, np.cumsum(b_new) - 1
        a_first, b_first = np.flatnonzero(a_new), np.flatnonzero(b_new)
        a_place = np.arange(len(a)) + b_first[a_group]
        b_place = np.arange(len(b)) + np.append(a_first[1:], len(a))[b_group]
        columns = max(self.left.digits.shape[1], self.right.digits.shape[1])
        printed = np.zeros((len(a) + len(b), columns + 1), np.uint8)
        for side, ids, new, place, end in ((self.left, a, a_new, a_place, b"|"),
                                           (self.right, b, b_new, b_place, b";")):
            printed[place, columns - side.digits.shape[1]:columns] = side.digits[ids]
            printed[place, columns] = np.where(np.append(new[1:], True), end[0], b","[0])
        sizes = (np.bincount(a_doc, self.left.widths[a], docs)
                 + np.bincount(b_doc, self.right.widths[b], docs)).astype(np.int64)
        text, ends = memoryview(printed[printed != 0].tobytes()), np.cumsum(sizes)
        return [hashlib.sha256(text[end - size:end - 1]).hexdigest()
                for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]


def _flat(tokens: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, document numbers and first bytes of the tokens of several texts."""
    ids = np.concatenate(tokens).astype(np.int64)
    widths = sizes[ids]
    return ids, np.repeat(np.arange(len(tokens)), [len(t) for t in tokens]), np.cumsum(widths) - widths


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, vocabulary: str | None = None,
                 model: str | None = None) -> DataFrame:
    """Groups and overlapping token pairs of each row of ``docs`` (doc_id, text).

    ``pairs`` holds each distinct pair once, as ``left id * size of the right vocabulary + right
    id``, and ``times`` how often it overlaps. ``row`` numbers the rows, as ids may repeat.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = (vocabulary or os.path.join(folder, BYTE_VOCABULARY),
             model or os.path.join(folder, PIECE_MODEL))
    files = []
    for path in paths:
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast((paths, files))  # two files of fixed size

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, stored = shared.value
        if names not in _ALIGNERS:
            _ALIGNERS[names] = Aligner(*stored)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            ends = np.cumsum([len(t) for t in texts])
            cuts = np.flatnonzero(np.diff(ends // BATCH_CHARS)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True):
                found = _ALIGNERS[names].align(texts[first:last])
                rows = [found.get(i, (0, 0, 0, 0, "", (), ())) for i in range(last - first)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in ("row", "doc_id")),
                     *(pa.array([r[i] for r in rows], pa.int64()) for i in range(4)),
                     pa.array([r[4] for r in rows], pa.string()),
                     *(_lists([r[i] for r in rows]) for i in (5, 6))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                     "pairs", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(aligned, f"row bigint, doc_id {kind}, {_COLUMNS}"))


def _lists(values: list) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(
        np.concatenate([np.zeros(0, np.int64), *values]).astype(np.int64)))


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch hold each pair."""
    for batch in batches:
        pairs, docs = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])


def pair_counts(aligned: DataFrame, right_size: int) -> DataFrame:
    """Documents that hold each pair, and whether its left token has no more frequent pair."""
    counts = materialize(aligned.select("pairs").mapInArrow(_batch_counts, "pair bigint, docs bigint")
                         .groupBy("pair").agg(F.sum("docs").alias("docs")))
    token = F.expr(f"pair div {right_size}")
    most = counts.groupBy(token.alias("token")).agg(F.max("docs").alias("most"))
    return (counts.withColumn("token", token).join(most, "token")
            .select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")))


def alignment_report(docs: DataFrame, vocabulary: str | None = None,
                     model: str | None = None) -> DataFrame:
    """Alignment of every document, weighed by how many documents share its token pairs."""
    model = model or os.path.join(os.environ.get("TOKENIZER_DIR", ""), PIECE_MODEL)
    aligned = materialize(align_tokens(docs, vocabulary, model))
    counts = materialize(pair_counts(
        aligned, sentencepiece.SentencePieceProcessor(model_file=model).vocab_size()))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    weighed = (links.select("row", F.col("link.pairs").alias("pair"), "link.times")
               .join(counts, "pair").groupBy("row")
               .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                    F.sum(F.col("times") * F.col("docs")).alias("count_sum")))
    return aligned.join(weighed, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
