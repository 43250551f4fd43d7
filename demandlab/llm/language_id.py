"""Language identification by prediction by partial matching over bytes.

For every language, a context tree of up to three preceding bytes is counted on a bounded
sample and then frozen. A byte seen after the longest known context costs its share there;
otherwise an escape is paid (distinct followers against all, method C) and the next shorter
context is tried, down to a uniform byte. The sum is the exact length of the text's code,
and the language with the shortest code wins.

Frozen costs don't change while reading, so they are tabulated once per (context, byte) and
looked up for whole batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.samples import labelled_sample, remainder

ORDER = 3                   # longest context, in bytes
UNKNOWN = "und"             # language of texts without a letter
BLOCK_BYTES = 1 << 18       # texts are scored in joined blocks of about this size
_LEAD = b"\n" * ORDER       # what precedes every text
RESULT = "struct<lang:string,score:double,bits_per_byte:double>"


class ContextCosts:
    """Bits for every byte after every context, by language.

    Bytes that no sample holds share class 0. Costs are stored for the byte sequences that some
    sample holds; any other byte costs the escapes down to a context that knows it. So the tables
    grow with the bounded sample, not with all combinations of the languages' letters.
    """

    def __init__(self, sample: Iterable[tuple[str, str]]):
        texts: dict[str, list[bytes]] = {}
        for lang, text in sample:
            texts.setdefault(str(lang), []).append(_LEAD + text.encode())
        self.langs = sorted(texts)
        seen = np.zeros(256, bool)
        for parts in texts.values():
            for part in parts:
                seen[np.frombuffer(part, np.uint8)] = True
        self.classes = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
        width = self.width = int(seen.sum()) + 1
        grams = {lang: np.concatenate([self._grams(p) for p in parts])
                 for lang, parts in texts.items()}
        self.row = np.full(width ** 3, -1, np.int32)  # where each known triple is stored
        for known in grams.values():
            self.row[known // width] = self.row[known % width ** 3] = 0
        triples = np.flatnonzero(self.row == 0)
        self.row[triples] = np.arange(len(triples))
        after = {lang: self.row[g // width].astype(np.int64) * width + g % width
                 for lang, g in grams.items()}
        self.fours = np.unique(np.concatenate([np.zeros(0, np.int64), *after.values()]))
        table = lambda rows: np.empty((rows, len(self.langs)), np.float32)
        self.pair, self.pair_escape = table(width ** 2), table(width ** 2)
        self.triple, self.triple_escape = table(len(triples)), table(len(triples))
        self.four = table(len(self.fours))
        for i, lang in enumerate(self.langs):
            # A byte of class 0 stands for any of the bytes never seen.
            chance = np.full(width, 1 / 256)
            chance[0] = max(1, 256 - width + 1) / 256
            for order in range(ORDER):
                shorter = chance
                parents = np.tile(chance.reshape(-1, width), (width if order else 1, 1))
                chance, escape = self._mix(grams[lang] % width ** (order + 1), parents)
            self.pair[:, i] = -np.log2(shorter)
            self.pair_escape[:, i] = -np.log2(escape)
            self.triple[:, i] = -np.log2(chance[triples])
            parents = chance.reshape(-1, width)[triples % width ** 2]
            chance, escape = self._mix(after[lang], parents)
            self.triple_escape[:, i] = -np.log2(escape)
            self.four[:, i] = -np.log2(chance[self.fours])

    def _grams(self, data: bytes) -> np.ndarray:
        """Each byte with the three before it, as one number."""
        c = self.classes[np.frombuffer(data, np.uint8)].astype(np.int64)
        return ((c[:-3] * self.width + c[1:-2]) * self.width + c[2:-1]) * self.width + c[3:]

    def _mix(self, keys: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances one order up, and the escape that other bytes pay after each context.

        ``parents`` has the chances that the shorter contexts give, a row for each context. Bytes
        known after a context leave it by no escape, so the others share all of what it escapes.
        """
        counts = np.bincount(keys, minlength=parents.size).reshape(parents.shape)
        total = counts.sum(1, keepdims=True)
        kinds = (counts > 0).sum(1, keepdims=True)
        others = np.where(counts > 0, 0.0, parents).sum(1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        escape = escape / np.maximum(others, np.finfo(float).tiny)
        return np.where(counts > 0, counts / np.maximum(total + kinds, 1),
                        escape * parents).ravel(), escape.ravel()

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Code length of each text in every language, and the texts' bytes."""
        bits = np.zeros((len(texts), len(self.langs)))
        sizes = np.zeros(len(texts), np.int64)
        block, owners, held = [], [], 0
        for i, text in enumerate(texts):
            data = _LEAD + text.encode()
            sizes[i] = len(data) - ORDER
            for at in range(0, sizes[i], BLOCK_BYTES):
                block.append(data[at:at + BLOCK_BYTES + ORDER])
                owners.append(i)
                held += len(block[-1])
                if held >= BLOCK_BYTES:
                    self._add(block, owners, bits)
                    block, owners, held = [], [], 0
        if block:
            self._add(block, owners, bits)
        return bits, sizes

    def _add(self, block: list[bytes], owners: list[int], bits: np.ndarray) -> None:
        c = self.classes[np.frombuffer(b"".join(block), np.uint8)].astype(np.int64)
        width = self.width
        pair = c[1:-2] * width + c[2:-1]
        triple = self.row[pair * width + c[3:]]
        costs = self.triple[triple]
        rare = np.flatnonzero(triple < 0)
        costs[rare] = self.pair_escape[pair[rare]] + self.pair[(c[2:-1] * width + c[3:])[rare]]
        before = self.row[c[:-3] * width ** 2 + pair]
        known = np.flatnonzero(before >= 0)
        keys = before[known].astype(np.int64) * width + c[3:][known]
        at = np.minimum(np.searchsorted(self.fours, keys), len(self.fours) - 1)
        seen = self.fours[at] == keys
        costs[known[seen]] = self.four[at[seen]]
        costs[known[~seen]] += self.triple_escape[before[known[~seen]]]
        # The costs at places that mix two parts fall between the sums taken here.
        ends = np.cumsum([len(b) for b in block])
        starts = ends - [len(b) for b in block]
        cuts = np.stack([starts, ends - ORDER], 1).ravel()
        sums = np.add.reduceat(np.vstack([costs, np.zeros((1, costs.shape[1]), np.float32)]),
                               cuts, axis=0, dtype=np.float64)[::2]
        np.add.at(bits, owners, sums)


def language(text: Column | str, costs) -> Column:
    """Language, score and code length per byte of each text; ``costs`` is a broadcast.

    The score is the winner's share when code lengths per word-sized stretch are read as
    likelihoods. Without a letter (or text) the language is ``und`` and the score 0.
    """
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf(RESULT)
    def told(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model: ContextCosts = costs.value
        names = np.array([*model.langs, UNKNOWN])
        for texts in batches:
            bits, sizes = model.bits([t.as_py() or "" for t in texts])
            best = bits.argmin(1) if len(model.langs) else np.zeros(len(sizes), int)
            each = bits / np.maximum(sizes, 1)[:, None]
            least = each.min(1, initial=np.inf)
            shares = np.exp2(8 * (least[:, None] - each)).sum(1) if len(model.langs) else 0
            score = 1 / np.maximum(shares, 1)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best].tolist(), pa.string()),
                 pa.array(score * np.ones(len(sizes)), pa.float64()),
                 pa.array(np.where(np.isinf(least), 0, least), pa.float64())],
                ["lang", "score", "bits_per_byte"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                    F.lit(0.0).alias("bits_per_byte"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), told(text)).otherwise(none)


def fit_languages(docs: DataFrame, folds: int = 4, held_out: int = 2, per_language: int = 400):
    """Broadcast costs learned from labelled documents outside fold ``held_out``.

    ``per_language`` bounds the sample: at most so many whole documents of each language.
    """
    known = (docs.where((remainder("doc_id", folds) != held_out) & F.col("text").isNotNull())
             .select("doc_id", F.col("lang").alias("label")))
    costs = ContextCosts(labelled_sample(docs, known, per_language))
    return docs.sparkSession.sparkContext.broadcast(costs)


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict the language of every document's whole text."""
    told = language("text", fit_languages(docs, folds, held_out))
    return (docs.select("doc_id", (remainder("doc_id", folds) == held_out).alias("held_out"),
                        told.alias("told"))
            .select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score",
                    "told.bits_per_byte"))
