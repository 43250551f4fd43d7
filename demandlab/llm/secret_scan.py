"""Secrets in texts: keyword automaton first, anchored patterns near its hits, then checksums.

Kinds, in the order in which spans with the same start are listed:

- ``assign``: a credential name, ``:`` or ``=``, and a value of 8 or more characters;
- ``access``: an access key id (``AKIA...``), 16 or more characters;
- ``hex``: 32 or more lower-case hexadecimal digits (they have no keyword, so the runs
  themselves are searched);
- ``issued``: tokens of code hosts and package registries, whose last six characters are
  a checksum of the rest; a wrong checksum drops the match.

Spans of one kind don't overlap. Positions count characters; ends are exclusive. Null and
empty texts have no spans.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "issued")
BASE_KINDS = ("assign", "access", "hex")

_PATTERNS = {
    "assign": re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                         rb"""["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "issued": re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
_HEX = re.compile(rb"[0-9a-f]{32,}")
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "issued": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum(body: bytes) -> bytes:
    """CRC-32 of a token's body in base 62, as the last six characters carry it."""
    value, digits = zlib.crc32(body), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit:digit + 1] + digits
    return digits


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum(match[1]) == match[2]


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for word in keywords:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def secret_spans(text: str, words: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the text, by start and then kind."""
    data = text.encode()
    # One character for each byte, so that hits are byte positions.
    hits = sorted((end + 1 - size, kind)
                  for end, (kind, size) in words.iter(data.lower().decode("latin-1")))
    found, ends = [], dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start < ends[kind]:
            continue
        if match := _PATTERNS[kind].match(data, start):
            ends[kind] = match.end()
            if _holds(kind, match):
                found.append((kind, start, match.end()))
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(data)]
    if len(data) != len(text):  # from bytes to characters, walking the text once
        places, at, chars = {}, 0, 0
        for place in sorted({x for _, start, end in found for x in (start, end)}):
            chars += len(data[at:place].decode())
            places[place], at = chars, place
        found = [(kind, places[start], places[end]) for kind, start, end in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(text: Column | str) -> Column:
    """The spans of each text, as an array of (kind, start, end)."""

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _automaton()
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                    ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"kind": k, "start": s, "end": e} for k, s, e
                             in secret_spans(t.as_py() or "", words)] for t in texts], spans)

    return found(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets by kind, a digest of the base kinds' spans, and all spans."""
    found = docs.select("doc_id", find_secrets("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), counts[3])


def mask_secrets(text: Column | str, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; null stays null."""

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _automaton()

        def clean(value: str | None) -> str | None:
            if not value:
                return value
            parts, at = [], 0
            for _, start, end in secret_spans(value, words):
                if start >= at:
                    parts += [value[at:start], mark]
                at = max(at, end)
            return "".join([*parts, value[at:]])

        for texts in batches:
            yield pa.array((clean(t.as_py()) for t in texts), pa.string())

    return masked(text)
