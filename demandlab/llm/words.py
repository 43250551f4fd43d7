"""Words of texts as bytes, cut by C-level translate and split."""

from __future__ import annotations

import numpy as np

_FACTOR, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

# Everything but ASCII letters, digits and non-ASCII bytes separates words; A-Z become a-z.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def plain_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(_PLAIN).split()


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of word sequences from the hashes (unsigned 64-bit) of both parts."""
    mixed = (left * _FACTOR) ^ (right + _SPREAD)
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SPREAD
    return mixed ^ (mixed >> np.uint64(29))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, from the hashes of at least so many words."""
    length = 1
    while 2 * length <= size:
        words = joined_hashes(words[:-length], words[length:])
        length *= 2
    rest = size - length
    return joined_hashes(words[:-rest], words[rest:]) if rest else words
