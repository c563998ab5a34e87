"""Words of UTF-8 texts as 64-bit hashes, computed for whole texts at once with numpy.

A text is taken as bytes. A word is a longest run of word bytes; A-Z count as a-z. The hash
of a word is a polynomial over its bytes, read off running sums, so no word is ever cut out
as a Python string. Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_PIECE = 1 << 20

# The characters that end a word: space and the five controls from tab to carriage return.
SPACES = b" \t\n\v\f\r"


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (a fixed bijection of 64-bit values)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow string column, without copying; a null text is empty."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else [0]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    missing = column.is_null().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[:0] if missing[i] else data[ends[i] : ends[i + 1]]


class WordHasher:
    """Turns the bytes of a text into the hashes of its words, in order."""

    def __init__(self, word_bytes: np.ndarray):
        """``word_bytes``: for each of the 256 byte values, whether it belongs to words."""
        self.is_word = word_bytes
        codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
        self.codes = codes
        self.powers = self.inverses = np.ones(1, np.uint64)

    @classmethod
    def between_spaces(cls) -> WordHasher:
        """Words are whatever stands between white space."""
        flags = np.ones(256, bool)
        flags[list(SPACES)] = False
        return cls(flags)

    @classmethod
    def letters_and_digits(cls) -> WordHasher:
        """Words are runs of ASCII letters, digits and all non-ASCII characters."""
        flags = np.zeros(256, bool)
        flags[128:] = True
        for first, last in ("09", "az", "AZ"):
            flags[ord(first) : ord(last) + 1] = True
        return cls(flags)

    def _reach(self, n: int) -> None:
        if n > len(self.powers):
            size = 1 << (n - 1).bit_length()
            base, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            base[0] = inverse[0] = 1
            self.powers, self.inverses = np.multiply.accumulate(base), np.multiply.accumulate(inverse)

    def __call__(self, text: np.ndarray) -> np.ndarray:
        if len(text) <= _PIECE:
            return self._piece(text)
        parts, start = [], 0
        while start < len(text):  # long texts go piece by piece, each ending between two words
            end = min(start + _PIECE, len(text))
            while end < len(text) and self.is_word[text[end]]:
                gap = np.flatnonzero(~self.is_word[text[end : end + _PIECE]])
                end = end + int(gap[0]) if len(gap) else min(end + _PIECE, len(text))
            parts.append(self._piece(text[start:end]))
            start = end
        return np.concatenate(parts)

    def _piece(self, text: np.ndarray) -> np.ndarray:
        inside = np.zeros(len(text) + 2, np.int8)
        inside[1:-1] = self.is_word[text]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if not len(edges):
            return np.zeros(0, np.uint64)
        self._reach(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.codes[text] * self.powers[: len(text)], out=sums[1:])
        first, last = edges[::2], edges[1::2]
        return mix((sums[last] - sums[first]) * self.inverses[first])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words (none if there are fewer words)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), int(_STEP)
    for k in range(size):
        total += words[k : k + n] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(total + np.uint64(size))
