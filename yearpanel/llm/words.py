"""Words of a text as numbers: 64-bit fingerprints of words and of runs of words.

A word is a run of characters other than the ASCII space and U+0009 to U+000D. Fingerprints are
equal on every machine and in every process, so tasks can compare what others computed.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd number modulo 2**64, kept and extended as longer texts arrive."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.known = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 2 * len(self.known)), self.base, dtype=np.uint64)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_UP, _DOWN = Powers(_MULTIPLIER), Powers(_INVERSE)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a text's bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACES[data]
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One fingerprint for each word of the text, in order, with A-Z taken as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _UP.upto(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data))[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``width`` words; the whole text if it has fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(min(width, len(words))):
        total = mix(total + words[k : k + runs]) + np.uint64(k + 1)
    return np.unique(total)


def byte_string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """One fingerprint for each string of ``length`` bytes in ``data``, by where it starts."""
    if len(data) < length:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _UP.upto(len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _DOWN.upto(len(data))[: len(data) - length + 1])
