"""Hashed words and word shingles of whole texts, computed on their UTF-8 bytes.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z are
lower-cased, every other character stays as it is. All functions take one
text (``str``, ``bytes`` or ``None``) and never cut it, so that tasks need
memory in proportion to the longest single text only.
"""

from __future__ import annotations

import numpy as np

BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(4096, 1 << (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[int(base)] = have
    return have[:n]


def as_bytes(text: str | bytes | None) -> np.ndarray:
    raw = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
    return np.frombuffer(raw, dtype=np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where each word starts and ends (exclusive)."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


def hashed_words(text: str | bytes | None) -> np.ndarray:
    data = as_bytes(text)
    return word_hashes(data, *word_spans(data))


def long_shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words in order, in a time that doesn't depend on ``k``."""
    n = len(words)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers(_BASE, n), out=sums[1:])
    return mix((sums[k:] - sums[:-k]) * powers(_INVERSE, n)[:n - k + 1])


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words in order; a shorter text is one shingle."""
    n = len(words)
    if n == 0:
        return words
    width = min(k, n)
    out = np.full(n - width + 1, np.uint64(width), dtype=np.uint64)
    for i in range(width):
        out = mix(out * _BASE + words[i:n - width + 1 + i])
    return out
