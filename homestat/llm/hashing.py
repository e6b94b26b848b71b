"""Hashes of all words or lines of a text at once, with numpy.

A word's hash is a polynomial over its bytes modulo 2**64. Prefix sums give the polynomial of
every span of the text in one pass, so no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93  # odd, so powers have inverses modulo 2**64
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_GOLDEN))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {True: _powers(_BASE, 1 << 16), False: _powers(pow(_BASE, -1, 1 << 64), 1 << 16)}


def _power(n: int, up: bool) -> np.ndarray:
    """Powers 0 to n of the base, or of its inverse."""
    if len(_POWERS[up]) <= n:
        _POWERS[up] = _powers(_BASE if up else pow(_BASE, -1, 1 << 64), 2 * n)
    return _POWERS[up]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the polynomial up to each value, from which span_hashes takes any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values), True)[: len(values)], out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    """prefix_sums of the bytes of a text."""
    return prefix_sums(_BYTE[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span [start, end) of what was summed; equal values, equal hash."""
    return mix((sums[ends] - sums[starts]) * _power(len(sums), False)[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without space, tab, line feed, \\v, \\f or carriage return."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of the text in order, A-Z taken as a-z; none for null."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    return span_hashes(byte_sums(data), *word_spans(data))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words.

    A text with fewer words gives one hash, of its whole sequence; a text without any gives none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mix(total))
