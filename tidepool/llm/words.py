"""Words of a text as 64-bit hashes, the same in every process.

A word is a run of ASCII letters, digits, underscores and characters beyond ASCII, in lower
case. Hashes are computed for a whole text at once, without a string for each word.
"""

from __future__ import annotations

import re

import numpy as np

_WORD = re.compile("[0-9a-z_\x80-\U0010ffff]+")
_IN_WORD = np.array([chr(b).isalnum() or b == 95 or b > 127 for b in range(256)])
_CODES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Another hash of each hash (the finalizer of splitmix64)."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each run of values, which depends on their order; no run may be empty."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    powers = np.multiply.accumulate(np.full(sizes.max(), _BASE))
    places = np.arange(len(values)) - np.repeat(first, sizes)
    return mixed(np.add.reduceat(values * powers[places], first), 1)


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length in bytes and line number of every word, in order."""
    codes = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = _IN_WORD[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    firsts = np.searchsorted(starts, np.flatnonzero(codes == 10))
    lines = np.repeat(np.arange(len(firsts) + 1), np.diff(firsts, prepend=0, append=len(starts)))
    return sequence_hashes(_CODES[codes[inside]], sizes), sizes, lines
