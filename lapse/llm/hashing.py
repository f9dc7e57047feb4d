"""Hashes of words and word shingles, taken from UTF-8 bytes by array operations."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(11)
_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _rng.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word (a run of bytes that are no ASCII white space)."""
    ink = ~_SPACES[data]
    before = np.concatenate([[False], ink[:-1]])
    starts = np.flatnonzero(ink & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64)
    stops = np.append(np.flatnonzero(before & ~ink), len(data))[:len(starts)]
    sizes = stops - starts
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    turns = (2 * (place // len(_PLACES)) + 1).astype(np.uint64)  # places of longer words differ as well
    codes = _BYTES[data[ink]] * _PLACES[place % len(_PLACES)] * turns
    return mixed(np.add.reduceat(codes, np.cumsum(sizes) - sizes))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1]
    for k in range(1, size):
        out = out * _STEP + words[k:len(words) - size + 1 + k]
    return mixed(out)
