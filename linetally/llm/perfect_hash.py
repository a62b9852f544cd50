"""A minimal perfect hash over 64-bit keys, with fingerprints to recognise absent keys.

Level by level, each key left is hashed into a bit array twice as long as the
keys are many.  Keys alone on their bit are placed there; the others go to the
next level.  A key's number is the count of set bits before its own, so n keys
have the numbers 0 to n - 1, and a lookup costs a few array reads.
"""

from __future__ import annotations

import numpy as np

from linetally.llm.word_arrays import mixed

_STEP = 0x9E3779B97F4A7C15


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys.view(np.uint64) + np.uint64(_STEP * (level + 1) % (1 << 64)))


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of the hash over distinct int64 keys."""
    words, levels, rest = [], [0], keys
    while len(rest):
        size = max(1, -(-2 * len(rest) // 64)) * 64
        at = (_hash(rest, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        levels.append(levels[-1] + size // 64)
        rest = rest[~alone[at]]
    bits = np.concatenate([np.zeros(0, np.uint64), *words])
    arrays = {"bits": bits, "levels": np.array(levels, np.int64), "ranks": np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])}
    fingerprints = np.zeros(len(keys), np.uint32)
    fingerprints[number(arrays, keys)] = _hash(keys, 0).astype(np.uint32)
    return arrays | {"fingerprints": fingerprints}


def number(arrays: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key; -1 for a key that the fingerprints rule out."""
    found = np.full(len(keys), -1, np.int64)
    levels, rest = arrays["levels"], np.arange(len(keys))
    for level in range(1, len(levels)):
        size = (levels[level] - levels[level - 1]) * 64
        at = (_hash(keys[rest], level) % np.uint64(size)).astype(np.int64)
        word, bit = levels[level - 1] + at // 64, (at % 64).astype(np.uint64)
        here = (arrays["bits"][word] >> bit) & np.uint64(1) == 1
        below = arrays["bits"][word[here]] & ((np.uint64(1) << bit[here]) - np.uint64(1))
        found[rest[here]] = arrays["ranks"][word[here]] + np.bitwise_count(below)
        rest = rest[~here]
    if "fingerprints" in arrays and len(keys):
        placed = np.flatnonzero(found >= 0)
        absent = arrays["fingerprints"][found[placed]] != _hash(keys[placed], 0).astype(np.uint32)
        found[placed[absent]] = -1
    return found
