"""Hashed word shingles of whole texts.

Words are runs of characters other than space and the controls 9 to 13, with A-Z lower-cased. A
word's hash is a polynomial in its bytes, a shingle's hash mixes the hashes of its words in order.
With 64 bits, two different shingles of a pair of documents practically never share a hash.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random value per byte, equal for both cases of A-Z and 0 for separators."""
    values = np.random.default_rng(1).integers(1, 2**63, 256, dtype="u8")
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SEPARATORS)] = 0
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    bases = np.array([BASE, pow(BASE, -1, 2**64)], "u8")
    grid = np.repeat(bases[:, None], size, axis=1)
    grid[:, 0] = 1
    up, down = np.multiply.accumulate(grid, axis=1)
    return up, down


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word of the text, in order."""
    if not text:
        return np.zeros(0, "u8")
    values = _byte_values()[np.frombuffer(text.encode("utf-8", "surrogatepass"), "u1")]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    if inside[0]:
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return np.zeros(0, "u8")
    up, down = _powers(1 << max(16, int(len(values)).bit_length()))
    return _mixed(np.add.reduceat(values * up[:len(values)], starts) * down[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words; of the whole sequence if it is shorter."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, "u8")
    for i in range(width):
        total = (total + hashes[i:len(hashes) - width + 1 + i]) * np.uint64(BASE)
    return np.unique(_mixed(total))
