"""Word shingles of whole texts as sorted sets of 64-bit hashes, and their circulant MinHash."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Odd multipliers, one per position in a shingle, so that word order matters.
POSITION = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xFF51AFD7ED558CCD, 0xBF58476D1CE4E5B9], dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


class WordHasher:
    """Hashes of a text's words: differences of one running polynomial over its bytes.

    Words are what stands between ASCII white space, with A-Z lowered.
    """

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def powers(self, size: int) -> None:
        if len(self.up) <= size:
            size = max(2 * len(self.up), size + 1)
            for name, base in (("up", BASE), ("down", BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def words(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
        self.powers(len(raw))
        edges = np.diff(np.concatenate(([True], IS_SPACE[raw], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        running = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[raw] * self.up[: len(raw)], dtype=np.uint64, out=running[1:])
        return mix64((running[ends] - running[starts]) * self.down[starts])

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct five-word shingles; fewer words form one shingle; no words, none."""
        h = self.words(text)
        if not len(h):
            return h
        width = min(SHINGLE_WORDS, len(h))
        n = len(h) - width + 1
        total = np.full(n, width, dtype=np.uint64)
        for k in range(width):
            total += h[k : k + n] * POSITION[k]
        total = np.sort(mix64(total))
        return total[np.concatenate(([True], total[1:] != total[:-1]))]


def circulant_minhash(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a set from two permutations of the 32-bit integers.

    The first permutation is applied once (the shingle hashes are already scrambled); the
    second is shifted circularly by k places for coordinate k, instead of drawing ``size``
    independent permutations.
    """
    placed = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    low = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(placed), 256):  # blocks that stay in the processor's cache
        x = placed[None, at : at + 256] - shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(low, x.min(axis=1), out=low)
    return low
