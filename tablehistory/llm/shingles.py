"""Hashes of words and word shingles, computed for many texts at once with numpy.

A word is a run of bytes other than space and the control characters from tab to carriage
return; A to Z count as lower case.
"""

from __future__ import annotations

import numpy as np

#: Text bytes hashed at a time; the work arrays take about thirty times as much.
WORD_SLICE = 1 << 20
BASE = 0x9E3779B97F4A7C15

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible multiply-and-shift mix)."""
    for _ in range(2):
        x = x ^ (x >> np.uint64(32))
        x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mixed(LOWERED.astype(np.uint64) + np.uint64(1))
BYTE_VALUES[IS_SPACE] = 0


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64th."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of the texts in them."""
    inside = ~IS_SPACE[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    fresh[begins] = inside[begins]
    starts = np.flatnonzero(fresh)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spread = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), spread)
    values = BYTE_VALUES[data[starts[0] :]]
    values *= powers(BASE, int(spread.max()))[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the texts' offsets in them.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(n)])
    if not ends[-1]:
        return np.zeros(0, np.uint64), ends
    first = np.repeat(offsets[:-1] - ends[:-1], n) + np.arange(ends[-1])
    length = np.repeat(np.minimum(counts, size), n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = length.astype(np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + np.where(i < length, padded[first + i], np.uint64(0))
        out ^= out >> np.uint64(29)
    return mixed(out), ends
