"""64-bit hashes of the words and word shingles of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: White space, control codes and ASCII signs: words of letters and digits remain.
SIGNS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA24BAED4963EE407,
                   0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * _STEPS[0]
    x = (x ^ (x >> np.uint64(27))) * _STEPS[1]
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    def series(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums whose differences, times the inverse powers, hash any substring of ``data``.

    The hash of bytes [a, b) is ``(sums[b] - sums[a]) * inverse[a]``.
    """
    size = 1 << max(20, int(len(data) + 1).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:len(data)], out=sums[1:])
    return sums, inverse


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, A-Z as a-z; text i has the words at [bounds[i], bounds[i + 1])."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts))
    sums, inverse = prefix_hashes(_LOWER[data])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _STEPS[2])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int,
                   separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``words`` words, repeats included; a shorter text is one run.

    Text i has the shingles at [bounds[i], bounds[i + 1]); one without words has none.
    """
    hashes, bounds = word_hashes(data, offsets, separators)
    counts = np.diff(bounds)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], sizes)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.full(out[-1], words, np.uint64)
    for k in range(words):
        total += mix(padded[at + k] + np.uint64(k)) * _STEPS[k % len(_STEPS)]
    for text in np.flatnonzero((counts > 0) & (counts < words)):
        short = hashes[bounds[text]:bounds[text + 1]]
        total[out[text]] = np.uint64(len(short)) + sum(
            (mix(short[k:k + 1] + np.uint64(k)) * _STEPS[k % len(_STEPS)] for k in range(len(short))),
            np.zeros(1, np.uint64))[0]
    return mix(total), out
