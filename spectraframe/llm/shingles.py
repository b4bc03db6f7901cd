"""Word shingles of many texts at once, as hashes computed straight on UTF-8 bytes."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(MULTIPLIER, -1, 2**64)
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words ``data[start:end]``, in blocks of about a megabyte."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, np.searchsorted(ends, base + BLOCK_BYTES))
        part = data[base : ends[last - 1]]
        powers = np.full(len(part) + 1, MULTIPLIER, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * powers[:-1])])
        powers[1:] = INVERSE
        np.multiply.accumulate(powers, out=powers)
        begin, end = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[end] - sums[begin]) * powers[begin]
        first = last
    return mix(hashes)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words of each text, and the text each belongs to.

    ``data`` holds the texts' UTF-8 bytes one after another, text i at
    ``offsets[i]:offsets[i + 1]``.  Words are runs without ASCII white space; A-Z
    count as a-z.  A text with fewer words gives one shingle of all its words, a
    text without words gives none.
    """
    n = len(offsets) - 1
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins[cuts] = ~space[cuts]
    stops = ~space
    stops[:-1] &= space[1:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    stops[lasts] = ~space[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    upper = (data >= 65) & (data <= 90)
    hashes = _word_hashes(data + upper * np.uint8(32), starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(owner, minlength=n)
    firsts = np.cumsum(counts) - counts
    # Word i starts a shingle if enough words of its text follow, or if it is the first of a short text.
    position = np.arange(len(starts)) - firsts[owner]
    length = np.minimum(counts[owner], words)
    heads = np.flatnonzero(position + length <= counts[owner])
    combined = np.zeros(len(heads), np.uint64)
    for k in range(words):
        inside = k < length[heads]
        at = np.minimum(heads + k, max(len(starts) - 1, 0))
        combined = combined * np.uint64(MULTIPLIER) + np.where(inside, hashes[at] if len(hashes) else 0, np.uint64(k))
    return mix(combined), owner[heads]
