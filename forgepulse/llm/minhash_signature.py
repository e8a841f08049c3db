"""Signatures of shingle sets by one-permutation hashing with optimal densification."""

from __future__ import annotations

import numpy as np
import xxhash

from forgepulse.llm.common import split_words

BINS = 256
BIN_BITS = 8
BANDS, ROWS = 42, 6


def shingles(text: bytes, size: int) -> list[bytes]:
    """Runs of ``size`` words, repeats included; fewer words are one shingle, no words none."""
    words = split_words(text)
    if not words:
        return []
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    return [joined[a:b] for a, b in zip(starts, ends[size - 1:].tolist(), strict=True)]


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles, in ascending order."""
    return np.unique(np.array([xxhash.xxh3_64_intdigest(s) for s in shingles(text, size)], dtype=np.uint64))


def donor_ranks(bins: int = BINS) -> np.ndarray:
    """For every bin, the order in which it asks the other bins for a value while it has none."""
    keys = np.arange(bins * bins, dtype=np.uint64)
    keys = (keys + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(32)
    return np.argsort(np.argsort(keys.reshape(bins, bins), axis=1), axis=1).astype(np.uint16)


_RANKS = donor_ranks()


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash of every bin; an empty bin takes the value of the first bin in its own order that has one."""
    held, first = np.unique(hashes >> np.uint64(64 - BIN_BITS), return_index=True)
    held = held.astype(np.int64)
    values = np.empty(BINS, dtype=np.uint64)
    values[held] = hashes[first]
    empty = np.ones(BINS, dtype=bool)
    empty[held] = False
    empty = np.flatnonzero(empty)
    values[empty] = values[held[_RANKS[np.ix_(empty, held)].argmin(axis=1)]]
    return values


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per signature and band; equal keys mean that all bins of a band are equal."""
    part = signatures[:, :BANDS * ROWS].reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), part.shape[:2]) * np.uint64(0x632BE59BD9B4E019)
    for row in range(ROWS):
        keys = (keys ^ part[:, :, row]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys
