"""Words and word shingles of whole texts as 64-bit hashes, vectorised with NumPy.

A word is a run of bytes other than space and 0x09-0x0D; A-Z count as a-z. Texts
are handled together in chunks of a few megabytes, so the cost per text is small
and memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

CHUNK_BYTES = 2 << 20
WIDTH = 5
SHORT = 64

_BYTE_KEYS = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first n powers of the base, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1024), _BASE, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(31))


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``limit`` bytes (one text at least)."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


class Words(NamedTuple):
    """Words of several texts that were joined with line feeds."""

    data: np.ndarray    # all bytes, A-Z as a-z
    solid: np.ndarray   # the bytes that belong to words
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray
    first: np.ndarray   # index of each text's first word, and the number of words


def split_words(texts: list[bytes]) -> Words:
    """The words of all texts, in order."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, data[~blank], starts, ends, np.searchsorted(starts, offsets))


def hash_runs(solid: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of consecutive runs that make up all of ``solid``.

    Sums of powers modulo 2^64 can be equal for different long runs of two letters, so those
    longer than ``SHORT`` bytes are hashed one by one.
    """
    if not len(lengths):
        return np.zeros(0, np.uint64)
    at = np.cumsum(lengths) - lengths
    place = np.arange(len(solid)) - np.repeat(at, lengths)
    place[place >= SHORT] = 0
    h = np.add.reduceat(_BYTE_KEYS[solid] * _powers(SHORT)[place], at)
    long = np.flatnonzero(lengths > SHORT)
    h[long] = [xxhash.xxh3_64_intdigest(solid[at[i]:at[i] + lengths[i]].tobytes()) for i in long]
    return mix(h + lengths.astype(np.uint64))


def shingle_hashes(texts: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles, text after text, and where each text's shingles begin.

    A text with fewer than ``width`` words gives its whole word sequence as one
    shingle; a text without words gives none.
    """
    words = split_words(texts)
    h, first = hash_runs(words.solid, words.ends - words.starts), words.first
    n = np.diff(first)
    if not len(h):
        return h, np.zeros(len(texts) + 1, np.int64)
    padded = np.concatenate([h, np.zeros(width - 1, np.uint64)])
    total = np.zeros(len(h), np.uint64)
    factors = _powers(width)
    left = np.repeat(first[1:], n) - np.arange(len(h))  # words of the text from here on
    for k in range(width):
        total += np.where(left > k, padded[k:k + len(h)], np.uint64(0)) * factors[k]
    short = n < width
    keep = (left >= width) | (np.repeat(short, n) & (left == np.repeat(n, n)))
    counts = np.where(short, np.minimum(n, 1), n - width + 1)
    return mix(total[keep] + np.minimum(left[keep], width).astype(np.uint64)), np.concatenate([[0], np.cumsum(counts)])


def encoded(column) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column; null counts as empty."""
    return [b"" if t is None else t for t in column.cast("binary").to_pylist()]
