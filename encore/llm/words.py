"""Words of many texts as 64-bit hashes, computed with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Texts arrive as one Arrow column
and are handled in slices of bounded size, so memory follows the longest single
text rather than the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACES = b"\t\n\x0b\x0c\r "


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64, a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _MULTIPLIER + np.uint64(seed)) | np.uint64(1)


@lru_cache(maxsize=1)
def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    codes = seeded(256, 11)
    codes[65:91] = codes[97:123]
    is_space = np.zeros(256, dtype=bool)
    is_space[list(_SPACES)] = True
    return codes, is_space


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_MULTIPLIER)
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(n, base, dtype=np.uint64), np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class PrefixHash:
    """Polynomial hashes of any substring of ``data`` from prefix sums modulo 2**64."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of consecutive texts
    of about ``SLICE_BYTES`` together; NULL reads as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a slice, and where each text's words begin."""
    codes, is_space = _byte_codes()
    inside = ~is_space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    stops = np.ones(len(data) + 1, dtype=bool)
    stops[:-1] = ~inside
    stops[offsets] = True
    stops[0] = False
    stops[1:] &= inside
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return PrefixHash(data, codes).of(starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin.

    A shingle is ``SHINGLE_WORDS`` consecutive words; a text with fewer words
    has its whole sequence as its one shingle, a text without words none.
    """
    factors = seeded(SHINGLE_WORDS + 1, 23)
    lengths = np.diff(offsets)
    counts = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    starts = np.repeat(offsets[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    whole = np.repeat(np.minimum(lengths, SHINGLE_WORDS), counts)
    shingles = factors[SHINGLE_WORDS] * whole.astype(np.uint64)
    for step in range(SHINGLE_WORDS):
        has = whole > step
        if has.all():
            shingles += words[starts + step] * factors[step]
        else:
            shingles[has] += words[starts[has] + step] * factors[step]
    shingles = mix(shingles)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        shingles[begin:end].sort()
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[bounds[:-1][counts > 0]] = True
    return shingles[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]
