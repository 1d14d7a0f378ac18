"""Words and word sequences of many texts at once, as numpy arrays of 64-bit hashes.

A word's hash is a polynomial in its bytes, taken from running sums over the
whole text buffer, so no text is split into Python strings. Equal words have
equal hashes; different ones differ but for about one pair in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into arrays together; a longer text stands alone.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)


class Words(NamedTuple):
    """Word hashes of several texts: text i has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the step and of its inverse, grown when a longer text comes."""

    up = _powers(_STEP, SLICE_BYTES + 2)
    down = _powers(_INVERSE, SLICE_BYTES + 2)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_STEP, n), _powers(_INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64 bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of about ``SLICE_BYTES``, with the index of their first row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield at, texts.slice(at, upto - at)
        at = upto


class Found(NamedTuple):
    """Words of several texts: where each starts and stops in ``data``, and its hash."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray


def find_words(texts: pa.Array, gaps: np.ndarray = _SPACE, lower: bool = False) -> Found:
    """Words between bytes marked in ``gaps``; null texts have none. ``lower`` folds A-Z in the hashes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        none = np.zeros(0, np.int64)
        return Found(none.astype(np.uint8), bounds - bounds[0], none, none, none.view(np.uint64))
    data = np.frombuffer(buffers[2], np.uint8, size, int(bounds[0]))
    bounds = bounds - bounds[0]
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < size]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _Powers.upto(size + 1)
    sums = np.empty(size + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * up[:size], out=sums[1:])
    return Found(data, bounds, starts, stops, mix((sums[stops] - sums[starts]) * down[starts]))


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash the words between ASCII white space; null texts have none. ``lower`` folds A-Z."""
    found = find_words(texts, lower=lower)
    return Words(found.hashes, np.searchsorted(found.starts, found.bounds))


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; text borders are the caller's concern."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(words) + 1)
    sums = np.empty(len(words) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])
