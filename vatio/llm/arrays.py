"""Texts as flat numpy arrays: bytes, runs of bytes and their 64-bit hashes.

The functions work on whole Arrow batches without building one Python string
per word.  Null texts count as empty.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a single longer word is still hashed as a whole.
SPAN = 1 << 16
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each text starts and ends in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(n + 1, np.uint64)
    power, inverse = ones * np.uint64(BASE), ones * np.uint64(INVERSE)
    power[0] = inverse[0] = 1
    return np.cumprod(power), np.cumprod(inverse)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; runs are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        power, inverse = _powers(max(SPAN, high - low))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and kinds of the longest runs of one kind within one text; kind 0 separates and is left out."""
    if not len(kinds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), kinds
    edge = np.empty(len(kinds), bool)
    edge[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:])
    inner = offsets[(offsets > 0) & (offsets < len(kinds))]
    edge[inner] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(kinds))
    kept = kinds[starts] != 0
    return starts[kept], ends[kept], kinds[starts[kept]]


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words start and end among them.

    A-Z are lower-cased; words are separated by space and the control characters 9 to 13.
    """
    data, offsets = utf8(column)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    word = np.ones(256, np.uint8)
    word[[32, *range(9, 14)]] = 0
    starts, ends, _ = runs(word[data], offsets)
    return run_hashes(lower[data], starts, ends), np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; for short arrays much faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct, sorted hashes of ``size`` consecutive words; of all words together where there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(BASE) + hashes[i : i + n])
    return distinct(out)


def int64(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes in Spark's signed 64-bit type."""
    return values.view(np.int64)
