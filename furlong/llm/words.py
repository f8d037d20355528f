"""Vectorised words and shingles over Arrow string columns.

The functions work on the raw UTF-8 buffer of a column, so a task handles
megabytes of text with a few numpy passes instead of a Python loop per word.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so scratch arrays stay small.
SLICE_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def byte_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about SLICE_BYTES."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of consecutive rows: 64-bit hashes, and each row's first word in ``rows``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = LOWER) -> Words:
    """Words between white space, bytes mapped by ``fold`` (ASCII letters lower-cased); no word crosses a row."""
    inside = ~WHITE_SPACE[data]
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | bounds[:-1]))
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | bounds[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[fold[data]] * _powers(_MULTIPLIER, len(data)), out=sums[1:])
    inverse = _powers(pow(_MULTIPLIER, -1, 2**64), len(data) + 1)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes of ``size`` words.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    for _, data, offsets in byte_slices(column):
        words = split_words(data, offsets)
        runs = np.zeros(max(0, len(words.hashes) - size + 1), np.uint64)
        for k in range(size):
            runs = runs * np.uint64(_MULTIPLIER) + words.hashes[k : k + len(runs)]
        runs = mix(runs)
        for low, high in zip(words.rows[:-1], words.rows[1:], strict=True):
            if high - low >= size:
                yield np.unique(runs[low : high - size + 1])
            elif high > low:
                whole = np.array([high - low], np.uint64)
                for value in words.hashes[low:high]:
                    whole = mix(whole ^ value) * np.uint64(3)
                yield whole
            else:
                yield np.zeros(0, np.uint64)
