"""Words and word sequences of whole Arrow columns, as arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer text is one part of its own.
PART_BYTES = 1 << 20
#: Bytes that separate words: space and 0x09 to 0x0D.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of several texts: a hash each, and where each text's words end."""

    hashes: np.ndarray
    ends: np.ndarray
    begin: np.ndarray
    stop: np.ndarray


def text_bytes(column: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a string column in parts: (bytes, end of each text); null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + part_bytes, side="right")) - 1)
        yield data[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row]
        row = stop


def split_words(data: np.ndarray, ends: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of texts that lie end to end; `lower` ignores the case of A-Z."""
    space = SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[ends] = True
    begin = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])))
    stop = np.flatnonzero(~space & (edge[1:] | np.append(space[1:], True))) + 1
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data)
    hashes = _mix(_ranges(data.astype(np.uint64) + np.uint64(1), begin, stop, _BYTE_BASE) + (stop - begin).astype(np.uint64))
    return Words(hashes, np.searchsorted(begin, ends), begin, stop)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where `n` consecutive words of one text start, and a hash of each such run."""
    counts = np.diff(words.ends, prepend=0)
    left = np.repeat(words.ends, counts) - np.arange(len(words.hashes))
    start = np.flatnonzero(left >= n)
    return start, _mix(_ranges(words.hashes, start, start + n, _WORD_BASE))


def _ranges(values: np.ndarray, begin: np.ndarray, stop: np.ndarray, base: np.uint64) -> np.ndarray:
    """A polynomial hash of values[begin:stop] for many ranges, from one running sum."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers, backs = (np.cumprod(np.append(np.uint64(1), np.full(len(values), b, np.uint64)), dtype=np.uint64) for b in (base, inverse))
    sums = np.append(np.uint64(0), np.cumsum(values * powers[:-1], dtype=np.uint64))
    return (sums[stop] - sums[begin]) * backs[begin]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_range_hash(words: Words, begin: int, end: int) -> np.ndarray:
    """The hash of one run of words, as `runs` gives it."""
    return _mix(_ranges(words.hashes[begin:end], np.array([0]), np.array([end - begin]), _WORD_BASE))


def range_hashes(words: Words, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the word runs from `begin` up to `stop`."""
    return _mix(_ranges(words.hashes, begin, stop, _BYTE_BASE) + (stop - begin).astype(np.uint64))
