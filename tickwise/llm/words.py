"""Word hashes of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a maximal run of bytes outside a set of separator bytes. Every word
gets a 64-bit hash of its bytes, so that shingles and windows of words can be
compared without building Python strings. Work is done in slices of a
quarter megabyte, so memory does not grow with the number of rows; one text longer
than a slice is a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multipliers of the byte and word polynomials, both 3 modulo 4.
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C17 | 3)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

#: Splitting takes about 60 times this in memory, in every worker process at once.
SLICE_BYTES = 1 << 18
#: Called before texts are split: each drops what other work has left behind in a process for its own next task.
LEFT_BEHIND: list[Callable[[], None]] = []


def free_memory() -> None:
    """Give memory that is no longer used back to the system.

    A worker process lives on through later stages, often idle, and would keep
    the most that any of them needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (splitmix64)."""
    with np.errstate(over="ignore"):
        x = values + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(256, dtype=np.uint64))


def separator_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    """Which of the 256 byte values end a word; ranges are inclusive."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separator_table([(0x20, 0x20), (0x09, 0x0D)])
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = separator_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class _Powers:
    """Powers of the byte base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
            with np.errstate(over="ignore"):
                self.up = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _BYTE_BASE))])
                self.down = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, inverse))])


_POWERS = _Powers()


@dataclass
class Words:
    """The words of some consecutive rows.

    ``first[i]:first[i + 1]`` are the words of row ``row + i``; ``start`` and
    ``end`` are byte positions in ``data``, where row i begins at ``offsets[i]``.
    """

    row: int
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def document(self) -> np.ndarray:
        """For each word, the index of its row within this slice."""
        return np.repeat(np.arange(self.rows), np.diff(self.first))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a text column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return at, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def split_words(column: pa.Array, separators: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words of each row, in slices of whole rows; ``lower`` folds A-Z first."""
    if not len(column):
        return
    for drop in LEFT_BEHIND:
        drop()
    at, data = text_buffers(column)
    row = 0
    while row < len(column):
        until = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        yield _slice(row, at[row:until + 1] - at[row], data[at[row]:at[until]], separators, lower)
        row = until
    free_memory()


def _slice(row: int, offsets: np.ndarray, data: np.ndarray, separators: np.ndarray, lower: bool) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(row, np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data, offsets)
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    _POWERS.reach(n)
    with np.errstate(over="ignore"):
        total = np.empty(n + 1, dtype=np.uint64)
        total[0] = 0
        codes = (_BYTE_CODE[_LOWER] if lower else _BYTE_CODE)[data]
        codes *= _POWERS.up[:n]
        np.cumsum(codes, out=total[1:])
        hashes = mix((total[end] - total[start]) * _POWERS.down[start] + (end - start).astype(np.uint64))
    return Words(row, hashes, start, end, np.searchsorted(start, offsets), data, offsets)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values; position i starts at value i."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = hashes[:n].copy()
        for j in range(1, length):
            total *= _WORD_BASE
            total += hashes[j:j + n]
    return mix(total)
