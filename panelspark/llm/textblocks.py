"""Words, lines and their hashes, computed with NumPy over the UTF-8 bytes of Arrow text columns.

``mapInArrow`` hands a task its rows as Arrow batches, whose text column is one
byte buffer with offsets. The functions here read that buffer directly: no
Python string is made per word, and a task's working memory is bounded by
``BLOCK_BYTES`` (or by its longest single text), whatever the batch holds.

A text's *units* (words, lines) are half-open byte ranges. Their 64-bit hashes
depend on the bytes alone, never on the batch or partition, so equal units get
equal hashes in every task. With n distinct units the chance that any two of
them collide is about n*n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class TextBlock:
    """Some consecutive rows of a batch: ``rows`` is their slice, ``offsets`` bound each row's bytes in ``data``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row (from 0 in this block) that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per row, the number of set flags among its bytes."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``limit`` bytes; a longer text is a block of its own. Null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield TextBlock(slice(first, last), body[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE_TABLE = byte_table(SPACES)
FOLD_TABLE = np.arange(256, dtype=np.uint8)
FOLD_TABLE[ord("A") : ord("Z") + 1] += 32


def units(block: TextBlock, separators: np.ndarray = SPACE_TABLE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of non-separator bytes; no run spans two rows."""
    inside = np.zeros(len(block.data) + 1, bool)
    np.logical_not(separators[block.data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = block.offsets[1:-1]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)
    stops = np.zeros(len(inside), bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    touching = edges[(edges > 0)]
    stops[touching] = inside[touching - 1]
    return first, np.flatnonzero(stops)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``length`` of each."""
    global _powers
    if len(_powers[0]) < length:
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def hash_units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, reading: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of ordered, non-overlapping byte ranges; ``reading`` maps bytes first, as FOLD_TABLE does A-Z to a-z.

    A range's hash is a polynomial in its bytes, read off running sums, then
    mixed. The sums run over pieces of about ``BLOCK_BYTES``, so memory does
    not grow with a long text.
    """
    codes = _BYTE_CODES if reading is None else _BYTE_CODES[reading]
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = power_tables(max(high - low, BLOCK_BYTES) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.multiply(codes[data[low:high]], up[: high - low], out=sums[1:])
        np.cumsum(sums, out=sums)
        begin = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[begin]) * down[begin]
        first = last
    return mix(out)


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive units of one row, and each run's first unit."""
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(hashes) - width + 1
    value = hashes[:count].copy()
    for step in range(1, width):
        value = value * np.uint64(_BASE) + hashes[step : step + count]
    first = np.flatnonzero(rows[:count] == rows[width - 1 :])
    return mix(value[first]), first


def word_hashes(words: list[str] | list[bytes]) -> np.ndarray:
    """Sorted hashes of given words, equal to those of the same words in a text."""
    encoded = [word if isinstance(word, bytes) else word.encode() for word in words]
    ends = np.cumsum([len(word) for word in encoded], dtype=np.int64)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if len(encoded) else ends
    return np.sort(hash_units(np.frombuffer(b"".join(encoded), np.uint8), starts, ends))


def contained(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
