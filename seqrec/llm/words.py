"""Words of UTF-8 text as spans and 64-bit hashes, for a whole Arrow column at a time.

A polynomial hash over prefix sums gives the hash of every span without a loop
over words, so a task spends a few nanoseconds per byte. Text is handled in
blocks of whole rows; memory follows the block, or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text per block; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
#: Words hashed at a time.
HASH_WORDS = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _classes(other: int) -> np.ndarray:
    """Class of each byte: 0 white space, 1 letters and digits, ``other`` the remaining ASCII."""
    table = np.full(256, other, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    table[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
    table[0x80:] = 1
    return table


#: Words are runs of anything but white space.
WORDS = _classes(1)
#: Words and runs of punctuation come apart.
WORDS_AND_MARKS = _classes(2)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Block:
    """Rows ``first`` to ``first + rows - 1`` of a column and their words."""

    first: int
    rows: int
    data: np.ndarray     #: the rows' bytes, one after another
    offsets: np.ndarray  #: where each row starts in data, and the end
    starts: np.ndarray   #: where each word starts in data
    ends: np.ndarray     #: where each word ends
    bounds: np.ndarray   #: first word of each row, and the number of words

    @property
    def row(self) -> np.ndarray:
        """The row of each word, counted from the block's first."""
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.starts, self.ends)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(length, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for ascending, non-overlapping spans."""
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), HASH_WORDS):
        b = min(a + HASH_WORDS, len(starts))
        low, high = starts[a], ends[b - 1]
        power, inverse = _power_tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[:high - low], out=sums[1:])
        s = starts[a:b] - low
        out[a:b] = (sums[ends[a:b] - low] - sums[s]) * inverse[s]
    return mix(out)


def windows(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each n-word window inside a row, and each row's bounds among the windows."""
    sizes = np.maximum(np.diff(bounds) - (n - 1), 0)
    inside = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(inside[-1]) + np.repeat(bounds[:-1] - inside[:-1], sizes), inside


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each start."""
    joined = hashes[starts]
    for i in range(1, n):
        joined = joined * np.uint64(0xA24BAED4963EE407) + hashes[starts + i]
    return mix(joined)


def blocks(column: pa.Array, classes: np.ndarray | None = WORDS, lower: bool = False) -> Iterator[Block]:
    """Split a string column into blocks of rows with their words, or without if ``classes`` is None; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        own = data[offsets[first]:offsets[last]]
        yield _block(first, LOWER[own] if lower else own, offsets[first:last + 1] - offsets[first], classes)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray | None) -> Block:
    if classes is None or not len(data):
        none = np.empty(0, np.int64)
        return Block(first, len(offsets) - 1, data, offsets, none, none, np.zeros(len(offsets), np.int64))
    kind = classes[data]
    change = np.empty(len(data), bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(data))
    word = kind[starts] != 0
    starts, ends = starts[word], ends[word]
    return Block(first, len(offsets) - 1, data, offsets, starts, ends, np.searchsorted(starts, offsets))
