"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `most_bytes`, so that arrays over their bytes stay small.

    Yields the first row, the row after the last, the bytes and the rows' offsets in them.
    A longer text comes alone. Nulls count as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


class Words:
    """The words of a slice: runs of bytes for which `is_word` holds, never across two texts.

    starts: the offset of each word; first: for each text the number of words before it, and at
    the end the number of all.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> None:
        self.data, self.inside = data, is_word[data]
        begins = self.inside.copy()
        begins[1:] &= ~self.inside[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = self.inside[heads]
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same on every machine."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        at = self.starts[0]
        lengths = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(at, len(self.data)) - np.repeat(self.starts, lengths)
        weights = mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64) * _STEP)
        values = (self.data[at:].astype(np.uint64) + np.uint64(1)) * weights[place]
        values[~self.inside[at:]] = 0
        return mixed(np.add.reduceat(values, self.starts - at))

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of each `size` consecutive words of a text, the first word of each, and for each text
        the number of shingles before it.

        A text of fewer words has one shingle of all of them, and a text without words has none.
        """
        counts = np.diff(self.first)
        number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        before = np.concatenate([[0], np.cumsum(number)])
        at = np.arange(before[-1]) + np.repeat(self.first[:-1] - before[:-1], number)
        ends = np.repeat(self.first[1:], number)
        padded = np.append(hashes, np.zeros(size, np.uint64))
        out = np.zeros(len(at), np.uint64)
        short = np.repeat(counts < size, number)
        for k in range(size):
            part = padded[at + k]
            if short.any():
                part[short & (at + k >= ends)] = 0
            out = out * _STEP + part
        return mixed(out), at, before


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of `flags` are set between each two offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
