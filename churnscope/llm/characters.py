"""Character n-grams of many texts at once, packed into 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def packed_grams(texts: list[str], order: int, bits: int, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each text, it and the `order` - 1 before it, `bits` bits a character, the last lowest.

    Before a text's start stand zeros. `fold` maps a character's code to another; without it, codes
    keep their lowest `bits` bits. Returns the n-grams and, for each text, the number before it.
    """
    pad = order - 1
    codes = np.frombuffer(("\0" * pad + ("\0" * pad).join(texts)).encode("utf-32-le"), np.uint32)
    codes = (codes if fold is None else fold[np.minimum(codes, len(fold) - 1)]).astype(np.uint64) & np.uint64((1 << bits) - 1)
    grams = codes[pad:].copy()
    for k in range(1, order):
        grams |= codes[pad - k : len(codes) - k] << np.uint64(bits * k)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    before = np.concatenate([[0], np.cumsum(lengths)])
    if pad and len(texts) > 1:
        gaps = (before[1:-1] + pad * np.arange(len(texts) - 1))[:, None] + np.arange(pad)
        grams = np.delete(grams, gaps.ravel())
    return grams, before


def counted(grams: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different values of `grams` in order, with the number of each, or the sum of its weights."""
    if weights is None:
        ordered = np.sort(grams)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        return ordered[first], np.diff(np.append(first, len(ordered)))
    order = np.argsort(grams)
    ordered = grams[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def string_slices(column: pa.Array, most_chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in lists of about `most_chars` characters, each with its first row; nulls are empty."""
    texts, low, size = [], 0, 0
    for at, text in enumerate(column):
        text = text.as_py() or ""
        texts.append(text)
        size += len(text)
        if size >= most_chars:
            yield low, texts
            texts, low, size = [], at + 1, 0
    if texts:
        yield low, texts


class GramCounter:
    """Adds up n-gram counts; hands them out whenever `most` different ones have come together."""

    def __init__(self, most: int = 2_000_000) -> None:
        self.most, self.parts, self.size = most, [], 0

    def add(self, grams: np.ndarray) -> None:
        self.parts.append(counted(grams))
        self.size += len(self.parts[-1][0])
        if self.size > self.most:
            self._merge()

    def _merge(self) -> None:
        if len(self.parts) > 1:
            self.parts = [counted(np.concatenate([p[0] for p in self.parts]), np.concatenate([p[1] for p in self.parts]))]
        self.size = sum(len(p[0]) for p in self.parts)

    def full(self) -> bool:
        return self.size > self.most // 2 and len(self.parts) == 1

    def take(self) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        self._merge()
        parts, self.parts, self.size = self.parts, [], 0
        return parts
