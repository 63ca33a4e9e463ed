"""Packing tokenised documents into sequences of bounded length by Karmarkar-Karp differencing.

Documents longer than a sequence are cut into full sequences first. What is left is dealt into
groups, and each group is split into as few sequences as its tokens need: partial divisions are
merged so that the largest load of one meets the smallest of the other, which leaves all sequences
nearly equal. If one still exceeds the capacity, the group gets one sequence more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END = 1
#: Tokens that are packed together; the last sequences of a group have the only padding.
GROUP_TOKENS = 512 * CAPACITY
#: One piece in FINE_EVERY is cut into pieces of FINE tokens, which even out the loads.
FINE_EVERY, FINE = 16, 32
MOST_WORDS = 200_000
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that ignores case and parts words at white space.

    Each different word is encoded once and remembered, MOST_WORDS at a time; letters and the marks
    behind them are remembered apart. A text that holds one of the special tokens is encoded as a
    whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = [*added, "\x1c", "\x1d", "\x1e", "\x1f"]  # the last four are white space to Python alone
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)  # pieces that end a word
        self.closes[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [None if any(s in t for s in self.whole) else t.split() for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        if len(self.parts) > 2 * MOST_WORDS:
            self.parts = {"": b""}
        self._learn({w for words in split if words for w in words if w not in self.known})
        known = self.known.__getitem__
        return [self._whole(t) if words is None else b"".join(map(known, words)) for t, words in zip(texts, split)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of `words`. A word that is letters and marks behind them is put together from both."""
        heads, tails = [], []
        for word in words:
            head = word.rstrip(".,")
            if head.isalpha() and "\u03a3" not in head:  # a capital sigma's small form depends on its place
                heads.append(head.lower())
                tails.append(word[len(head) :])
            else:
                heads.append(word)
                tails.append("")
        new = {*heads, *tails} - self.parts.keys()
        self._encode_parts([w for w in new if w.isalpha()])
        self._encode_parts([w for w in new if not w.isalpha()])
        part = self.parts.__getitem__
        self.known.update(zip(words, map(bytes.__add__, map(part, heads), map(part, tails))))

    def _encode_parts(self, new: list[str]) -> None:
        for low in range(0, len(new), 5000):
            part = new[low : low + 5000]
            text, ends = " ".join(part), []
            if part[0].isalpha():  # then so are all, and each should end with the one piece that closes a word
                ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
                ends = [0, *(np.flatnonzero(self.closes[ids]) + 1).tolist()]
            if len(ends) != len(part) + 1:
                found = self.tokenizer.encode(text, add_special_tokens=False)
                ids, starts = np.array(found.ids, "<u4"), np.cumsum([0, *(len(w) + 1 for w in part)])
                ends = np.searchsorted([a for a, _ in found.offsets], starts).tolist()
            raw = ids.tobytes()
            for word, a, b in zip(part, ends, ends[1:]):
                self.parts[word] = raw[4 * a : 4 * b]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def even_division(sizes: list[int], ways: int) -> list[int]:
    """A part, from 0 to `ways` - 1, for each size, so that the parts' sums are nearly equal."""
    if ways == 1:
        return [0] * len(sizes)
    heap, merged = [], []
    for at, size in enumerate(sizes):
        loads = np.zeros(ways, np.int64)
        loads[-1] = size
        heap.append((-size, at, loads))
        merged.append((at, None, None))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        loads = x + y[::-1]
        order = np.argsort(loads, kind="stable")
        loads = loads[order]
        merged.append((a, b, order))
        heapq.heappush(heap, (int(loads[0] - loads[-1]), len(merged) - 1, loads))
    out, todo = [0] * len(sizes), [(len(merged) - 1, np.arange(ways))]
    while todo:  # back from the last division to single sizes: the part behind each place
        node, part = todo.pop()
        a, b, order = merged[node]
        if order is None:
            out[a] = int(part[-1])
        else:
            before = np.empty(ways, np.int64)
            before[order] = part
            todo += [(a, before), (b, before[::-1])]
    return out


def divide(sizes: list[int], capacity: int = CAPACITY) -> tuple[list[int], int]:
    """Parts for all sizes, none over `capacity`, and their number: the smallest that differencing achieves."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        part = even_division(sizes, ways)
        if np.bincount(part, sizes, minlength=ways).max(initial=0) <= capacity:
            return part, ways
        ways += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most `capacity` tokens.

    Of each piece: the id, start (tokens of the document before it), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset there. Every document ends with
    the token END, which is all that a null or empty text has. Repeated rows are packed each. An
    empty table gives an empty table.
    """
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", *(x.split()[0] for x in SCHEMA.split(", "))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, kind = tokenizer_at(tokenizer_file), None
        sequence, left, size, documents = TaskContext.get().partitionId() << 40, [], 0, 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)

        def placed(pieces: list[tuple]) -> list[tuple]:
            nonlocal sequence
            part, ways = divide([p[2] for p in pieces], capacity)
            filled, out = [0] * ways, []
            for piece, p in zip(pieces, part):
                out.append((*piece, sequence + p, filled[p]))
                filled[p] += piece[2]
            sequence += ways
            return out

        for batch in batches:
            kind = batch.column(0).type
            for low in range(0, batch.num_rows, 256):
                own = batch.slice(low, 256)
                texts = [t or "" for t in own.column(1).to_pylist()]
                full = []
                for key, ids in zip(own.column(0).to_pylist(), tokens.encode(texts)):
                    ids += END.to_bytes(4, "little")
                    total, start = len(ids) // 4, 0
                    while total - start >= capacity:
                        full.append((key, start, capacity, ids[4 * start : 4 * (start + capacity)], total, sequence, 0))
                        sequence, start = sequence + 1, start + capacity
                    documents += 1
                    step = FINE if documents % FINE_EVERY == 0 else capacity
                    for at in range(start, total, step):
                        n = min(step, total - at)
                        left.append((key, at, n, ids[4 * at : 4 * (at + n)], total))
                        size += n
                if full:
                    yield rows(full)
                if size >= GROUP_TOKENS:
                    yield rows(placed(left))
                    left, size = [], 0
        if left:
            yield rows(placed(left))

    return frame.mapInArrow(pack, f"id {frame.schema['id'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("id", id_column)
