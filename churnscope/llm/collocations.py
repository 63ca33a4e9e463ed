"""Phrases whose words occur together far more often than by chance, per language.

Texts are parsed without a list of prefixes to keep: a word whose hash is a multiple of TRIGGER starts
a new chunk, so equal passages fall into equal chunks wherever they stand. Each chunk also holds the
few words behind it that its last phrases need. Every different chunk is stored once with its
frequency, and phrases are counted inside the stored chunks, weighted by it. A phrase belongs to the
chunk that its first word belongs to, so that overlaps count once.

Only phrases that can be frequent are counted by their text: those made of frequent words, pairs and
triples. These sets are bitmaps of fixed size, found one after the other by counting hashes. Where
one bit stands for several phrases, some are counted in vain, but none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.scratch import saved, written
from churnscope.llm.words import _STEP, LOWER, Words, mixed, text_slices
from churnscope.sources.tables import fits_broadcast

LONGEST = 5
MIN_COUNT = 100
TRIGGER = 32
#: Phrases of up to so many words have a bitmap, each of FILTER_BITS (16 MB).
FILTERED_WORDS = 3
FILTER_BITS = 1 << 27
BREAKS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
IN_WORD = ~BREAKS & ~np.isin(np.arange(256), [9, 32])
SPACE, BREAK = 32, 10
SLICE_BYTES = 1 << 22


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings between two offsets each, which may overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


def _chunks(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The chunks of a slice of texts: their text's number, their words, and how many of these are their own.

    Words are parted by a single blank, or by a line end where no phrase may run across.
    """
    data = LOWER[data]
    words = Words(data, offsets, IN_WORD)
    starts, count = words.starts, len(words.starts)
    if not count:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    piece = text + np.cumsum(BREAKS[data])[starts]
    lengths = np.add.reduceat(words.inside.astype(np.int64), starts)
    places = np.concatenate([[0], np.cumsum(lengths + 1)])
    clean = np.full(places[-1], SPACE, np.uint8)
    clean[places[1:-1][piece[1:] != piece[:-1]] - 1] = BREAK
    clean[np.arange(lengths.sum()) + np.repeat(np.arange(count), lengths)] = data[words.inside]
    heads = words.hashes() % np.uint64(TRIGGER) == 0
    heads[words.first[:-1][np.diff(words.first) > 0]] = True
    low = np.flatnonzero(heads)
    high = np.append(low[1:], count)
    last = high.copy()
    for ahead in range(longest - 1):
        at = high + ahead
        last += (at < count) & (piece[np.minimum(at, count - 1)] == piece[high - 1])
    return text[low], _strings(clean, places[low], places[last] - 1), (high - low).astype(np.int32)


def chunk_frequencies(docs: DataFrame, text_column: str, group_column: str, longest: int = LONGEST) -> DataFrame:
    """Every different chunk of the texts of a group: group, chunk, own (its number of own words) and n, its frequency."""
    frame = docs.select(F.coalesce(group_column, F.lit("und")).alias("group"), F.col(text_column).alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in text_slices(batch.column(1)):
                text, chunks, own = _chunks(data, offsets, longest)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + low)), chunks, pa.array(own)], ["group", "chunk", "own"])

    return frame.mapInArrow(parse, "group string, chunk string, own int").groupBy("group", "chunk", "own").agg(F.count("*").alias("n"))


class _Phrases:
    """The words of a slice of chunks, with the hashes of the phrases that start with them.

    own: whether a phrase that starts with the word belongs to the chunk; joined: whether the word
    stands behind another one of its piece; weights: the frequency of the chunk; group: which of
    `names` is its group.
    """

    def __init__(self, groups: pa.Array, own: np.ndarray, n: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        words = Words(data, offsets, IN_WORD)
        counts = np.diff(words.first)
        self.data, self.starts = data, words.starts
        self.ends = self.starts + np.add.reduceat(words.inside.astype(np.int64), self.starts)
        place = np.arange(len(self.starts)) - np.repeat(words.first[:-1], counts)
        self.own, self.weights = place < np.repeat(own, counts), np.repeat(n, counts)
        self.joined = (place > 0) & (data[self.starts - 1] != BREAK)
        coded = groups.dictionary_encode()
        self.names, codes = coded.dictionary, coded.indices.to_numpy()
        self.group = np.repeat(codes, counts)
        salts = [int.from_bytes(hashlib.sha256(g.encode()).digest()[:8], "little") for g in self.names.to_pylist()]
        self.hashes = words.hashes()
        self.singles = mixed(self.hashes + np.array(salts, np.uint64)[self.group])

    def longer(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of `size` words, from those of their first words."""
        left = max(0, len(self.hashes) - size + 1)
        return mixed(keys[:left] * _STEP + self.hashes[size - 1 :])


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each different key, and the sum of its weights."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    heads = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])) if len(keys) else order
    return order[heads], np.add.reduceat(weights[order], heads) if len(keys) else weights


def _mapped(chunks: DataFrame, work: Callable[[_Phrases], pa.RecordBatch], schema: str) -> DataFrame:
    """`work` over the phrases of all chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, own, n = batch.column(0), batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for low, high, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                yield work(_Phrases(groups.slice(low, high - low), own[low:high], n[low:high], data, offsets))

    return chunks.mapInArrow(run, schema)


class HashFilter:
    """A bitmap over hashes, sent to the tasks once. places: the bits to set, one a row."""

    def __init__(self, places: DataFrame, bits: int) -> None:
        place = F.col("place") + 1
        rows = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held")).collect()
        held = np.zeros(-(-bits // 32768) * 4096, np.uint8)
        for bucket, part in rows:
            held[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)
        self.mask, self.sent = np.uint64(bits - 1), places.sparkSession.sparkContext.broadcast(held)

    def has(self, keys: np.ndarray) -> np.ndarray:
        places = keys & self.mask
        return (self.sent.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _candidates(p: _Phrases, filters: list[HashFilter], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2 and more words from each word on: their hashes, and which of them can be frequent."""
    keys, fits = p.singles, np.ones(len(p.singles), bool)
    for size in range(1, longest + 1):
        if size > 1:
            keys, fits = p.longer(keys, size), fits[:-1] & fits[1:]
        if size == 2:
            fits &= p.joined[1:]
        if size <= len(filters):
            fits &= filters[size - 1].has(keys)
        yield keys, fits


def _frequent(chunks: DataFrame, filters: list[HashFilter], min_count: int, bits: int) -> HashFilter:
    """The filter of frequent phrases of one word more than the last of `filters`."""

    def work(p: _Phrases) -> pa.RecordBatch:
        *_, (keys, fits) = _candidates(p, filters, len(filters) + 1)
        at = np.flatnonzero(fits & p.own[: len(keys)])
        places = keys[at] & np.uint64(bits - 1)
        first, n = _sums(places, p.weights[at])
        return pa.RecordBatch.from_arrays([pa.array(places[first].view(np.int64)), pa.array(n)], ["place", "n"])

    counts = _mapped(chunks, work, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return HashFilter(counts.where(F.col("n") >= min_count), bits)


def phrase_counts(chunks: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, bits: int = FILTER_BITS) -> DataFrame:
    """Phrases of up to `longest` words that occur `min_count` times in a group: group, phrase, size and n.

    The phrase of no words stands for every word of the group.
    """
    filters: list[HashFilter] = []
    for _ in range(min(FILTERED_WORDS, longest)):
        filters.append(_frequent(chunks, list(filters), min_count, bits))

    def work(p: _Phrases) -> pa.RecordBatch:
        totals = np.bincount(p.group[p.own], p.weights[p.own], minlength=len(p.names)).astype(np.int64)
        found = [(np.arange(len(p.names)), pa.array([""] * len(p.names)), 0, totals)]
        for size, (keys, fits) in enumerate(_candidates(p, filters, longest), 1):
            at = np.flatnonzero(fits & p.own[: len(keys)])
            first, n = _sums(keys[at], p.weights[at])
            first = at[first]
            found.append((p.group[first], _strings(p.data, p.starts[first], p.ends[first + size - 1]), size, n))
        groups, phrases, sizes, n = zip(*found)
        sizes = np.repeat(np.array(sizes, np.int32), [len(x) for x in n])
        columns = [p.names.take(pa.array(np.concatenate(groups))), pa.concat_arrays(phrases), pa.array(sizes), pa.array(np.concatenate(n))]
        return pa.RecordBatch.from_arrays(columns, ["group", "phrase", "size", "n"])

    counts = _mapped(chunks, work, "group string, phrase string, size int, n long").groupBy("group", "phrase", "size").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    group_column: str = "lang",
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    top: int = 2000,
    bits: int = FILTER_BITS,
) -> DataFrame:
    """The `top` phrases of each group by how much more often they occur than their parts would by chance.

    A phrase is cut where that is least surprising: a, l and r count it and the two parts, n all words
    of the group, and score is floor(1000 * a * n / (l * r)). Phrases that only occur inside a longer
    frequent one are left out. Columns: the group, rank, phrase, a, l, r, n, score.

    Letters A to Z count as small ones. No phrase runs across punctuation or a line end. A null group
    is `und`, null and empty texts have no words, repeated rows count each, and an empty table or one
    without frequent phrases gives an empty table.
    """
    chunks = written(chunk_frequencies(docs, text_column, group_column, longest))
    counts = saved(phrase_counts(chunks, longest, min_count, bits))
    phrases = counts.where("size >= 2").select("group", "phrase", "size", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    part = lambda name: counts.where("size >= 1").select("group", F.col("phrase").alias(f"{name}_phrase"), F.col("n").alias(name))
    totals = counts.where("size = 0").select("group", "n")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    exact = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumns({"l_phrase": joined(F.lit(1), F.col("k")), "r_phrase": joined(F.col("k") + 1, F.col("size"))})
        .join(part("l"), ["group", "l_phrase"])
        .join(part("r"), ["group", "r_phrase"])
        .join(F.broadcast(totals) if fits_broadcast(totals) else totals, "group")
        .withColumn("score", F.expr(f"({exact('a')} * {exact('n')} * 1000) DIV ({exact('l')} * {exact('r')})"))
    )
    scored = cuts.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (
        phrases.where("size > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
        .groupBy("group", joined(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("within"))
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (
        scored.join(inner, ["group", "phrase"], "left")
        .where("within IS NULL OR within < a")
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select(F.col("group").alias(group_column), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
