"""Joining documents whose sets of word n-grams are nearly the same.

Each set gets a MinHash signature, cut into bands. Sets that agree in a band are candidates. The
candidates' texts are then compared on their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import components
from churnscope.llm.scratch import saved
from churnscope.llm.words import LOWER, SPACES, Words, mixed, text_slices

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Of pairs just as similar as asked, the share that the bands find, and the hashes spent on it.
RECALL, MOST_HASHES = 0.999, 144
#: Texts compared at once; a larger cluster of candidates is compared block by block.
BLOCK = 512
COLUMNS = 4096


def choose_bands(similarity: float, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands with which `most_hashes` hashes give that recall."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def _text_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, the number before each text, and two hashes of each text's word sequence."""
    words = Words(LOWER[data], offsets, ~SPACES)
    hashes = words.hashes()
    shingles, _, before = words.shingles(hashes, size)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.first[:-1], np.diff(words.first)).astype(np.uint64)
    whole = []
    for seed in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)))])
        whole.append((sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64))
    return shingles, before, np.stack(whole)


def signatures(docs: DataFrame, bands: int, rows: int, size: int = SHINGLE_WORDS) -> DataFrame:
    """For each row (id, text) with a word: two hashes of its word sequence and one of each band."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), 1 << 19):
                shingles, before, whole = _text_shingles(data, offsets, size)
                some = np.flatnonzero(np.diff(before))
                if not len(some):
                    continue
                found = np.zeros((len(some), bands), np.uint64)
                for at, factor in enumerate(factors):
                    smallest = np.minimum.reduceat(shingles * factor, before[some])
                    found[:, at // rows] = mixed(found[:, at // rows] + smallest + np.uint64(at))
                keys = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))
                ids = batch.column(0).slice(low, high - low).take(pa.array(some))
                yield pa.RecordBatch.from_arrays([ids, pa.array(whole[0][some]), pa.array(whole[1][some]), keys], ["id", "h1", "h2", "bands"])

    return docs.mapInArrow(sign, "id long, h1 long, h2 long, bands array<long>")


def common_counts(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many values each set has in common with each of the others; all are sorted and distinct."""
    out = np.zeros((len(sets), len(others)), np.float32)
    values, other_values = np.concatenate(sets), np.concatenate(others)
    known = np.intersect1d(values, other_values)
    if sets is others:  # a value of one set alone joins none
        known, n = np.unique(values, return_counts=True)
        known = known[n > 1]
    placed = []
    for own, column in ((sets, values), (others, other_values)):
        at = np.minimum(np.searchsorted(known, column), max(len(known) - 1, 0))
        real = known[at] == column if len(known) else np.zeros(len(column), bool)
        placed.append((np.repeat(np.arange(len(own)), list(map(len, own)))[real], at[real]))
    for low in range(0, len(known), COLUMNS):
        parts = []
        for (row, at), own in zip(placed, (sets, others)):
            part = np.zeros((len(own), min(COLUMNS, len(known) - low)), np.float32)
            inside = (at >= low) & (at < low + COLUMNS)
            part[row[inside], at[inside] - low] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def _compare(rows: list[tuple[int, int, int, np.ndarray]], same: bool, similarity: float) -> Iterator[tuple[int, int, int]]:
    """From rows (side, id, copies, set): (id, copies linked to it, a linked id that keeps the links connected)."""
    sides = [[r for r in rows if r[0] == side] for side in ((0,) if same else (0, 1))]
    left, right = sides[0], sides[-1]
    if not left or not right:
        return
    sets = [r[3] for r in left]
    others = sets if same else [r[3] for r in right]
    common = common_counts(sets, others)
    sizes = [np.array(list(map(len, x)), np.float32) for x in (sets, others)]
    linked = common >= np.float32(similarity) * (sizes[0][:, None] + sizes[1] - common) - 1e-3
    if same:
        np.fill_diagonal(linked, False)
    ids, copies = ([np.array([r[k] for r in x], np.int64) for x in (left, right)] for k in (1, 2))
    for a, b, view in ((0, 1, linked), (1, 0, linked.T))[: 1 if same else 2]:
        for at in np.flatnonzero(view.any(1)):
            yield int(ids[a][at]), int(view[at] @ copies[b]), -1
    todo = np.ones(len(left), bool)  # links that span each component: from one text to all it reaches first
    unseen = np.ones(len(right), bool)
    while todo.any():
        level = [int(np.flatnonzero(todo)[0])]
        todo[level] = False
        if same:
            unseen[level] = False
        while level:
            at = level.pop()
            near = np.flatnonzero(linked[at] & unseen)
            unseen[near] = False
            for x in near:
                yield int(ids[0][at]), 0, int(ids[1][x])
                if same:
                    todo[x] = False
                    level.append(int(x))
                else:
                    more = np.flatnonzero(linked[:, x] & todo)
                    todo[more] = False
                    for y in more:
                        yield int(ids[0][y]), 0, int(ids[1][x])
                        level.append(int(y))


def compared(members: DataFrame, similarity: float, size: int = SHINGLE_WORDS) -> DataFrame:
    """Links within each task's texts: of rows (task, same, side, id, copies, text), ordered by task in each partition."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, same, rows = None, True, []

        def result() -> Iterator[pa.RecordBatch]:
            found = list(_compare(rows, same, similarity)) if len(rows) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "other"])

        for batch in batches:
            tasks, sames, sides, ids, copies = (batch.column(k).to_pylist() for k in range(5))
            for low, high, data, offsets in text_slices(batch.column(5), 1 << 19):
                shingles, before, _ = _text_shingles(data, offsets, size)
                for k in range(low, high):
                    if tasks[k] != task:
                        yield from result()
                        task, same, rows = tasks[k], sames[k], []
                    if rows and rows[-1][1] == ids[k]:
                        continue
                    rows.append((sides[k], ids[k], copies[k], np.unique(shingles[before[k - low] : before[k - low + 1]])))
        yield from result()

    return members.mapInArrow(compare, "id long, links long, other long")


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, size: int = SHINGLE_WORDS
) -> DataFrame:
    """Every document with its class and its number of links.

    Two documents are linked if their sets of `size`-word n-grams have at least that Jaccard
    similarity; a text of fewer words is one n-gram. Words lie between ASCII white space, A to Z
    count as small letters. class_id is the smallest id that links lead to, links the number of
    linked documents, exact copies among them. A null text or one without words has no links. Ids
    are whole numbers and name one text each; a repeated row counts as a copy. An empty table gives
    an empty table.

    Texts equal word by word are compared once. Texts whose signatures agree in a band, and those
    reached through them, form a cluster of candidates; each cluster is compared in blocks of BLOCK
    texts, so that a huge one is spread over many tasks and no pair is ever written out.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    bands, per_band = choose_bands(similarity)
    signed = saved(signatures(rows.where("text is not null and id is not null"), bands, per_band, size))
    texts = saved(signed.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.min("bands").alias("bands")))
    keys = texts.select("first", F.posexplode("bands").alias("band", "key"))
    heads = keys.groupBy("band", "key").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head != last")
    near = keys.join(heads, ["band", "key"]).select(F.col("first").alias("a"), F.col("head").alias("b"))
    clusters = components(near).withColumnRenamed("node", "first")
    found = _links(rows, texts, clusters, similarity, size)
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    spans = found.where("other >= 0").select(F.col("id").alias("a"), F.col("other").alias("b"))
    grouped = components(spans).withColumnRenamed("node", "first")
    least = grouped.groupBy("root").agg(F.min("first").alias("class_id"))
    classes = texts.join(links, "first", "left").join(grouped.join(least, "root"), "first", "left").select(
        "h1", "h2", F.coalesce("class_id", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    placed = signed.select("id", "h1", "h2").join(classes, ["h1", "h2"]).select("id", "class_id", "links")
    rest = rows.where("text is null or id is null or not text rlike '[^ \\\\t-\\\\r]'").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return placed.union(rest).withColumnRenamed("id", id_column)


def _links(rows: DataFrame, texts: DataFrame, clusters: DataFrame, similarity: float, size: int) -> DataFrame:
    """Compare the texts of each cluster: all of a small one at once, a large one as pairs of blocks."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sizes = clusters.groupBy("root").agg(F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    members = (
        clusters.join(sizes, "root")
        .join(texts.select("first", "copies"), "first")
        .withColumn("blocks", blocks)
        .withColumn("block", block)
    )
    with_text = rows.join(members, F.col("id") == F.col("first"))
    pairs = with_text.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "with"), F.greatest("block", "with")
    tasks = pairs.select(
        F.xxhash64("root", low, high).alias("task"),
        (F.col("block") == F.col("with")).alias("same"),
        F.when(F.col("block") <= F.col("with"), 0).otherwise(1).alias("side"),
        "id",
        "copies",
        "text",
    )
    return saved(compared(tasks.repartition("task").sortWithinPartitions("task", "id"), similarity, size))
