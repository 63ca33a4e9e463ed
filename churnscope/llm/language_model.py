"""Judging text by an interpolated, modified Kneser-Ney model of characters.

The model is learned from trusted text. It is nothing but tables of n-gram counts, spread over the
cluster. To score documents, they are packed into blocks; the different n-grams of each block are
joined with the counts, order by order, and the resulting probabilities go back to the block. So
what moves grows with the blocks' vocabularies, not with every character of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.characters import GramCounter, counted, packed_grams, string_slices
from churnscope.llm.scratch import saved

ORDER, BITS = 4, 15
BLOCK_CHARS = 32_000_000
#: How blocks are compressed on their way through the shuffle.
PACKED = ("zstd", 6)
#: Up to so many trusted ids are sent to all machines; more are joined by a shuffle, with their texts.
MOST_IDS = 2_000_000
#: Of the trusted documents of a language, the share whose perplexity is acceptable.
TRUSTED_SHARE = 0.998
#: Documents are judged as if they had so many more characters of their language's usual surprise.
STEADY_CHARS = 100


def _low(order: int) -> int:
    return (1 << BITS * order) - 1


def gram_counts(texts: DataFrame) -> DataFrame:
    """(gram, n): how often each run of ORDER characters stands in the column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = GramCounter()

        def rows() -> Iterator[pa.RecordBatch]:
            for grams, n in counter.take():
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

        for batch in batches:
            for _, part in string_slices(batch.column(0)):
                counter.add(packed_grams(part, ORDER, BITS)[0])
            if counter.full():
                yield from rows()
        yield from rows()

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Count tables of every order, the contexts' totals and the discounts.

    The highest order counts occurrences; each lower one counts the different characters seen
    before an n-gram.
    """

    def __init__(self, counts: DataFrame) -> None:
        self.counts, self.contexts = {ORDER: saved(counts)}, {}
        for order in range(ORDER - 1, 0, -1):
            gram = F.col("gram").bitwiseAND(_low(order)).alias("gram")
            self.counts[order] = saved(self.counts[order + 1].select(gram).groupBy("gram").agg(F.count("*").alias("n")))
        for order, table in self.counts.items():
            of = table.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
            table = table.withColumn("off", self._discount(list(of)))
            self.counts[order] = table
            self.contexts[order] = table.groupBy(F.shiftright("gram", BITS).alias("context")).agg(
                F.sum("n").alias("total"), F.sum("off").alias("kept_back")
            )
        self.characters = self.counts[1].count() + 1

    @staticmethod
    def _discount(of: list[int]) -> Column:
        """What to take off a count of 1, 2 and more, from how many n-grams have each small count."""
        share = of[0] / (of[0] + 2 * of[1]) if of[0] else 0.5
        off = [min(max(k - (k + 1) * share * of[k] / of[k - 1], 0.1), k - 0.1) if of[k - 1] else 0.5 * k for k in (1, 2, 3)]
        n = F.col("n")
        return F.when(n == 1, off[0]).when(n == 2, off[1]).otherwise(off[2])

    def probabilities(self, grams: DataFrame, order: int = ORDER) -> DataFrame:
        """(gram, p) for different n-grams: the probability of the last character after the others."""
        if not order:
            return grams.withColumn("p", F.lit(1 / self.characters))
        shorter = F.col("gram").bitwiseAND(_low(order - 1))
        below = self.probabilities(grams.select(shorter.alias("gram")).distinct(), order - 1)
        counts = self.counts[order].select("gram", (F.col("n") - F.col("off")).alias("own"))
        return (
            grams.join(counts, "gram", "left")
            .withColumn("context", F.shiftright("gram", BITS))
            .join(self.contexts[order], "context", "left")
            .withColumn("shorter", shorter)
            .join(below.select(F.col("gram").alias("shorter"), F.col("p").alias("lower")), "shorter")
            .select("gram", F.expr("(coalesce(own, 0) + coalesce(kept_back, 1) * lower) / coalesce(total, 1)").alias("p"))
        )


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """The rows of a partition in numbered blocks of about BLOCK_CHARS characters."""
    number, kept, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            kept.append(batch.slice(low, 512))
            size += kept[-1].column(0).nbytes
            if size >= BLOCK_CHARS:
                yield number, kept
                number, kept, size = number + 1, [], 0
    if kept:
        yield number, kept


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in _in_blocks(batches):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec(PACKED[0], compression_level=PACKED[1]))
        with pa.ipc.new_stream(sink, rows[0].schema, options=options) as out:
            for b in rows:
                out.write_batch(b)
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "docs"])


def _block_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in _in_blocks(batches):
        counter = GramCounter()
        for batch in rows:
            for _, texts in string_slices(batch.column(0)):
                counter.add(packed_grams(texts, ORDER, BITS)[0])
        for grams, _ in counter.take():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), number)), pa.array(grams.view(np.int64))], ["block", "gram"])


def surprise(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Each row of `docs`, whose first column is `text`, without it but with n_chars and bits: the model's
    surprise over all its characters.

    `docs` is read twice and must give the same rows in the same order, as files do; a block that
    has changed in between is an error.
    """
    kept = docs.schema[1:]
    blocks = docs.mapInArrow(_packed, "block long, docs binary")
    asked = docs.mapInArrow(_block_grams, "block long, gram long")
    answers = asked.join(model.probabilities(asked.select("gram").distinct()), "gram").select("block", "gram", (-F.log2("p")).alias("bits"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(right["gram"]).view(np.uint64))
        known, bits = np.asarray(right["gram"]).view(np.uint64)[order], np.append(np.asarray(right["bits"])[order], 0)
        found = []
        for packed in left["docs"]:
            for batch in pa.ipc.open_stream(packed.as_py()):
                for low, texts in string_slices(batch.column(0)):
                    grams, before = packed_grams(texts, ORDER, BITS)
                    total = np.concatenate([[0.0], np.cumsum(bits[_places(known, grams)])])
                    own = batch.slice(low, len(texts)).columns[1:]
                    columns = [*own, pa.array(np.diff(before)), pa.array(total[before[1:]] - total[before[:-1]])]
                    found.append(pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "n_chars", "bits"]))
        return pa.Table.from_batches(found)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"{kinds}, n_chars long, bits double")


def _places(known: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The place in `known` of each n-gram; an error if one is not there."""
    if not len(grams):
        return np.zeros(0, np.int64)
    different, _ = counted(grams)
    table_bits = np.uint64(22)
    slot = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> (np.uint64(64) - table_bits)
    table = np.zeros(1 << int(table_bits), np.int32)
    at = np.searchsorted(known, different)
    if not len(known) or (known[np.minimum(at, len(known) - 1)] != different).any():
        raise ValueError("the documents changed between two reads; save them first")
    table[slot(different)] = at
    out = table[slot(grams)]
    missed = np.flatnonzero(known[out] != grams)
    out[missed] = np.searchsorted(known, grams[missed])
    return out


def judge_by_model(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Every document's id, language, perplexity a character, its limit there, and whether it is kept.

    Trusted text is that of documents that `labels` (doc_id, quality) marks 1; nothing is left out of
    it. A document is kept if its perplexity is at most that of TRUSTED_SHARE of the trusted documents
    of its language, or of all trusted ones if the language has none; short documents are drawn
    towards their language's mean. A text without characters has no perplexity and is kept, as is
    every document if no text is trusted. A null language is one of its own. Repeated rows are judged
    alike. An empty table gives an empty table.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("id")).distinct().withColumn("trusted", F.lit(True))
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    few = good.limit(MOST_IDS + 1).count() <= MOST_IDS
    model = KneserNey(gram_counts(own.where("text is not null").join(F.broadcast(good) if few else good, "id", "left_semi")))
    scored = saved(surprise(own.select("text", "id", "lang"), model)).join(good, "id", "left")
    trusted = scored.where("trusted and n_chars > 0")
    steady = (F.col("bits") + STEADY_CHARS * F.col("usual")) / (F.col("n_chars") + STEADY_CHARS)
    usual = trusted.groupBy("lang").agg((F.sum("bits") / F.sum("n_chars")).alias("usual")).withColumnRenamed("lang", "of_lang")
    limits = (
        trusted.join(usual, F.col("lang").eqNullSafe(F.col("of_lang")))
        .groupBy("of_lang")
        .agg(F.first("usual").alias("usual"), F.percentile_approx(steady, TRUSTED_SHARE, 10_000).alias("limit"))
    )
    overall = limits.agg(F.avg("usual").alias("any_usual"), F.max("limit").alias("any_limit"))
    return (
        scored.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .join(F.broadcast(overall))
        .withColumn("usual", F.coalesce("usual", "any_usual"))
        .withColumn("limit", F.coalesce("limit", "any_limit"))
        .select(
            F.col("id").alias(id_column),
            F.col("lang").alias(lang_column),
            F.when(F.col("n_chars") > 0, F.pow(F.lit(2.0), F.col("bits") / F.col("n_chars"))).alias("perplexity"),
            F.pow(F.lit(2.0), steady).alias("steady_perplexity"),
            F.pow(F.lit(2.0), "limit").alias("most"),
            F.coalesce((F.col("n_chars") == 0) | (steady <= F.col("limit")), F.lit(True)).alias("kept"),
        )
    )
