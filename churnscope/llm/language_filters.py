"""Telling the language of a text with Bloom filters of character n-grams.

One filter per language holds the n-grams that are frequent in it. The filters are stored side by
side: each position has one bit per language, so a single lookup returns all languages that hold
an n-gram. A text's languages are ranked by how many of its n-grams they hold, less the share that
the filter would take by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.characters import GramCounter, packed_grams, string_slices
from churnscope.llm.words import mixed, per_text

ORDER, BITS = 4, 15
#: An n-gram belongs to a language from this share of its n-grams on: 1 / LEAST_SHARE n-grams a language at most.
LEAST_SHARE = 2e-5
POSITIONS = 1 << 21
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each character code its small letter, or a blank if it is no letter."""
    text = [chr(c) for c in range(1 << 16)]
    return np.array([ord(x.lower()[0]) if x.isalpha() else 32 for x in text], np.uint32)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams that end in a letter or the blank behind one; the number before each text; letters per text."""
    grams, before = packed_grams([t + " " for t in texts], ORDER, BITS, _letters())
    last, previous = grams & np.uint64(2**BITS - 1), grams >> np.uint64(BITS) & np.uint64(2**BITS - 1)
    letter = last != 32
    kept = letter | ((previous != 32) & (previous != 0))
    return grams[kept], np.searchsorted(np.flatnonzero(kept), before), per_text(letter, before)


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram stands in the texts of each language: of rows (lang, text), none null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, GramCounter] = {}
        names = ["lang", "gram", "n"]

        def rows(lang: str) -> Iterator[pa.RecordBatch]:
            for grams, n in counters[lang].take():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], names)

        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column(0), lang))
                for _, part in string_slices(own.column(1)):
                    counters.setdefault(lang, GramCounter()).add(_grams(part)[0])
                if counters[lang].full():
                    yield from rows(lang)
        for lang in counters:
            yield from rows(lang)

    return texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilters:
    """Bloom filters of all languages in one table: a row of 64-bit masks for every 64 languages."""

    def __init__(self, languages: list[str], grams: list[np.ndarray]) -> None:
        self.languages = languages
        self.table = np.zeros((-(-len(languages) // 64), POSITIONS), np.uint64)
        self.chance = []
        for at, own in enumerate(grams):
            row, bit = self.table[at // 64], np.uint64(1 << at % 64)
            for places in self._places(own):
                row[places] |= bit
            self.chance.append(float(np.mean(row & bit != 0)) ** 2)
        if len(languages) <= 8:
            self.table = self.table.astype(np.uint8)

    @staticmethod
    def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mixed(grams)
        return spread & np.uint64(POSITIONS - 1), spread >> np.uint64(43)

    def shares(self, grams: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams in the filter, corrected for chance."""
        first, second = self._places(grams)
        total, out = np.maximum(np.diff(before), 1), np.zeros((len(before) - 1, len(self.languages)))
        for word, row in enumerate(self.table):
            masks = row[first] & row[second]
            for at in range(64 * word, min(64 * word + 64, len(self.languages))):
                hits = per_text(masks & masks.dtype.type(1 << at % 64) != 0, before) / total
                out[:, at] = np.clip((hits - self.chance[at]) / (1 - self.chance[at]), 0, 1)
        return out


def fit_filters(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> LanguageFilters:
    """Filters of the frequent n-grams of every language, counted over all labelled rows.

    The driver gets 1 / LEAST_SHARE n-grams a language at most.
    """
    texts = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    counts = gram_counts(texts)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rows = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "gram").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    own, grams = np.array(rows["lang"].to_pylist(), object), np.asarray(rows["gram"]).view(np.uint64)
    return LanguageFilters(languages, [grams[own == x] for x in languages])


def predict_language(docs: DataFrame, filters: LanguageFilters, id_column: str = "doc_id", text_column: str = "text", *extra: Column) -> DataFrame:
    """The language of every document, from its text alone: id, `extra`, lang_pred and score.

    score: the share of the text's n-grams that the language's filter holds, from 0 to 1; ties go
    to the language first by name. A text that is null or has no letter is "und" with score 0, and
    so is every text if nothing was learned. An empty table gives an empty table.
    """
    frame = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"), *extra)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in string_slices(batch.column(0)):
                grams, before, letters = _grams(texts)
                own = batch.slice(low, len(texts))
                if filters.languages:
                    shares = filters.shares(grams, before)
                    best = shares.argmax(1)
                    found = [filters.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
                    score = np.where(letters > 0, shares.max(1), 0.0)
                else:
                    found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns[1:], pa.array(found), pa.array(score)], [*own.schema.names[1:], "lang_pred", "score"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema[1:])
    return frame.mapInArrow(predict, f"{kept}, lang_pred string, score double").withColumnRenamed("id", id_column)
