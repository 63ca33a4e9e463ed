"""Removing passages that repeat, word by word, within or across documents.

Every run of `passage_words` words has a hash. Among the runs that start at `window_words` places
in a row, the one with the smallest hash is kept as a fingerprint (winnowing), and so is the run at
the start of each line. Two texts that share `passage_words + window_words - 1` words in a row,
wherever these begin and end, therefore share a fingerprint, and so do two that share whole lines of
`passage_words` words. Every fingerprint is joined with its first occurrence in the corpus, the
match is extended word by word both ways, and the later copy is deleted. Only built-in column
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.scratch import saved, written
from churnscope.sources.tables import fits_broadcast

PASSAGE_WORDS = 25
WINDOW_WORDS = 25
#: A document is known by its id and its text, so that a missing or repeated id does no harm.
KEY = ["id", "text_hash"]
SPACE = " \t\n\x0b\f\r"
LOW_BITS = 0xFFFFFFFF
ALL_WORDS = 0x7FFFFFFF
#: So many keys of texts (two integers each) are sent to every task; more are joined by shuffle.
MOST_SENT_KEYS = 1_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _pieces(text: Column) -> Column:
    """The words of a text, each with the blanks before it.

    A line end before the text and a last word on a line of its own are added, so that every line
    starts with a line end and the blanks at the end of the text belong to a word.
    """
    return F.regexp_extract_all(F.concat(F.lit("\n"), text, F.lit("\n.")), F.lit(r"\s*\S+"), F.lit(0))


def _hashes(pieces: Column) -> Column:
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda x: F.xxhash64(F.ltrim(x, F.lit(SPACE))))


def _over(values: Column, n: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Every `n` neighbours of an array combined, from results over 1, 2, 4 and so on of them."""
    steps, have = [], 1
    while have < n:
        steps.append(min(have, n - have))
        have += steps[-1]

    def wider(found: Column, step: Column) -> Column:
        left = F.greatest(F.size(found) - step, F.lit(0))
        return F.zip_with(F.slice(found, F.lit(1), left), F.slice(found, step + 1, left), lambda x, y: combine(x, y))

    return F.aggregate(F.array(*map(F.lit, steps)), values, wider) if steps else values


def _winnowed(text: Column, passage_words: int, window_words: int) -> Column:
    """The fingerprints of a text: hash, place of the first word, and words since the same one before."""

    def chosen(pieces: Column, prints: Column) -> Column:
        placed = F.transform(prints, lambda x, at: x.bitwiseAND(F.lit(~LOW_BITS)).bitwiseOR(at.cast("long")))
        least = F.transform(_over(placed, window_words, F.least), lambda x: x.bitwiseAND(F.lit(LOW_BITS)).cast("int"))
        heads = F.transform(F.slice(pieces, F.lit(1), F.size(prints)), lambda x, at: F.when(F.contains(x, F.lit("\n")), at))
        places = F.array_distinct(F.concat(least, F.filter(heads, lambda x: x.isNotNull())))
        return F.sort_array(F.transform(places, lambda at: F.struct(F.get(prints, at).alias("print"), at.alias("at"))))

    def with_last(found: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            last = F.get(found, i - 1)
            return F.struct(x["print"].alias("print"), x["at"].alias("at"), F.when(last["print"] == x["print"], x["at"] - last["at"]).alias("since"))

        return F.transform(found, one)

    return _let(_pieces(text), lambda p: _let(_over(_hashes(p), passage_words, F.xxhash64), lambda h: _let(chosen(p, h), with_last)))


def _equal_runs(words: Column, others: Column, shift: Column, passage_words: int) -> Column:
    """Where `words` equal the `others` that stand `shift` places earlier, for `passage_words` words at least:
    the first place of each run and the one behind it."""
    skip, other_skip = F.greatest(shift, F.lit(0)), F.greatest(-shift, F.lit(0))
    length = F.least(F.size(words) - skip, F.size(others) - other_skip)
    equal = F.zip_with(F.slice(words, skip + 1, length), F.slice(others, other_skip + 1, length), lambda x, y: x == y)
    breaks = F.filter(F.transform(equal, lambda x, at: F.when(~x, at)), lambda x: x.isNotNull())

    def runs(ends: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(ends, lambda x: x + 1))
        every = F.zip_with(F.slice(starts, F.lit(1), F.size(ends)), ends, lambda a, b: F.struct((a + skip).alias("low"), (b + skip).alias("high")))
        return F.filter(every, lambda r: r["high"] - r["low"] >= passage_words)

    return _let(F.concat(breaks, F.array(length)), runs)


def repeated_runs(texts: DataFrame, passage_words: int = PASSAGE_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per text with any, the runs of words that repeat an earlier passage.

    Earlier means in a document with a smaller id (then text hash), or before in the same one.
    The first occurrence of every passage stays: each run found has an equal one before it.
    """
    # One row a text, as a table: exploded and as a checkpoint, the fingerprints take four times the space.
    found = written(texts.select(*KEY, _winnowed(F.col("text"), passage_words, window_words).alias("found")))
    prints = found.select(*KEY, F.explode("found").alias("found")).select(*KEY, "found.*")
    place = F.struct(*KEY, "at")
    heads = prints.where("since is null")
    first = heads.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    across = (
        heads.join(first, "print")
        .where(place != F.col("first"))
        .select(*KEY, F.col("first.id").alias("other_id"), F.col("first.text_hash").alias("other_hash"), (F.col("at") - F.col("first.at")).alias("shift"))
    )
    within = prints.where("since > 0").select(*KEY, F.col("id").alias("other_id"), F.col("text_hash").alias("other_hash"), F.col("since").alias("shift"))
    matches = saved(across.union(within).groupBy(*KEY, "other_id", "other_hash").agg(F.collect_set("shift").alias("shifts")))
    # A copy of a whole text repeats all of it, which needs no comparison.
    copied = (F.col("text_hash") == F.col("other_hash")) & ~F.col("id").eqNullSafe(F.col("other_id"))
    whole = F.array(F.struct(F.lit(0).alias("low"), F.lit(ALL_WORDS).alias("high")))
    compared = matches.where(~copied)
    asked = compared.select(*KEY).union(compared.select("other_id", "other_hash")).distinct().toDF("asked_id", "asked_hash")
    same = F.col("id").eqNullSafe(F.col("asked_id")) & (F.col("text_hash") == F.col("asked_hash"))
    asked = F.broadcast(asked) if fits_broadcast(asked, MOST_SENT_KEYS) else asked
    known = written(texts.join(asked, same, "left_semi").dropDuplicates(KEY))
    own = known.toDF("own_id", "own_hash", "own_text")
    other = known.toDF("source_id", "source_hash", "source_text")
    runs = _let(
        _hashes(_pieces(F.col("own_text"))),
        lambda a: _let(
            _hashes(_pieces(F.col("source_text"))),
            lambda b: F.flatten(F.transform("shifts", lambda shift: _equal_runs(a, b, shift, passage_words))),
        ),
    )
    return (
        compared.join(other, F.col("other_id").eqNullSafe(F.col("source_id")) & (F.col("other_hash") == F.col("source_hash")))
        .join(own, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
        .select(*KEY, runs.alias("runs"))
        .union(matches.where(copied).select(*KEY, whole))
        .groupBy(*KEY)
        .agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
        .where(F.size("runs") > 0)
    )


def _without(text: Column, runs: Column) -> Column:
    """A text without some runs of its words, and how many lines or parts of lines these were.

    A line that goes as a whole takes its line end along; a line of which something is left keeps it.
    """
    blanks = lambda piece: F.regexp_extract(piece, r"^\s*", 0)

    def joined(before: Column, behind: Column) -> Column:
        a, b = blanks(before), blanks(behind)
        ends = F.regexp_replace(b, r"^[^\n]+", "")
        between = F.when(ends == "", F.when(F.contains(a, F.lit("\n")), a).otherwise(b)).otherwise(F.concat(F.regexp_replace(a, r"\n?[^\n]*\z", ""), ends))
        return F.concat(between, F.ltrim(behind, F.lit(SPACE)))

    def rest(pieces: Column, kept: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), kept)  # one longer than `kept`; the null from that is not joined
        piece = lambda at, last: F.when(at == last + 1, F.get(pieces, at)).otherwise(joined(F.get(pieces, last + 1), F.get(pieces, at)))
        return F.array_join(F.zip_with(kept, before, piece), "")

    def result(pieces: Column) -> Column:
        # The last piece is the one that was added.
        places = F.sequence(F.lit(0), F.size(pieces) - 2)
        goes = F.concat(F.transform(places, lambda at: F.exists(runs, lambda r: (r["low"] <= at) & (at < r["high"]))), F.array(F.lit(False)))
        return _let(goes, lambda flags: without(pieces, flags))

    def without(pieces: Column, goes: Column) -> Column:
        kept = F.filter(F.transform(goes, lambda x, at: F.when(~x, at)), lambda at: at.isNotNull())
        parts = F.filter(pieces, lambda x, at: F.get(goes, at) & (F.contains(x, F.lit("\n")) | ~F.get(goes, at - 1)))
        inner = _let(_let(kept, lambda k: rest(pieces, k)), lambda x: F.substring(x, F.lit(2), F.length(x) - 3))
        return F.struct(inner.alias("text"), F.size(parts).alias("n"))

    return _let(_pieces(text), result)


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_words: int = PASSAGE_WORDS,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """`docs` with every later copy of a repeated passage cut from its text.

    Adds lines_removed (int), the number of lines and parts of lines cut. All rows and other columns
    stay as they are, whatever their names. A null text stays null, an empty one empty; a text that
    only repeats others becomes empty. Blanks between words are not compared. Rows equal in id and
    text are one document and are treated alike. An empty table gives an empty table.
    """
    text = F.col(text_column)
    texts = docs.where(text.isNotNull()).select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    cuts = (
        repeated_runs(texts, passage_words, window_words)
        .withColumnRenamed("id", "_cut_id")
        .withColumnRenamed("text_hash", "_cut_hash")
    )
    text, runs = F.col("_row")[text_column], F.col("runs")
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
        .join(cuts, F.col("_row")[id_column].eqNullSafe(F.col("_cut_id")) & (F.xxhash64(text) == F.col("_cut_hash")), "left")
        .select("_row", F.when(runs.isNotNull(), _without(text, runs)).alias("_left"))
        .select(
            *((F.when(F.col("_left").isNull(), F.col("_row")[c]).otherwise(F.col("_left.text")) if c == text_column else F.col("_row")[c]).alias(c) for c in docs.columns),
            F.coalesce("_left.n", F.lit(0)).alias("lines_removed"),
        )
    )
