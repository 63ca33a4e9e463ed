"""Rules on the shape of a text, judged together by an isolation forest.

Each document gets simple statistics: words, symbols, repeated lines, repeated wording. Two
fixed limits reject the plainest junk. For the rest, random splits of the statistics isolate
unusual documents after few cuts; how few is too few is set on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.scratch import saved
from churnscope.llm.words import SPACES, Words, mixed, per_text, text_slices

REPEAT_WORDS = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
TREES, ROWS_PER_TREE, DEPTH = 128, 256, 8
SAMPLE_ROWS = 8192
#: Of a tree's rows, those drawn from all documents; the others are labelled good, so that junk stays rare among them.
MIXED_ROWS = 16
#: Statistics are taken per word, as if each text had so many more usual words: a few words prove little.
STEADY_WORDS = 30
#: Share of the documents labelled good that the forest may not reject.
KEPT_GOOD = 0.995
BYTES = np.arange(256)
SYMBOLS = np.isin(BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = (BYTES >= 65) & (BYTES <= 90)
MARKS = (BYTES > 32) & (BYTES < 127) & ~UPPER & ~((BYTES >= 97) & (BYTES <= 122)) & ~((BYTES >= 48) & (BYTES <= 57))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
FAILED = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window of eight words found twice or more in that text."""
    windows, at, before = words.shingles(words.hashes(), REPEAT_WORDS)
    windows ^= mixed(np.repeat(np.arange(1, len(before), dtype=np.uint64), np.diff(before)))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(before) - 1, np.int64)
    hit = at[twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows]
    steps = np.zeros(len(words.starts) + REPEAT_WORDS + 1, np.int32)
    np.add.at(steps, hit, 1)
    np.add.at(steps, hit + REPEAT_WORDS, -1)
    return per_text(np.cumsum(steps)[: len(words.starts)] > 0, words.first)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets, ~SPACES)
            raw, edges = data.tobytes(), offsets.tolist()
            columns = [
                np.diff(words.first),
                per_text(words.inside & ((data & 0xC0) != 0x80), offsets),
                per_text(SYMBOLS[data], offsets),
                np.array([_repeated_lines(raw[a:b]) for a, b in zip(edges, edges[1:])], np.int64),
                _repeated_words(words),
                per_text(UPPER[data], offsets),
                per_text(MARKS[data], offsets),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), *(pa.array(c, pa.int64()) for c in columns)], [batch.schema.names[0], *COUNTS]
            )


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every document with COUNTS of its whole text; a null text counts as empty."""
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()
    return frame.mapInArrow(_measure, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def _features(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Roots of the characters, symbols, capitals and other marks per word; a root parts few from none.

    Repeated wording has its own fixed limit.
    """
    words, chars, symbols, upper, marks = (
        np.asarray(batch.column(c), float) for c in ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks")
    )
    return np.stack([np.sqrt(x / (words + STEADY_WORDS)) for x in (chars + 6 * STEADY_WORDS, symbols, upper, np.maximum(marks - symbols, 0))], 1)


class IsolationForest:
    """Random binary splits of rows; odd rows end up alone after few of them."""

    def __init__(self, rows: np.ndarray, good: np.ndarray, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((TREES, nodes), np.int8)
        self.limit = np.full((TREES, nodes), np.inf)
        self.path = np.zeros((TREES, nodes))
        few = MIXED_ROWS if len(good) else ROWS_PER_TREE
        for tree in range(TREES):
            own = [x[random.permutation(len(x))[:n]] for x, n in ((rows, few), (good, ROWS_PER_TREE - few))]
            self._grow(tree, 0, 0, np.concatenate(own), random)
        self.usual = self._further(min(few, len(rows)) + min(ROWS_PER_TREE - few, len(good))) or 1.0

    @staticmethod
    def _further(n: int) -> float:
        """Mean number of splits that would still part n rows."""
        return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, random: np.random.Generator) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == DEPTH or not len(varied):
            path = depth + self._further(len(rows))
            level = [node]
            while level:  # rows that have arrived fall through to the left
                self.path[tree, level[0]] = path
                level = [2 * level[0] + 1] if 2 * level[0] + 1 < self.path.shape[1] else []
            return
        f = int(random.choice(varied))
        limit = random.uniform(low[f], high[f])
        self.feature[tree, node], self.limit[tree, node] = f, limit
        right = rows[:, f] > limit
        self._grow(tree, 2 * node + 1, depth + 1, rows[~right], random)
        self._grow(tree, 2 * node + 2, depth + 1, rows[right], random)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the odder."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, limit, path in zip(self.feature, self.limit, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += path[node]
        return 2 ** (-total / TREES / self.usual)


def _good(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    return statistics.join(labels.where("quality = 1").select(F.col("doc_id").alias("id")).distinct(), "id", "left_semi")


def fit_forest(statistics: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """A forest grown on SAMPLE_ROWS documents and as many labelled good, at most, drawn by the hash of
    their id; None if there are no documents."""
    rows, good = (
        _features(x.orderBy(F.xxhash64("id"), *COUNTS).limit(SAMPLE_ROWS).select(*COUNTS).toArrow())
        for x in (statistics, _good(statistics.where(f"not ({FAILED})"), labels))
    )
    return IsolationForest(rows, good) if len(rows) else None


def _limit_from_labels(scored: DataFrame, labels: DataFrame) -> float:
    """The lowest limit above which at most 1 - KEPT_GOOD of the good documents score."""
    bins = (
        _good(scored.where("not base_failed"), labels)
        .groupBy(F.ceil(F.col("score") * 1000).alias("bin"))
        .count()
        .collect()
    )
    left = (1 - KEPT_GOOD) * sum(b["count"] for b in bins)
    limit = 1001
    for b in sorted(bins, key=lambda b: -b["bin"]):
        left -= b["count"]
        if left < 0:
            limit = b["bin"]
            break
    return limit / 1000


def judge_by_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's statistics, base_failed, its oddness (score) and whether it is kept.

    labels: doc_id and quality (1 good); null and unmatched ones say nothing, and without any good
    one the forest rejects no document. A null or empty text has no words and fails. Repeated rows
    are judged alike. An empty table gives an empty table. Other columns are not looked at.
    """
    statistics = saved(text_statistics(docs, id_column, text_column))
    forest = fit_forest(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = forest.scores(_features(batch)) if forest else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, "score"])

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in statistics.schema)
    scored = statistics.mapInArrow(score, f"{kind}, score double").withColumn("base_failed", F.expr(FAILED))
    limit = _limit_from_labels(scored, labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") <= limit)).withColumnRenamed("id", id_column)
