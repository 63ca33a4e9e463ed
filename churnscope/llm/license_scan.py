"""Finding licence notices by their exact wording.

A template is a licence text with markup: `[...]` may be missing, `a|b` is either word, and `{n}`
stands for up to n words, such as names, before the first place of the word that follows. It is
compiled into an automaton over words. A text has the licence if the automaton accepts some run of
its words, so every mandatory word must stand in its place, up to the last one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.license_texts import TEMPLATES
from churnscope.llm.words import Words, text_slices

WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
IS_WORD = np.array([bool(re.fullmatch(WORD, bytes([b]).lower())) for b in range(256)])

#: Names that count wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Template:
    """An automaton over words; `steps` has, for each state, (words, whether these or all others lead on, next state)."""

    def __init__(self, markup: str) -> None:
        self.steps: list[list[tuple[frozenset[bytes], bool, int]]] = [[]]
        self.skips: list[set[int]] = [set()]
        self.needs: list[bytes] = []
        opened = []
        tokens = re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", markup)
        for at, token in enumerate(tokens):
            here = len(self.steps) - 1
            if token == "[":
                opened.append(here)
            elif token == "]":
                self.skips[opened.pop()].add(here)
            elif token[0] == "{":
                end = next((t for t in tokens[at + 1 :] if t[0] not in "[]{"), "")
                for _ in range(int(token[1:-1])):
                    self._step(end, these=False)
                for state in range(here, len(self.steps) - 1):
                    self.skips[state].add(len(self.steps) - 1)
            else:
                self._step(token)
                if not opened and "|" not in token:
                    self.needs.append(token.encode())
        self.final = len(self.steps) - 1
        self.start = self._closed({0})
        self.first = {w for s in self.start for words, _, _ in self.steps[s] for w in words}

    def _step(self, token: str, these: bool = True) -> None:
        self.steps[-1].append((frozenset(token.encode().split(b"|")), these, len(self.steps)))
        self.steps.append([])
        self.skips.append(set())

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = self.skips[todo.pop()] - states
            states |= new
            todo += new
        return states

    def accepts_at(self, words: list[bytes], at: int) -> bool:
        """Whether a run of words that begins at `at` has the template's wording."""
        states = self.start
        while self.final not in states:
            if not states or at == len(words):
                return False
            states = self._closed({to for s in states for step, these, to in self.steps[s] if (words[at] in step) == these})
            at += 1
        return True

    def accepts(self, words: list[bytes], known: set[bytes]) -> bool:
        return known.issuperset(self.needs) and any(w in self.first and self.accepts_at(words, i) for i, w in enumerate(words))


@cache
def _compiled() -> tuple[dict[str, Template], list[tuple[list[bytes], str]]]:
    return {k: Template(v) for k, v in TEMPLATES.items()}, [(k.encode().split(), v) for k, v in PHRASES.items()]


def scan_text(text: bytes) -> tuple[list[int], list[str], list[str]]:
    """Starts (in words) of all phrases of a lower-cased text, their labels, and those of the accepted templates."""
    templates, phrases = _compiled()
    words = re.findall(WORD, text)
    known = set(words)
    starts, labels = [], []
    for phrase, label in phrases:
        if known.issuperset(phrase):
            at = [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]
            starts += at
            labels += [label] * bool(at)
    return sorted(starts), sorted(labels), [k for k, t in templates.items() if t.accepts(words, known)]


#: A text without any of these has neither a phrase nor a template's wording.
HINT = re.compile(rb"license|cc[^0-9a-z\x80-\xff]+by|permission|redistribution")
SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            n_words = np.diff(Words(data, offsets, IS_WORD).first).tolist()
            raw, edges, rows = data.tobytes().lower(), offsets.tolist(), []
            for n, a, b in zip(n_words, edges, edges[1:]):
                starts, base, own = scan_text(raw[a:b]) if HINT.search(raw, a, b) else ([], [], [])
                score = 1.0 if own else 0.5 if base else 0.0
                ends = (starts[0], starts[-1]) if starts else (None, None)
                rows.append((n, len(starts), *ends, ",".join(base), ",".join(sorted({*base, *own})), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *columns], [batch.schema.names[0], *names])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences named or worded in every document.

    Words are runs of letters, digits and characters beyond ASCII; capitals A to Z count as small.
    n_base, first_word, last_word: places of PHRASES, counted in words from 0. base_labels and
    labels (with the accepted TEMPLATES) are comma-joined, sorted and empty if there are none.
    score: 1 with a template's full wording, 0.5 with a name alone, else 0. A null text counts as
    empty. Repeated rows are scanned alike; an empty table gives an empty table.
    """
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = frame.schema["id"].dataType.simpleString()
    return frame.mapInArrow(_scan, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_column)
