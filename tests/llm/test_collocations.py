"""Collocations against plain counting, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from churnscope.llm import collocations, queries
from tests.conftest import data

DOCS = "doc_id long, text string, lang string, phrase string, n string"


def plain(rows, longest=5, min_count=100, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        found, inner = [], Counter()
        frequent = [(p, a) for p, a in own.items() if len(p) > 1 and a >= min_count]
        for p, a in frequent:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i : i + size]] = max(inner[p[i : i + size]], a)
        for p, a in frequent:
            if inner[p] < a:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((" ".join(p), a, own[p[:k]], own[p[k:]], total[lang], score))
        found.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, rank, *x) for rank, x in enumerate(found[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counting(spark):
    pick = random.Random(5)
    words = ["The", "of", "new", "York", "é", "x", " ", "rain"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" "] * 9 + ["  ", "\t", ", ", ".\n", " \r ", "!"]) for _ in range(n))
    rows = [(i, text(pick.randint(0, 90)), pick.choice(["en", "de", None, "und"]), "p", "n") for i in range(150)]
    rows += [(7, None, "en", "p", "n"), (8, "", "fr", "p", "n"), (9, " ,", None, "p", "n"), (10, "the " * 700, "en", "p", "n")] + rows[:3] * 30
    docs = spark.createDataFrame(rows, DOCS)
    for longest, count, top, bits in [(5, 12, 2000, 1 << 20), (3, 3, 7, 1 << 15)]:
        found = collocations.collocations(docs, longest=longest, min_count=count, top=top, bits=bits)
        want = plain([(r[1], r[2]) for r in rows], longest, count, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and len(want) > 15
        assert sorted(map(tuple, found.collect())) == want
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_equal_passages_share_chunks(spark):
    passage = " ".join(f"w{i % 211}" for i in range(3000))
    docs = spark.createDataFrame([(i, f"{i} {passage}", "en", "p", "n") for i in range(20)], DOCS)
    chunks = collocations.chunk_frequencies(docs, "text", "lang").collect()
    assert sum(r.own * r.n for r in chunks) == 20 * 3001
    assert sum(r.own for r in chunks) < 20 * 3001 / 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_collocations(spark, folder):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{data(folder)}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, queries.document_collocations(spark, data(folder)).collect())) == plain(rows)
