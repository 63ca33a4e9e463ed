"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import (
    language_filters,
    language_model,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    pieces,
    rule_forest,
    sharding,
    vector_search,
)
from churnscope.llm.components import components

WORDS = ["the", "of", "Stone", "río", "no.", "a", "müde", "x1", "##", "rain,"]
DOCS = "doc_id long, text string, lang string, id string, text_hash string"


def some_texts(n: int, seed: int = 3) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choice(WORDS) for _ in range(pick.randint(0, 60))).replace("no. ", "no.\n") for _ in range(n)]


def docs(spark, texts):
    """Documents with columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", "k", None) for i, t in enumerate(texts)], DOCS)


def test_shards_are_even_and_places_gapless(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 8).alias("size"))
    rows = rows.withColumn("slot", sharding.slot_of(F.col("doc_id"), slots=512))
    loads = [tuple(r) for r in sharding.slot_loads(rows).collect()]
    table = sharding.map_rows(loads, 7, 1)
    slot_map = spark.createDataFrame(table, sharding.MAP_SCHEMA)
    found = sharding.shard_records(rows, slot_map, ["doc_id"]).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and sizes.max() - sizes.min() <= 97 + 8
    for _, own in found.groupby("shard"):
        assert sorted(own.row_in_shard) == list(range(len(own)))
    current = {r[1]: r[2] for r in table}
    grown = sharding.assign_slots({s: b for s, b, _ in loads}, 8, current)
    assert sum(current[s] != grown[s] for s in current) < len(current) / 4


def test_lines_repeated_in_later_documents_go(spark):
    passage = "\n".join(f"{w} " * 13 for w in ("one", "two", "three", "four"))
    texts = [f"first\n{passage}\nlast", None, "", f"other start\n{passage}\n\nother end", "other start\nother end", passage]
    found = line_dedup.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id")
    rows = found.collect()
    assert found.columns == ["doc_id", "text", "lang", "id", "text_hash", "lines_removed"]
    assert [r.text for r in rows] == [texts[0], None, "", "other start\n\nother end", texts[4], ""]
    assert [r.lines_removed for r in rows] == [0, 0, 0, 4, 0, 4]
    assert line_dedup.drop_repeated_lines(docs(spark, texts).limit(0)).count() == 0


def test_copies_of_whole_texts_go(spark):
    lines = [" ".join(f"w{i}x{j}" for j in range(15)) for i in range(4)]
    text = "  " + "\n\n".join(lines) + " \n"
    texts = [text, text, "\n".join([*lines, "end"]), text, " ".join(lines[0].split()[:9]), " ".join(lines[0].split()[:9])]
    found = line_dedup.drop_repeated_lines(docs(spark, texts * 2)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [text, "", "end", "", texts[4], texts[5], "", "", "end", "", texts[4], texts[5]]
    assert [r.lines_removed for r in found] == [0, 4, 4, 4, 0, 0] + [4, 4, 4, 4, 0, 0]


def test_passages_repeated_inside_lines_go(spark):
    word = (f"w{i}" for i in itertools.count())
    some = lambda n: " ".join(next(word) for _ in range(n))
    passage, line = some(52), some(25)
    texts = [f"{some(9)} {passage} {some(7)}\n{line}", f"a b\nc {passage} d\ne", f"{passage} f\n\n{line}\ng", f"h\n{passage}\t\n", f"{some(50)}. "]
    texts[4] += f"i {texts[4]}j"
    found = line_dedup.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found[:4]] == [texts[0], "a b\nc d\ne", "f\n\ng", "h\n"]
    assert found[4].text == texts[4][: texts[4].index("i ")] + "i j"
    assert [r.lines_removed for r in found] == [0, 1, 2, 1, 1]


def test_text_statistics_match_plain_counting(spark):
    texts = [*some_texts(60), None, "", " \t\n", "a b c d e f g h " * 4, "é*\n\né*\n b"]
    found = {r.id: r for r in rule_forest.text_statistics(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in rule_forest.COUNTS[:5]) == expected


def test_rules_reject_odd_documents(spark):
    pick = random.Random(5)
    plain = [" ".join(pick.choice(["stone", "river", "the", "of", "quiet"]) for _ in range(40)) for _ in range(300)]
    texts = [*plain, " ".join("*&%" + pick.choice("abcdefgh") * 3 for _ in range(40)), "few words", None]
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(None, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in rule_forest.judge_by_rules(docs(spark, texts), labels).collect()}
    assert sum(kept[i] for i in range(300)) >= 290 and not kept[300] and not kept[301] and not kept[302]
    assert rule_forest.judge_by_rules(docs(spark, []), labels.limit(0)).count() == 0


def test_licenses_by_wording(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "x GNU General Public License as Jane Roe published it, version 3; MIT license MIT License",
        "gnu general public lesser license",
        None,
    ]
    rows = [tuple(r)[1:] for r in license_scan.scan_licenses(docs(spark, texts)).orderBy("doc_id").collect()]
    assert rows[0] == (8, 1, 3, 3, "apache", "apache,apache-2.0", 1.0)
    assert rows[1][1:6] == (3, 1, 14, "gpl,mit", "gpl,gpl-3.0,mit")
    assert rows[2:] == [(5, 0, None, None, "", "", 0.0), (0, 0, None, None, "", "", 0.0)]
    optional = license_scan.Template("a [b c] {2} d")
    accepts = lambda text: optional.accepts_at(text.encode().split(), 0)
    assert all(map(accepts, ("a d", "a b c d", "a x d", "a b c x y d"))) and not any(map(accepts, ("a x y z d", "a b", "b d")))


def test_nearest_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random_.normal(size=8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(90)] + [(500, None), (550, [float("nan")] * 8), (600, [1.0, None] * 4)]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:390]}
    expected = [
        (q, r + 1, i, s)
        for q in range(0, 390, 50)
        for r, (s, i) in enumerate(sorted(((int(whole[q] @ whole[i]), i) for i in whole if i != q), key=lambda x: (-x[0], x[1]))[:5])
    ]
    assert sorted(map(tuple, found.collect())) == expected


def test_a_repeated_query_row_asks_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    found = vector_search.top_matches(spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted((r["rank"], r.vec_id) for r in found.collect()) == [(i + 1, i + 1) for i in range(5)]


def test_languages_are_told_apart(spark):
    pick = random.Random(2)
    parts = {"xa": ["kol", "mir", "tas"], "xb": ["ude", "ova", "ili"]}
    texts = [" ".join("".join(pick.choices(parts[k], k=3)) for _ in range(12)) for k in ("xa", "xb") * 60]
    rows = [(i, t, "xa" if i % 2 == 0 else "xb") for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    filters = language_filters.fit_filters(frame.where("doc_id % 4 < 2"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_filters.predict_language(frame, filters).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows) and found[900] == found[901] == ("und", 0.0)


def test_packing_returns_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*some_texts(80), None, "", "one <|endoftext|> two\x1cthree ΣΑΣ.", "stone " * 5000]
    found = packing.pack_documents(docs(spark, texts), path).toPandas()
    tokenizer = packing.WordTokenizer(path).tokenizer
    for i, own in found.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert found.doc_id.nunique() == len(texts)
    for _, own in found.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 2048


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (102, 101), (7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(31)}) == 1 and roots[100] == roots[102] != roots[0] and len(roots) == 34


def test_similar_documents_match_all_pairs(spark):
    pick = random.Random(9)
    base = [[pick.choice("abcdefghijklmnop") * 2 + str(pick.randint(0, 9)) for _ in range(80)] for _ in range(6)]
    texts = []
    for words in base:
        for _ in range(12):
            own = words.copy()
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(80)] = "changed"
            texts.append(" ".join(own))
    texts += ["short text", "Short  text", "", None]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    linked = {i: {j for j in range(len(texts)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(texts))}
    found = {r.doc_id: r for r in ngram_join.similar_documents(docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, near in linked.items():
        assert found[i].links == len(near)
        assert all(found[j].class_id == found[i].class_id for j in near)
    assert found[74].class_id == 74 and found[75].class_id == 75


def test_model_probabilities_sum_to_one(spark):
    texts = docs(spark, some_texts(40))
    model = language_model.KneserNey(language_model.gram_counts(texts.where("text != ''")))
    characters = [r.gram for r in model.counts[1].collect()]
    context = ord("t") << 15 | ord("h")
    grams = spark.createDataFrame([((context << 15 | ord("e")) << 15 | c,) for c in [*characters, 0x7F]], "gram long")
    assert sum(r.p for r in model.probabilities(grams).collect()) == pytest.approx(1)


def test_model_rejects_unusual_wording(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choice(["stone", "river", "the", "of", "quiet"]) for _ in range(40)) for _ in range(100)]
    frame = docs(spark, [*texts, "!!ZQ##" * 40, None, ""])
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in language_model.judge_by_model(frame, labels).collect()}
    assert len(kept) == 103 and sum(kept[i] for i in range(100)) >= 98 and not kept[100] and kept[101] and kept[102]


def test_segmentations_match_all_ways_to_cut():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for unit in ("▁stones", "river", "▁the,"):
        scores = []
        for cuts in itertools.product([0, 1], repeat=len(unit) - 1):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(unit)]
            parts = [unit[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in model.scores for p in parts):
                scores.append(sum(model.scores[p][0] for p in parts))
        assert [s for s, _ in model.segment(unit, 5)] == pytest.approx(sorted(scores, reverse=True)[:5])
    for text in ("two  stones\nby the río 漢 \U0001f600", " ", "a"):
        found = model.encode(text, 3)
        assert all(model.decode(ids) == text for _, ids in found) and len({ids for _, ids in found}) == len(found)
        assert [s for s, _ in found] == sorted((s for s, _ in found), reverse=True)


def test_segmentation_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*some_texts(10), None, ""]
    rows = pieces.decode_texts(pieces.encode_texts(docs(spark, texts), path), path).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(zlib.crc32(r.text.encode()) == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
