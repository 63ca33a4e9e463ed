"""Steps of the corpus pipeline on small documents made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def some_docs(n):
    pick = random.Random(6)
    texts = [" ".join(pick.choice(["stone", "river", "the", "of", "quiet"]) for _ in range(40)) for _ in range(n)]
    return [(i, t, "en", None, len(t)) for i, t in enumerate(texts)]


def test_documents_without_an_id_stay(spark, tmp_path):
    rows = some_docs(60)
    rows += [(None, *r[1:]) for r in some_docs(62)[60:]]
    spark.createDataFrame([(i, 1, 0) for i in range(60)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, DOCS)
    for stage in (corpus_pipeline.keep_by_rules, corpus_pipeline.keep_by_language_model, corpus_pipeline.keep_one_of_each_class):
        left = [r.text for r in stage(spark, docs, str(tmp_path)).collect() if r.doc_id is None]
        assert sorted(left) == sorted(r[1] for r in rows[60:])


def test_one_of_a_repeated_row_stays(spark):
    rows = some_docs(3)
    docs = spark.createDataFrame([*rows, rows[1], rows[1], (7, *rows[2][1:])], DOCS)
    left = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(r.doc_id for r in left) == [0, 1, 2]
