"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, sf_dir) and returns a table that is
written before the next step reads it; all but the last keep the columns of `documents`.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import language_model, line_dedup, ngram_join, packing, rule_forest
from churnscope.llm.queries import table
from churnscope.llm.scratch import shared_folder


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a hash of the whole row, which also tells documents without an id apart."""
    missing = F.array(*(F.col(c).isNull() for c in docs.columns))
    return docs.withColumn("key", F.xxhash64(*docs.columns, missing))


def _kept(docs: DataFrame, labels: DataFrame, judge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The rows of `docs` that `judge` keeps; it sees each row's key for an id, in the labels too."""
    keyed = _keyed(docs)
    own_labels = labels.distinct().join(keyed.select("doc_id", "key").distinct(), "doc_id").drop("doc_id").withColumnRenamed("key", "doc_id")
    kept = judge(keyed.drop("doc_id").withColumnRenamed("key", "doc_id"), own_labels).where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _kept(docs, table(spark, sf_dir, "labels"), rule_forest.judge_by_rules)


def keep_by_language_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose wording is unusual for their language."""
    return _kept(docs, table(spark, sf_dir, "labels"), language_model.judge_by_model)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated passages; a document with nothing else in it goes."""
    found = line_dedup.drop_repeated_lines(docs)
    left = found.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id, or one without an id if none has any.

    Of a repeated row, one stays.
    """
    keyed = _keyed(docs)
    found = ngram_join.similar_documents(keyed.select("key", "text"), "key").select("key", "class_id").distinct()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = keyed.select("doc_id", "key").join(found, "key").groupBy("class_id").agg(F.min(rank)["key"].alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left, with the tokenizer in the folder that TOKENIZER_DIR names."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_language_model),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared checkpoint folder."""
    folder = f"{shared_folder(spark)}/corpus-pipeline/{uuid.uuid4()}"
    docs = table(spark, sf_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
