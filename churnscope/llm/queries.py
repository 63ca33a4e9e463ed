"""The corpus jobs over a data folder: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import collocations, language_filters, language_model, license_scan, line_dedup, merkle, ngram_join, packing, pieces, rule_forest, sharding, url_rules, vector_search
from churnscope.llm.scratch import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, with the later copies of passages repeated in the corpus cut from its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "lines_removed", "text")


def documents_by_shard(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """A shard for every document, the shards near equal in bytes, and the document's place in it.

    size: UTF-8 bytes of the text, none if it is null, plus 8 for the id.
    """
    text = F.coalesce("text", F.lit(""))
    records = (
        table(spark, folder, "documents")
        .select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("slot", sharding.slot_of(F.col("doc_id"), F.col("text_crc32")))
    )
    rows = sharding.map_rows(sharding.slot_loads(records).collect(), shards, version=1)
    slot_map = sharding.store_map(spark, f"{shared_folder(spark)}/slot-maps/{uuid.uuid4()}", rows)
    return sharding.shard_records(records, slot_map, ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("row_in_shard").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the statistics of its text and whether the quality rules keep it."""
    judged = rule_forest.judge_by_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", *rule_forest.COUNTS[:5], "base_failed", "kept", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them; the rest are held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    filters = language_filters.fit_filters(docs.where(~F.coalesce(held_out, F.lit(False))))
    return language_filters.predict_language(docs, filters, "doc_id", "text", held_out.alias("held_out")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 2048 tokens, piece by piece.

    tokenizer_file: by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its number of links: five-word n-grams, Jaccard from 0.8."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def documents_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted ones, and whether that is usual for its language."""
    return language_model.judge_by_model(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_segmentations(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The two best segmentations of every document into pieces, with checksums of the ids and of the text decoded from them.

    model_file: by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_texts(table(spark, folder, "documents"), path)
    return pieces.decode_texts(encoded, path).select(
        "doc_id",
        "rank",
        "score",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )


#: Sites and sections by their host and the start of their path.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the site rule that decides on its url, and whether the page is allowed.

    Where no site rule fits, pages that hold forms, lists or files are blocked; pattern names the reason.
    """
    rules = [*SITE_RULES.items(), *((p, "block") for p in url_rules.PAGES_WITHOUT_PROSE)]
    judged = url_rules.judge_urls(table(spark, folder, "pages"), spark.createDataFrame(rules, url_rules.RULES))
    of_site = F.col("rule").isin(*SITE_RULES)
    return judged.select(
        "page_id", "host", "path", F.when(of_site, F.col("rule")).alias("rule"), "verdict", F.when(~of_site, F.col("rule")).alias("pattern")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof under one root, checked against a copy of the table.

    In the copy, one document in seven, chosen by a checksum of its id, counts a character too many.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, folder, "documents").select(columns)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    received = {"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    copy = merkle.row_digest([received.get(c, F.col(c)) for c in columns])
    return merkle.dataset_manifest(docs, columns, received=copy).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations.collocations(table(spark, folder, "documents"))
