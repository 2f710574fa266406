"""The operators applied to the stored tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each function takes (spark, data_dir), works on all rows and whole texts, and
returns identifiers, figures and checksums instead of texts, so that results of
two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm import (decontamination, html_text, kd_shards, language, line_chunks, packing, ranked_search, repetition, simhash,
                          substrings, toxicity)

SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fold from 0, from a checksum of the id: the same in every run and on every cluster."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _table(spark, data_dir, "documents")
    filters = language.learn_filters(docs.where(_fold(4) != 2))
    return language.identify_languages(docs, filters).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of equal size, by language and length."""
    docs = _table(spark, data_dir, "documents")
    dimensions = {"language": kd_shards.text_coordinate(F.col("lang")), "length": F.log1p(F.octet_length("text"))}
    return kd_shards.kd_tree_shards(docs, dimensions, shards=SHARDS) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a test item, and the items."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one has."""
    docs = _table(spark, data_dir, "documents")
    return line_chunks.remove_repeated_passages(docs.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))) \
        .select("doc_id", "n_bytes", F.octet_length("text").cast("long").alias("n_kept"), F.sha2("text", 256).alias("kept_sha256"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition in every document and whether to keep it."""
    return repetition.repetition_rules(_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "repeated_share")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id").where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model) \
        .select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses as parts of long strings found elsewhere, and a checksum of the rest."""
    return substrings.remove_repeated_substrings(_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in windows of 2048 tokens, mixed evenly by source."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path()) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each test item best."""
    index = ranked_search.index_documents(_table(spark, data_dir, "documents"))
    return ranked_search.search(index, _table(spark, data_dir, "benchmark"))
