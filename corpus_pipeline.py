"""From raw documents to packed training windows.

Each stage takes (spark, docs, data_dir) and returns what the next one reads:
toxic documents go, repeated passages go, one document of each group of
near-duplicates stays, documents with benchmark passages go, and the rest is
packed into windows of tokens. ``run`` writes each stage's result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm import decontamination, line_chunks, packing, queries, simhash, toxicity
from roadgrid.llm.storage import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``document_key``: the id, or for documents without one a hash of their text, from 2^62 on."""
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("document_key", F.coalesce("doc_id", from_text))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` does not find toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    keyed = _keyed(docs)
    toxic = toxicity.score_toxicity(keyed, model, id_col="document_key").where("score >= 0.5").select("document_key")
    return keyed.join(toxic, "document_key", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of several lines that an earlier one has."""
    return line_chunks.remove_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id come after all others. Of rows with the same id and
    text one stays; only keys with several rows are compared for that."""
    keyed = _keyed(docs)
    kept = simhash.near_duplicates(keyed, "document_key").where("document_key = component_id") \
        .groupBy("document_key").agg(F.count("*").alias("copies"))
    left = keyed.join(kept, "document_key")
    return left.where("copies = 1").unionByName(left.where("copies > 1").dropDuplicates(["document_key", "text"])).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the test items in ``benchmark``."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    leaks = decontamination.find_contamination(keyed, benchmark, id_col="document_key").where("n_hit > 0").select("document_key")
    return keyed.join(leaks, "document_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in training windows, with their token ids."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed windows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
