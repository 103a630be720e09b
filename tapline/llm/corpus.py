"""The steps of a corpus pipeline: (spark, docs, data_dir) to the documents that go on, with the columns they came with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.mixing import mix_sources
from tapline.llm.near_dedup import near_duplicates
from tapline.llm.packing import pack_documents
from tapline.llm.personal_data import redact_documents
from tapline.llm.quality import judge_documents
from tapline.llm.stages import stored
from tapline.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and look like the labelled good ones of ``data_dir``."""
    return judge_documents(docs, read_table(spark, data_dir, "labels")).where("_quality.kept").select(*docs.columns)


def with_node(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_node`` that is equal only for equal doc_id and text.

    It is the doc_id, but for the further texts of an id that several texts
    share: those get a hash of 2^62 or more.
    """
    text_key = F.xxhash64("text")
    shared = docs.where("doc_id is not null").select("doc_id", text_key.alias("key")).distinct().groupBy("doc_id").agg(F.min("key").alias("_first"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").select(F.col("doc_id").alias("_shared"), "_first"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("_node", F.col("doc_id").cast("bigint"))
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    node = F.when(text_key != F.col("_first"), further).otherwise(F.col("doc_id").cast("bigint"))
    return docs.join(shared, F.col("doc_id") == F.col("_shared"), "left").withColumn("_node", node).drop("_shared", "_first")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, once: the one with the smallest doc_id, where further texts of a shared id come last."""
    nodes = with_node(docs)
    kept = near_duplicates(nodes.select(F.col("_node").alias("doc_id"), "text")).where("kept and doc_id is not null").select(F.col("doc_id").alias("_node")).distinct()
    once = nodes.join(kept, "_node", "left_semi").dropDuplicates(["_node"]).select(*docs.columns)
    return once.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    redacted = redact_documents(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def mix_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the numbers that the source mix asks for: left out, once or twice."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0").withColumnRenamed("doc_id", "_doc_id")
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences, with their token ids."""
    return pack_documents(docs)
