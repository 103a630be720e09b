"""Sharding by weighted rendezvous hashing: a record's shard depends on its key and the shards alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.ranking import with_slot
from tapline.sources.tables import read_table

SHARDS = 8


def rendezvous_shard(key: Column | str, weights: Mapping[int, float]) -> Column:
    """The shard with the highest score for ``key``.

    A shard's score is -weight / ln(u), where u is the hash of key and shard
    as a number between 0 and 1.  Each shard gets keys in proportion to its
    weight, and a shard that is added, removed or reweighted changes no other
    shard's score: keys move only into or out of it.  A null key is a key
    like any other.  Equal scores go to the higher shard number.
    """
    scores = []
    for shard, weight in sorted(weights.items()):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_documents(docs: DataFrame, weights: Mapping[int, float], grown: Mapping[int, float]) -> DataFrame:
    """Shard ``docs`` (doc_id, text) by doc_id.

    Returns doc_id, the size in bytes (UTF-8, plus one for the record's end)
    and checksum of the text, its shard, its slot in the shard (gapless from
    0) and its shard once the shards are those of ``grown``.  A null text
    counts as empty.  Repeated rows share a shard and have slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         rendezvous_shard("doc_id", weights).alias("shard"), rendezvous_shard("doc_id", grown).alias("grown_shard"))
    return with_slot(placed, ["shard"], "doc_id", ["doc_id", "text_crc32", "size"], "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight equal shards, and the shard each has once there are nine."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), dict.fromkeys(range(SHARDS), 1.0), dict.fromkeys(range(SHARDS + 1), 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
