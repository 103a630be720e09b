"""A compact index of the input rows behind each result row.

A link table has one row for every pair of a result row and an input row.  The
index keeps the same pairs as bits: one 64-bit number for every 64 consecutive
row ids, gathered in a row for each result row, source and range of ids.
Two results that share input rows have common bits, which are found without
unfolding them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
#: Row ids covered by one row of the index: at most 1024 words.
RANGE_IDS = 1 << 16


def index_links(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The index of ``links`` (keys, source, row_id): keys, source, range, n_rows and words (word, bits).

    Repeated links count once, and links without row_id not at all.  Keys may be null.
    """
    word = F.shiftright("row_id", 6)
    bit = F.expr(f"shiftleft(1L, cast(pmod(row_id, {WORD_BITS}) as int))")
    words = (links.where("row_id is not null").withColumn("word", word)
             .groupBy(*keys, "source", "word").agg(F.bit_or(bit).alias("bits")))
    in_range = F.shiftright("word", 10).alias("range")
    return (words.groupBy(*keys, "source", in_range)
            .agg(F.sum(F.bit_count("bits")).alias("n_rows"), F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")))


def _row_ids(keys: Sequence[str], words: DataFrame) -> DataFrame:
    bits = F.expr(f"filter(sequence(0, {WORD_BITS - 1}), k -> getbit(bits, k) = 1)")
    return words.select(*keys, "source", "word", F.explode(bits).alias("_bit")).select(*keys, "source", (F.col("word") * WORD_BITS + F.col("_bit")).alias("row_id"))


def indexed_links(index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The links that an index was made of: keys, source and row_id, each once."""
    return _row_ids(keys, index.select(*keys, "source", F.inline("words")))


def shared_rows(index: DataFrame, other: DataFrame, keys: Sequence[str], other_keys: Sequence[str]) -> DataFrame:
    """The input rows that results of two indexes have in common: both keys, source and row_id.

    The indexes may be of different jobs.  Only ranges and words that both hold meet.
    """
    one = index.select(*keys, "source", F.inline("words"))
    two = other.select(*other_keys, "source", F.inline("words")).withColumnRenamed("bits", "_bits")
    common = one.join(two, ["source", "word"]).withColumn("bits", F.col("bits").bitwiseAND(F.col("_bits"))).where("bits <> 0")
    return _row_ids([*keys, *other_keys], common)
