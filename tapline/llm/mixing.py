"""Mixing sources to target weights: whole documents, chosen so that each source meets its budget of words.

Documents are counted by exact length.  A source first gives every length its
even share of the budget, in whole documents.  Lengths drawn by the seed, each
as likely as the part of a document that its share lacks, get one more, and a
subset sum over what is left closes the rest of the budget.  Which documents of a length are taken follows a seeded
hash of their id, so reruns agree.
"""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.ranking import with_slot
from tapline.llm.stages import stored
from tapline.llm.subset_sum import best_subset
from tapline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: What the subset sum closes at once, in words; a larger rest is first brought down by lengths that the seed draws.
CLOSED_BY_SUM = 1 << 15

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target of ``sizes`` (source, size).

    Sources in the order of their code points, null last, get ``weights`` in
    turn and split ``share`` of all words by them.  No target passes ``most``
    times its source's size; what it would have had beyond goes to the others
    by weight.  That is one level per unit of weight, cut at each source's
    limit: the highest of the levels found as sources reach their limits.
    The windows see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("limit", most * F.col("source_size"))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def fit_budget(counts: Counter, budget: int, seed: int = 1) -> Counter:
    """How many documents of each size to take so that their sizes add up to ``budget`` as closely as can be, long and short ones alike."""
    total = sum(size * n for size, n in counts.items())
    if budget >= total:
        return counts
    taken = Counter({size: n * budget // total for size, n in counts.items()})
    rest = budget - sum(size * n for size, n in taken.items())
    lacks = {size: n * budget % total for size, n in counts.items()}
    drawn = sorted((s for s in counts if lacks[s]), key=lambda s: (random.Random(f"{seed} {s}").random() / lacks[s], s))
    # One document more for each drawn length; a second turn is for a rest that only lengths with several documents can fill.
    for most in (1, total):
        for size in drawn:
            if rest <= CLOSED_BY_SUM:
                break
            more = min(most, counts[size] - taken[size], rest // size)
            taken[size] += more
            rest -= more * size
    return taken + best_subset(counts - taken, min(rest, CLOSED_BY_SUM))


def mix_sources(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words of the text; null counts as empty), the
    size and target of its source, and copies (0 to ``MOST_COPIES``).
    """
    sizes = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    goals = source_targets(sizes, **targets)
    goals = stored(goals.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)), "targets")
    lengths = sizes.where("size > 0").groupBy("source", "size").count()
    named = goals.withColumnRenamed("source", "_source")
    lengths = lengths.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("budget", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        taken = fit_budget(Counter(dict(zip(lengths["size"].tolist(), lengths["count"].tolist()))), int(lengths["budget"].iloc[0]), seed)
        return lengths.assign(more=[taken[n] for n in lengths["size"].tolist()])[["source", "size", "count", "more"]]

    chosen = lengths.select("source", "size", "count", "budget").groupBy("source").applyInPandas(choose, "source string, size bigint, count bigint, more bigint")
    chosen = stored(chosen.where("more > 0").toDF("_source", "_size", "count", "more"), "chosen-lengths")

    placed = sizes.join(chosen, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left").drop("_source", "_size")
    partly = with_slot(placed.where("more < count"), ["source", "size"], F.struct(F.lit(seed), F.col("doc_id")), ["doc_id"], "_slot", parts=16)
    wholly = placed.where("more is null or more = count").withColumn("_slot", F.lit(0).cast("long"))
    placed = partly.unionByName(wholly).withColumn("_extra", (F.col("_slot") < F.coalesce("more", F.lit(0))).cast("int"))
    placed = placed.join(named, F.col("source").eqNullSafe(F.col("_source")))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("copies") + F.col("_extra")).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that a mix of all sources takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
