"""What suspect rows have in common: combinations of column values that are more frequent among them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import write_scratch

LEAST_SHARE = 0.01


def _fitting(rows: DataFrame, columns: Sequence[str], chosen: Sequence[Sequence[str]]) -> Column:
    """The patterns that a row fits, one for each choice of columns in which it has no null."""
    fixed = lambda own: F.struct(*(F.col(c) if c in own else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns))
    filled = lambda own: reduce(Column.__and__, (F.col(c).isNotNull() for c in own))
    every = F.array(*(F.when(filled(own), fixed(own)) for own in chosen or [columns]))
    return F.explode(F.array_compact(every)).alias("pattern")


def suspect_patterns(rows: DataFrame, suspect: Column, columns: Sequence[str], least_share: float = LEAST_SHARE) -> DataFrame:
    """Patterns of one or more ``columns`` that are over-represented among suspect rows.

    A pattern sets some columns to one value each and leaves the others null.
    It is returned if at least ``least_share`` of the suspect rows (and one at
    least) fit it and its share of suspect rows is above the whole table's.
    Returns the columns, n_rows, n_suspect and lift, the ratio of these shares.

    The search goes up level by level.  Only patterns whose parts are all
    frequent among the suspect rows can be so themselves, so each level looks
    only at rows that fit a frequent pattern of the level before.  There are at
    most 1 / ``least_share`` frequent patterns for each choice of columns, a
    list short enough for the driver and for every task.
    """
    marked = write_scratch(rows.select(*columns, F.coalesce(suspect, F.lit(False)).alias("_suspect")), "marked")
    n_rows, n_suspect = marked.agg(F.count("*"), F.count_if("_suspect")).first()
    least, known = max(1, least_share * n_suspect), marked.where("_suspect")
    frequent: dict[tuple[str, ...], list[Row]] = {}
    for size in range(1, len(columns) + 1):
        chosen = [own for own in combinations(columns, size) if size == 1 or all(part in frequent for part in combinations(own, size - 1))]
        if not chosen:
            break
        found = known.select(_fitting(known, columns, chosen)).groupBy("pattern").count().where(F.col("count") >= least).collect()
        for row in found:
            frequent.setdefault(tuple(c for c in columns if row.pattern[c] is not None), []).append(row.pattern)
        if size == 1:
            # A value that is not frequent alone is in no frequent pattern.
            known = known.select(*(F.when(F.col(c).isin([row[c] for row in frequent.get((c,), [])]), F.col(c)).alias(c) for c in columns))
    # Equal rows are counted before they are held against the patterns.
    counts = marked.groupBy(*columns).agg(F.count("*").alias("_rows"), F.count_if("_suspect").alias("_suspects"))
    fitting = counts.select(_fitting(counts, columns, list(frequent)), "_rows", "_suspects")
    wanted = rows.sparkSession.createDataFrame([(row,) for every in frequent.values() for row in every], StructType([fitting.schema["pattern"]]))
    totals = fitting.join(F.broadcast(wanted), "pattern").groupBy("pattern").agg(F.sum("_rows").alias("n_rows"), F.sum("_suspects").alias("n_suspect"))
    lift = (F.col("n_suspect") / F.col("n_rows")) / F.lit(n_suspect / max(n_rows, 1))
    over = totals.where(F.col("n_suspect") * F.lit(n_rows) > F.col("n_rows") * F.lit(n_suspect))
    return over.select("pattern.*", "n_rows", "n_suspect", lift.alias("lift"))
