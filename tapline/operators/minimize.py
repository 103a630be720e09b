"""Delta debugging: the smallest set of input rows that still makes a result fail a test.

Many failing cases, such as all reported customers, are narrowed down at once.
A round deals each case's rows into chunks and tries every chunk alone and the
case without every chunk.  All trials of a round run in one job: a row comes
once for each trial it takes part in, with the trial's name in a column.  So
the number of jobs grows with the logarithm of the largest case, not with the
number of cases or trials.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_scratch

FIRST_CHUNKS = 4
#: Parts in which a case's rows are numbered, so that none is sorted as a whole.
NUMBERED_PARTS = 256


def _numbered(rows: DataFrame, case: str, row_id: Sequence[str]) -> DataFrame:
    """Add _place, from 0 without gaps in each case, and _size, the case's number of rows."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*row_id), F.lit(NUMBERED_PARTS)))
    of_case = Window.partitionBy(case)
    before = of_case.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(case, "_part").count().select(
        case, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"), F.sum("count").over(of_case).alias("_size"))
    place = F.row_number().over(Window.partitionBy(case, "_part").orderBy(*row_id)) - 1
    return rows.withColumn("_place", place).join(parts, [case, "_part"]).withColumn("_place", F.col("_place") + F.col("_before")).drop("_part", "_before")


def smallest_failing_rows(rows: DataFrame, fails: Callable[[DataFrame], DataFrame], case: str, row_id: Sequence[str]) -> DataFrame:
    """For each value of ``case``, a smallest set of its ``rows`` that still fails.

    ``fails`` gets rows of ``rows`` with a text column ``trial`` and returns the
    trials that fail, in a column of that name.  Rows of one trial are one
    input for the test; a row comes in several trials.  ``row_id`` names the
    columns that identify a row of a case, and ``case`` is a text without nulls.

    The rows returned fail together, and without any one of them they do not.
    That is a smallest set, but there may be others, also with fewer rows.  A
    case whose rows do not fail is left out.  Proving a set of n rows takes n
    trials of n - 1 rows.
    """
    trial = lambda number: F.concat_ws(":", number.cast("string"), F.col(case)).alias("trial")
    failing = fails(rows.select("*", trial(F.lit(0)))).select(F.expr("substring(trial, 3)").alias(case)).distinct()
    state = write_scratch(rows.join(failing, case, "left_semi").withColumns({"_chunks": F.lit(FIRST_CHUNKS).cast("long"), "_done": F.lit(False)}), "narrowing")
    while not (active := state.where("not _done")).isEmpty():
        active = _numbered(active, case, row_id).withColumn("_chunks", F.least("_chunks", "_size"))
        active = write_scratch(active.withColumn("_chunk", F.expr("_place * _chunks div _size")).drop("_place"), "narrowing")
        # Trial k holds chunk k alone, trial _chunks + k everything else; of two chunks, each is the other's rest.
        others = F.expr("if(_chunks > 2, transform(array_remove(sequence(0L, _chunks - 1), _chunk), k -> k + _chunks), array())")
        trials = active.where("_size > 1").withColumn("_trial", F.explode(F.concat(F.array("_chunk"), others)))
        failed = fails(trials.select(*rows.columns, trial(F.col("_trial"))))
        failed = failed.select(F.expr("substring(trial, instr(trial, ':') + 1)").alias(case), F.substring_index("trial", ":", 1).cast("long").alias("_failed"))
        chosen = active.join(failed.groupBy(case).agg(F.min("_failed").alias("_failed")), case, "left")
        stays = F.col("_failed").isNull() | F.when(F.col("_failed") < F.col("_chunks"), F.col("_chunk") == F.col("_failed")).otherwise(
            F.col("_chunk") != F.col("_failed") - F.col("_chunks"))
        chunks = F.when(F.col("_failed").isNull(), 2 * F.col("_chunks")).when(F.col("_failed") < F.col("_chunks"), FIRST_CHUNKS).otherwise(F.greatest(F.col("_chunks") - 1, F.lit(2)))
        done = F.col("_failed").isNull() & (F.col("_chunks") >= F.col("_size"))
        following = chosen.where(stays).select(*rows.columns, chunks.cast("long").alias("_chunks"), done.alias("_done"))
        state = write_scratch(following.unionByName(state.where("_done")), "narrowing")
    return state.select(*rows.columns)
