"""The smallest inputs that still make a job fail a user's test.

A suspicious result often rests on thousands of input rows.  Each query here
starts from the rows traced behind a failing result and narrows them down to a
few that show the same failure, which are enough to reproduce it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.minimize import smallest_failing_rows
from ..sources.tables import read_table
from . import commute, customers, deliveries, income_by_age

#: An age band fails when its incomes add up to more than this, a travel mode when its speeds do.
MOST_INCOME = 50_000
MOST_SPEED = 100_000


def _case(rows: DataFrame, key: str, source: str | Column, value: str | Column) -> DataFrame:
    """Rows of a job as result_key, source, rec_id and the one value that its test reads."""
    as_column = lambda c: F.lit(c) if isinstance(c, str) else c
    return rows.select(F.col(key).cast("string").alias("result_key"), as_column(source).alias("source"), "rec_id", F.col(value).cast("long").alias("value"))


def _reported_customers(trials: DataFrame) -> DataFrame:
    of = lambda source: trials.where(F.col("source") == source).select(F.col("trial").alias("customer_id"), F.col("value").alias("epoch_s"))
    return customers.result(of("buyers"), of("purchases")).select(F.col("customer_id").alias("trial"))


def _reported_deliveries(trials: DataFrame) -> DataFrame:
    lines = trials.select(F.col("trial").alias("_id"), F.lit(False).alias("_none"), F.col("value").alias("rating"))
    return deliveries.qualifying(lines).select(F.col("_id").alias("trial"))


def _sum_above(most: int) -> Callable[[DataFrame], DataFrame]:
    return lambda trials: trials.groupBy("trial").agg(F.sum("value").alias("total")).where(F.col("total") > most).select("trial")


def smallest_inputs(rows: dict[str, DataFrame], tests: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Narrow the rows of several jobs down together: job, result_key, source, rec_id and value.

    ``rows`` holds for each job result_key, source, rec_id and value of the
    lines behind its results; ``tests`` tells which of the trials it is given fail.
    """
    # A case's name keeps a null key apart from every text.
    case = F.concat_ws(" ", "job", F.when(F.col("result_key").isNull(), "-").otherwise("="), "result_key").alias("case")
    every = reduce(DataFrame.union, (r.select(F.lit(job).alias("job"), "*") for job, r in rows.items())).select("*", case)
    fails = lambda trials: reduce(DataFrame.union, (test(trials.where(F.col("job") == job)) for job, test in tests.items()))
    return smallest_failing_rows(every, fails, "case", ["source", "rec_id"]).drop("case")


def smallest_failing_input(spark: SparkSession, data_dir: str, most_income: int = MOST_INCOME, most_speed: int = MOST_SPEED) -> DataFrame:
    """For each failing result of four jobs, a smallest set of input lines with the same failure: job, result_key, source, rec_id and value.

    Repeat customers and faulty deliveries fail by being reported; age bands
    and travel modes by a sum above a limit.  The rows listed for a result fail
    together, and taking any one of them away ends the failure.  ``value`` is
    what the test reads of a line: time, rating, income or speed.
    """
    table = lambda name: read_table(spark, data_dir, name)
    bought = customers.result_rows(table("buyers"), table("purchases"))
    delivered = deliveries.result_trace(table("deliveries")).join(table("deliveries").select("rec_id", "rating"), "rec_id")
    incomes = income_by_age.tap(table("residents").where("income is not null"))
    rows = {"repeat_customers": _case(bought, "customer_id", F.col("source"), "epoch_s"),
            "delivery_faults": _case(delivered, "delivery_id", "deliveries", "rating"),
            "income_by_age": _case(incomes, "band", "residents", "income"),
            "commute_type": _case(commute.tap(table("trips")), "mode", "trips", "speed")}
    tests = {"repeat_customers": _reported_customers, "delivery_faults": _reported_deliveries,
             "income_by_age": _sum_above(most_income), "commute_type": _sum_above(most_speed)}
    return smallest_inputs(rows, tests)
