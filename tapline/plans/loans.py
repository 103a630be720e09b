"""Loan balances: every loan whose term exceeds ``max_years``, compounded
yearly for at most 30 years with float rounding at each step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import compound
from ..operators.provenance import replay_trace
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

SUSPECT_MAX_YEARS = 30
INTEREST_YEARS_CAP = 30


def tap_predicate(max_years: int | None = SUSPECT_MAX_YEARS) -> Column:
    """Loans with all numbers present and a term above ``max_years``."""
    keep = F.col("principal").isNotNull() & F.col("n_years").isNotNull() & F.col("rate").isNotNull()
    if max_years is not None:
        keep = keep & (F.col("n_years") > max_years)
    return keep


def tap(loans: DataFrame, max_years: int | None = SUSPECT_MAX_YEARS) -> DataFrame:
    """rec_id, compounded balance, n_years, rate and name of the kept loans."""
    balance = compound("principal", "rate", "n_years", INTEREST_YEARS_CAP)
    return loans.where(tap_predicate(max_years)).select("rec_id", balance.alias("balance"),
                                                         "n_years", "rate", "name")


def trace(loans: DataFrame, max_years: int | None = SUSPECT_MAX_YEARS) -> DataFrame:
    """The whole loans rows behind the tap, each once."""
    return replay_trace(loans, tap_predicate(max_years))


def loan_balance(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(read_table(spark, data_dir, "loans"), **params)


def loan_balance_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(read_table(spark, data_dir, "loans"), **params)


def save(spark: SparkSession, data_dir: str, out_dir: str, **params) -> dict[str, str]:
    loans = read_table(spark, data_dir, "loans")
    return save_outputs({"loan_balance": tap(loans, **params),
                         "loan_balance_trace": trace(loans, **params)}, out_dir)


LOAN_BALANCE_TRACE_SQL = """
SELECT * FROM loans WHERE principal IS NOT NULL AND n_years IS NOT NULL AND rate IS NOT NULL AND n_years > 30
"""
LOAN_BALANCE_SQL = """
SELECT rec_id,
       CASE WHEN least(n_years, 30) <= 0 THEN principal
            ELSE list_reduce(list_prepend(principal, list_transform(range(least(n_years, 30)), lambda i: CAST(0 AS FLOAT))),
                             lambda acc, i: CAST(acc * CAST(1 + rate AS FLOAT) AS FLOAT)) END AS balance,
       n_years, rate, name
FROM loans WHERE principal IS NOT NULL AND n_years IS NOT NULL AND rate IS NOT NULL AND n_years > 30
"""
