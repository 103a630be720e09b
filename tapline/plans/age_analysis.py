"""Residents of one zip whose age is impossible, labelled by age band with
their income, and the input rows behind them.

The tap is a per-row filter of ``residents``, so its trace is the same
filter applied to the whole rows: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import age_band
from ..operators.provenance import replay_trace
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

DEFAULT_ZIP = "90024"
DEFAULT_MIN_AGE = 110


def suspect(zip_code: str | None = DEFAULT_ZIP, min_age: int | None = DEFAULT_MIN_AGE) -> Column:
    """Rows of the zip (exact text) with an age above ``min_age``; ``None``
    switches a part off.  Null zip or age never match an active part."""
    keep = F.lit(True)
    if zip_code is not None:
        keep = keep & (F.col("zip") == zip_code)
    if min_age is not None:
        keep = keep & (F.col("age") > min_age)
    return keep


def tap(residents: DataFrame, zip_code: str | None = DEFAULT_ZIP,
        min_age: int | None = DEFAULT_MIN_AGE) -> DataFrame:
    """rec_id, band and income of the residents of the zip whose age is above ``min_age``."""
    return (residents.where(suspect(zip_code, min_age))
            .select("rec_id", age_band(F.col("age")).alias("band"), "income"))


def trace(residents: DataFrame, zip_code: str | None = DEFAULT_ZIP,
          min_age: int | None = DEFAULT_MIN_AGE) -> DataFrame:
    """The whole residents rows behind the tap, each once."""
    return replay_trace(residents, suspect(zip_code, min_age))


def age_analysis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(read_table(spark, data_dir, "residents"), **params)


def age_analysis_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(read_table(spark, data_dir, "residents"), **params)


def save(spark: SparkSession, data_dir: str, out_dir: str, **params) -> dict[str, str]:
    residents = read_table(spark, data_dir, "residents")
    return save_outputs({"age_analysis": tap(residents, **params),
                         "age_analysis_trace": trace(residents, **params)}, out_dir)


AGE_ANALYSIS_SQL = """
SELECT rec_id,
       CASE WHEN age < 20 THEN '0-19' WHEN age < 40 THEN '20-39' WHEN age <= 65 THEN '40-65'
            WHEN age <= 100 THEN '>65' ELSE '>100' END AS band,
       income
FROM residents WHERE zip = '90024' AND age > 110
"""

AGE_ANALYSIS_TRACE_SQL = "SELECT * FROM residents WHERE zip = '90024' AND age > 110"
