"""Income sum, count and mean per age band for the residents of one zip,
plus income quartiles per band over all residents.

The band aggregate runs as a partial aggregation on every task followed by
a tiny final one (at most four groups), so a zip or band holding most of
the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import age_band
from ..operators.provenance import replay_trace
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

DEFAULT_ZIP = "90024"
# Relative rank error of the approximate quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _in_zip(zip_code: str | None) -> Column:
    return (F.col("zip") == zip_code) if zip_code is not None else F.lit(True)


def tap_predicate(zip_code: str | None = DEFAULT_ZIP) -> Column:
    """Residents of the zip (exact text) with an age."""
    return _in_zip(zip_code) & F.col("age").isNotNull()


def tap(residents: DataFrame, zip_code: str | None = DEFAULT_ZIP) -> DataFrame:
    """Banded residents of the zip: rec_id, band (open top), income (null kept)."""
    return (residents.where(tap_predicate(zip_code))
            .select("rec_id", age_band(F.col("age"), open_top=True).alias("band"), "income"))


def trace(residents: DataFrame, zip_code: str | None = DEFAULT_ZIP) -> DataFrame:
    """The whole residents rows behind the tap, each once."""
    return replay_trace(residents, tap_predicate(zip_code))


def result(residents: DataFrame, zip_code: str | None = DEFAULT_ZIP) -> DataFrame:
    """band, income_sum (64-bit), n, income_avg; rows with a null zip, age or
    income are left out, also when the zip filter is off."""
    rows = residents.where(F.col("zip").isNotNull() & F.col("income").isNotNull())
    banded = tap(rows, zip_code)
    return (banded.groupBy("band")
            .agg(F.sum(F.col("income").cast("long")).alias("income_sum"),
                 F.count(F.lit(1)).alias("n"))
            .select("band", "income_sum", "n",
                    (F.col("income_sum") / F.col("n")).alias("income_avg")))


def result_trace(residents: DataFrame, zip_code: str | None = DEFAULT_ZIP) -> DataFrame:
    """(band, rec_id) for every residents row summed into a band of the result."""
    rows = residents.where(F.col("zip").isNotNull() & F.col("income").isNotNull())
    return tap(rows, zip_code).select("band", "rec_id")


def quantiles_by_band(residents: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate income quartiles per band over all zips, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per band on each task, so
    memory does not grow with the band's size.
    """
    rows = residents.where(F.col("age").isNotNull() & F.col("income").isNotNull())
    qs = F.percentile_approx("income", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy(age_band(F.col("age"), open_top=True).alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("band", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"),
                    F.col("_q")[2].alias("q3")))


def income_by_age(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result(read_table(spark, data_dir, "residents"), **params)


def income_by_age_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(read_table(spark, data_dir, "residents"), **params)


def income_by_age_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(read_table(spark, data_dir, "residents"), **params)


def income_by_age_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result_trace(read_table(spark, data_dir, "residents"), **params)


def income_quantiles_by_band(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return quantiles_by_band(read_table(spark, data_dir, "residents"), **params)


def save(spark: SparkSession, data_dir: str, out_dir: str, **params) -> dict[str, str]:
    residents = read_table(spark, data_dir, "residents")
    return save_outputs({"income_by_age_tap": tap(residents, **params),
                         "income_by_age_trace": trace(residents, **params),
                         "income_by_age": result(residents, **params)}, out_dir)


_BAND_SQL = ("CASE WHEN age < 20 THEN '0-19' WHEN age < 40 THEN '20-39' "
             "WHEN age <= 65 THEN '40-65' ELSE '>65' END")

INCOME_BY_AGE_SQL = f"""
SELECT band, CAST(sum(income) AS BIGINT) AS income_sum, count(*) AS n,
       CAST(sum(income) AS DOUBLE) / count(*) AS income_avg
FROM (SELECT {_BAND_SQL} AS band, income FROM residents
      WHERE zip = '90024' AND age IS NOT NULL AND income IS NOT NULL)
GROUP BY band
"""

INCOME_BY_AGE_TAP_SQL = f"""
SELECT rec_id, {_BAND_SQL} AS band, income FROM residents WHERE zip = '90024' AND age IS NOT NULL
"""

INCOME_BY_AGE_TRACE_SQL = "SELECT * FROM residents WHERE zip = '90024' AND age IS NOT NULL"

INCOME_BY_AGE_RESULT_TRACE_SQL = f"""
SELECT {_BAND_SQL} AS band, rec_id FROM residents
WHERE zip = '90024' AND age IS NOT NULL AND income IS NOT NULL
"""
