"""Suspect input rows found without a hand-set limit: values far outside the middle half of their column.

They are where a trace can start when nobody knows yet which limit a value
should keep.  Quartiles are exact.  Values are counted in blocks first, which
tells the block that holds each quartile, and only such blocks are ranked by
value, so no column is sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import save_outputs
from ..sources.tables import read_table
from . import commute

DEFAULT_K = 1.5
#: So many consecutive whole numbers form a block.
BLOCK = 65_536
SOURCES = ("residents", "trips", "station_events")


def measures(residents: DataFrame, trips: DataFrame, station_events: DataFrame) -> DataFrame:
    """measure, rec_id and value: ages, incomes, commute speeds and lateness of stops, without nulls."""
    stops = station_events.where(F.col("station").isin("dep", "arr"))
    parts = {"age": (residents, F.col("age")), "income": (residents, F.col("income")), "speed": (trips.where(commute.has_speed()), commute.speed()),
             "lateness": (stops, F.col("actual") - F.col("advertised"))}
    rows = [source.select(F.lit(name).alias("measure"), "rec_id", value.cast("long").alias("value")) for name, (source, value) in parts.items()]
    return reduce(DataFrame.unionByName, rows).where("value is not null")


def quartiles(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """measure, q1 and q3 of ``rows`` (measure, value): the smallest values that a quarter, or three quarters, do not exceed."""
    counts = rows.groupBy("measure", F.floor(F.col("value") / block).alias("_block"), "value").agg(F.count(F.lit(1)).alias("_n"))
    of_measure = Window.partitionBy("measure")
    blocks = (counts.groupBy("measure", "_block").agg(F.sum("_n").alias("_n"))
              .withColumn("_upto", F.sum("_n").over(of_measure.orderBy("_block"))).withColumn("_all", F.sum("_n").over(of_measure)))
    quarter = F.explode(F.array(F.lit(1), F.lit(3))).alias("quarter")
    holding = (blocks.select("measure", "_block", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto", "_all", quarter)
               .where("4 * _before < quarter * _all and 4 * _upto >= quarter * _all").drop("_upto"))
    ranked = counts.join(holding, ["measure", "_block"]).withColumn(
        "_upto", F.col("_before") + F.sum("_n").over(Window.partitionBy("measure", "quarter").orderBy("value")))
    reached = ranked.where("4 * _upto >= quarter * _all")
    return reached.groupBy("measure").agg(F.min(F.when(F.col("quarter") == 1, F.col("value"))).alias("q1"),
                                          F.min(F.when(F.col("quarter") == 3, F.col("value"))).alias("q3"))


def outliers(rows: DataFrame, k: float = DEFAULT_K, block: int = BLOCK) -> DataFrame:
    """The ``rows`` (measure, rec_id, value) more than ``k`` times the middle half's width outside it, with both limits."""
    width = k * (F.col("q3") - F.col("q1"))
    limits = quartiles(rows, block).select("measure", (F.col("q1") - width).alias("low"), (F.col("q3") + width).alias("high"))
    return rows.join(F.broadcast(limits), "measure").where("value < low or value > high").select("measure", "rec_id", "value", "low", "high")


def found_outliers(spark: SparkSession, data_dir: str, k: float = DEFAULT_K) -> DataFrame:
    return outliers(measures(*(read_table(spark, data_dir, t) for t in SOURCES)), k)


def save(spark: SparkSession, data_dir: str, out_dir: str, k: float = DEFAULT_K) -> dict[str, str]:
    """Write the outliers, and the whole input rows behind them in a folder for each table."""
    paths = save_outputs({"found_outliers": found_outliers(spark, data_dir, k)}, out_dir)
    found = spark.read.parquet(paths["found_outliers"])
    behind = {"residents": ["age", "income"], "trips": ["speed"], "station_events": ["lateness"]}
    return paths | save_outputs({f"{table}_outliers": read_table(spark, data_dir, table).join(found.where(F.col("measure").isin(names)), "rec_id", "left_semi")
                                 for table, names in behind.items()}, out_dir)


FOUND_OUTLIERS_SQL = """
WITH m AS (
  SELECT 'age' AS measure, rec_id, CAST(age AS BIGINT) AS value FROM residents
  UNION ALL SELECT 'income', rec_id, income FROM residents
  UNION ALL SELECT 'speed', rec_id, distance // duration FROM trips WHERE duration <> 0
  UNION ALL SELECT 'lateness', rec_id, actual - advertised FROM station_events WHERE station IN ('dep', 'arr')),
q AS (SELECT measure, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM m WHERE value IS NOT NULL GROUP BY measure),
l AS (SELECT measure, q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high FROM q)
SELECT measure, rec_id, value, low, high FROM m JOIN l USING (measure) WHERE value < low OR value > high
"""
