"""Seeded stand-ins for the jobs' inputs, sized like the real tables.

Each query defaults its row count to the size of the table it stands in
for (a distributed count), then generates that many rows in parallel; see
``sources.synthetic`` for how values are drawn.  Nothing depends on the
row count except how many rows there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import synthetic as gen
from ..sources.tables import read_table

DEFAULT_SEED = 42


def _count(spark: SparkSession, data_dir: str, table: str, dataset: str | None = None) -> int:
    df = read_table(spark, data_dir, table)
    if dataset is not None:
        df = df.where(F.col("dataset") == dataset)
    return df.count()


def synth_people(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED,
                 max_age: int = 1000) -> DataFrame:
    rows = _count(spark, data_dir, "residents") if rows is None else rows
    return gen.people(spark, rows, seed, max_age=max_age)


def synth_trips(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = _count(spark, data_dir, "trips") if rows is None else rows
    return gen.trips(spark, rows, seed)


def synth_purchases(spark: SparkSession, data_dir: str, purchase_rows: int | None = None, buyer_rows: int | None = None,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Purchases and buyers in one output, told apart by ``source``; columns of the other table are null."""
    purchase_rows = _count(spark, data_dir, "purchases") if purchase_rows is None else purchase_rows
    both = gen.purchases(spark, purchase_rows, seed).withColumn("source", F.lit("purchases")).unionByName(
        synth_buyers(spark, data_dir, buyer_rows, seed).withColumn("source", F.lit("buyers")), allowMissingColumns=True)
    return both.select("source", "row_id", "customer_id", "order_id", "epoch_s", "item_id", "name", "location")


def synth_buyers(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = _count(spark, data_dir, "buyers") if rows is None else rows
    return gen.buyers(spark, rows, seed)


def synth_station_events(spark: SparkSession, data_dir: str, rows: int | None = None,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    rows = _count(spark, data_dir, "station_events") if rows is None else rows
    return gen.station_events(spark, rows, seed)


def synth_deliveries(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = _count(spark, data_dir, "deliveries") if rows is None else rows
    return gen.deliveries(spark, rows, seed)


def synth_sentences(spark: SparkSession, data_dir: str, rows: int | None = None,
                    sentence: str = gen.DEFAULT_SENTENCE) -> DataFrame:
    rows = _count(spark, data_dir, "documents") if rows is None else rows
    return gen.sentences(spark, rows, sentence)


def synth_small_tables(spark: SparkSession, data_dir: str, kind: str | None = None, rows: int | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """One kind of single-purpose lines, or all six kinds; a kind's rows are the same either way."""
    def lines(name: str) -> DataFrame:
        size = rows
        if size is None:
            size = _count(spark, data_dir, "loans") if name == "loans" else _count(spark, data_dir, "raw_lines", dataset=name)
        return gen.small_table(spark, name, size, seed)

    return reduce(DataFrame.union, map(lines, gen.SMALL_KINDS if kind is None else [kind]))


def synth_flights(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = _count(spark, data_dir, "flights") if rows is None else rows
    return gen.flights(spark, rows, seed)


def synth_airports(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = _count(spark, data_dir, "airports") if rows is None else rows
    return gen.airports(spark, rows, seed)


def synth_people_plain(spark: SparkSession, data_dir: str, rows: int | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Residents-like rows with plausible ages only (0-100)."""
    return synth_people(spark, data_dir, rows, seed, max_age=100)


def synth_city_trips(spark: SparkSession, data_dir: str, rows: int | None = None,
                     seed: int = DEFAULT_SEED + 1) -> DataFrame:
    """Trips for the city job: the trips spec drawn from another seed."""
    return synth_trips(spark, data_dir, rows, seed)


def synth_salaries(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    return synth_small_tables(spark, data_dir, "salaries", rows, seed)


def synth_points(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    return synth_small_tables(spark, data_dir, "points", rows, seed)


def synth_loans(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    return synth_small_tables(spark, data_dir, "loans", rows, seed)


def synth_ratings(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    return synth_small_tables(spark, data_dir, "ratings", rows, seed)


def synth_series(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    return synth_small_tables(spark, data_dir, "series", rows, seed)


def synth_grades(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    return synth_small_tables(spark, data_dir, "grades", rows, seed)
