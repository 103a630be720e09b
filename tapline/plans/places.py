"""Parsing the raw zip_places lines.

A line is read by deleting every double quote and splitting on commas with
trailing empty fields dropped, so quotes never protect a comma: a quoted
``"Tarrow, Upper"`` yields the city ``Tarrow``.  Fields 1-4 are zip, lat,
lon and city; later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_fields, strip_quotes
from ..operators.relational import with_columns_once
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

MIN_FIELDS = 4


def fields(line: Column | str = "line") -> Column:
    """The fields of a place line: quotes deleted, split on commas, trailing empty fields dropped."""
    return split_fields(strip_quotes(line), ",")


def parse(zip_places: DataFrame) -> DataFrame:
    """place_id, zip, lat, lon, city for lines with at least four fields;
    zip and city are kept as text, unchanged; lat and lon are null when not
    a number."""
    return (with_columns_once(zip_places, ["place_id"], {"_f": fields()})
            .where(F.size("_f") >= MIN_FIELDS)
            .select("place_id", F.col("_f")[0].alias("zip"),
                    F.col("_f")[1].try_cast("double").alias("lat"),
                    F.col("_f")[2].try_cast("double").alias("lon"),
                    F.col("_f")[3].alias("city")))


def quarantine(zip_places: DataFrame) -> DataFrame:
    """Lines with fewer than four fields, unchanged."""
    return zip_places.where(F.size(fields()) < MIN_FIELDS)


def parse_zip_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(read_table(spark, data_dir, "zip_places"))


def save(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    places = read_table(spark, data_dir, "zip_places")
    return save_outputs({"zip_places": parse(places), "zip_places_quarantine": quarantine(places)}, out_dir)
