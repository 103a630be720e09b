"""The input tables the jobs read, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, in file order.  Reading through this list
# keeps the scans explicit; Catalyst still prunes to what a job uses.
TABLE_COLUMNS = {
    "residents": ["rec_id", "zip", "age", "income"],
    "trips": ["rec_id", "tag", "origin_zip", "dest_zip", "distance", "duration"],
    "zip_places": ["place_id", "line"],
    "buyers": ["rec_id", "customer_id", "name", "location"],
    "purchases": ["rec_id", "order_id", "customer_id", "epoch_s", "item_id"],
    "station_events": ["rec_id", "station", "trip_id", "actual", "advertised", "route"],
    "deliveries": ["rec_id", "delivery_id", "customer_id", "vendor", "rating"],
    "airports": ["airport_id", "code", "name", "city", "lon", "lat", "timezone"],
    "flights": ["rec_id", "flight_id", "flight_no", "sched_dep", "sched_arr",
                "dep_airport", "arr_airport", "status", "aircraft"],
    "loans": ["rec_id", "principal", "n_years", "rate", "name"],
    "page_boxes": ["rec_id", "snapshot", "url", "x", "y", "h", "w", "comp_id", "comp_type"],
    "raw_lines": ["rec_id", "dataset", "line"],
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
}

# DDL schemas, used where a stream must declare its schema up front.
TABLE_DDL = {
    "residents": "rec_id bigint, zip string, age int, income int",
    "trips": "rec_id bigint, tag string, origin_zip string, dest_zip string, distance int, duration int",
    "zip_places": "place_id bigint, line string",
    "buyers": "rec_id bigint, customer_id string, name string, location string",
    "purchases": "rec_id bigint, order_id string, customer_id string, epoch_s bigint, item_id string",
    "station_events": "rec_id bigint, station string, trip_id string, actual bigint, advertised bigint, route string",
    "deliveries": "rec_id bigint, delivery_id string, customer_id string, vendor string, rating int",
    "airports": "airport_id bigint, code string, name string, city string, lon float, lat float, timezone string",
    "flights": "rec_id bigint, flight_id string, flight_no string, sched_dep string, sched_arr string, "
               "dep_airport string, arr_airport string, status string, aircraft string",
    "loans": "rec_id bigint, principal float, n_years int, rate float, name string",
    "page_boxes": "rec_id bigint, snapshot string, url string, x int, y int, h int, w int, comp_id string, comp_type string",
    "raw_lines": "rec_id bigint, dataset string, line string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# The column that identifies an input row of each table: what a trace returns.
ROW_ID = {name: cols[0] for name, cols in TABLE_COLUMNS.items()}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
