"""Flight distances: great-circle miles of every flight, with airports looked
up as origin and as destination.

Each leg is a flights row joined to the airports lines of its code; the
airports table is small and fixed, so AQE turns both lookups into broadcast
joins once it has measured it, and falls back to a shuffle if it is not.
The legs are then paired on flight_id, which multiplies repeated ids as
the job's bag semantics require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import haversine_miles
from ..functions.times import minute_epoch
from ..operators.patterns import suspect_patterns
from ..operators.provenance import replay_trace
from ..operators.relational import join_two_roles
from ..session import write_scratch
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

SUSPECT_CODE = "LAS"
DEFAULT_ORIGIN = "KVR"
DEFAULT_START = 1420070400  # 2015-01-01 0:00 UTC


def _located(airports: DataFrame, code: str | None) -> DataFrame:
    rows = airports.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if code is not None:
        rows = rows.where(F.col("code") == code)
    return rows


def result(flights: DataFrame, airports: DataFrame, code: str | None = None) -> DataFrame:
    """Miles of every pair of a departure leg and an arrival leg sharing a flight_id."""
    pairs = join_two_roles(flights, _located(airports, code), "code",
                           {"dep": "dep_airport", "arr": "arr_airport"}, "flight_id",
                           ["rec_id"], ["airport_id", "lat", "lon"])
    miles = haversine_miles("dep_lat", "dep_lon", "arr_lat", "arr_lon")
    return pairs.select("flight_id", "dep_rec_id", "dep_airport_id", "arr_rec_id", "arr_airport_id",
                        "dep_airport", "arr_airport", miles.alias("miles"))


def suspect_times() -> Column:
    """Flights with a scheduled time that is filled but is no real date and time."""
    wrong = lambda c: F.col(c).isNotNull() & minute_epoch(c).isNull()
    return wrong("sched_dep") | wrong("sched_arr")


def earliest(flights: DataFrame, origin: str = DEFAULT_ORIGIN, start: int = DEFAULT_START) -> DataFrame:
    """Earliest arrival from ``origin`` at every airport that can be reached, with the last flight taken there.

    Returns airport, arrival_s, rec_id and from_airport.  Every round lets the
    travellers take one more flight, and the rounds end when no airport is
    reached earlier.  What goes from round to round is one row per airport.
    """
    legs = flights.where("dep_airport is not null and arr_airport is not null and (status is null or status <> 'Cancelled')")
    legs = legs.select("rec_id", "dep_airport", "arr_airport", minute_epoch("sched_dep").alias("_dep"), minute_epoch("sched_arr").alias("_arr"))
    legs = write_scratch(legs.where((F.col("_arr") > F.col("_dep")) & (F.col("_dep") >= start) & (F.col("arr_airport") != origin)), "legs")
    at_origin = legs.sparkSession.createDataFrame([(origin, start)], "from_airport string, _since bigint")
    reached, before = None, None
    while True:
        there = at_origin if reached is None else at_origin.union(reached.select("airport", "arrival_s"))
        taken = legs.join(there, (F.col("dep_airport") == F.col("from_airport")) & (F.col("_dep") >= F.col("_since")))
        best = taken.groupBy(F.col("arr_airport").alias("airport")).agg(F.min(F.struct(F.col("_arr").alias("arrival_s"), "rec_id", "from_airport")).alias("_best"))
        reached = write_scratch(best.select("airport", "_best.*"), "arrivals")
        now = reached.agg(F.count("*"), F.sum("arrival_s")).first()
        if now == before:
            return reached
        before = now


def tap_predicate(code: str | None = SUSPECT_CODE) -> Column:
    """Airports lines of the suspect code, or all of them."""
    return F.lit(True) if code is None else F.col("code") == code


def tap(airports: DataFrame, code: str | None = SUSPECT_CODE) -> DataFrame:
    """airport_id, code, lat and lon of the suspect code's airports lines."""
    return airports.where(tap_predicate(code)).select("airport_id", "code", "lat", "lon")


def trace(airports: DataFrame, code: str | None = SUSPECT_CODE) -> DataFrame:
    """The whole airports rows behind the tap, each once."""
    return replay_trace(airports, tap_predicate(code))


def earliest_arrivals(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return earliest(read_table(spark, data_dir, "flights"), **params)


def suspect_flight_patterns(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """What flights with impossible times have in common: airports, status and aircraft."""
    return suspect_patterns(read_table(spark, data_dir, "flights"), suspect_times(), ["dep_airport", "arr_airport", "status", "aircraft"], **params)


def flight_distance(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"), **params)


def flight_distance_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(read_table(spark, data_dir, "airports"), **params)


def flight_distance_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(read_table(spark, data_dir, "airports"), **params)


def save(spark: SparkSession, data_dir: str, out_dir: str, code: str = SUSPECT_CODE) -> dict[str, str]:
    flights = read_table(spark, data_dir, "flights")
    airports = read_table(spark, data_dir, "airports")
    return save_outputs({"flight_distance_tap": tap(airports, code),
                         "flight_distance_trace": trace(airports, code),
                         "flight_distance": result(flights, airports)}, out_dir)


FLIGHT_DISTANCE_TAP_SQL = "SELECT airport_id, code, lat, lon FROM airports WHERE code = 'LAS'"
FLIGHT_DISTANCE_TRACE_SQL = "SELECT * FROM airports WHERE code = 'LAS'"
_LEG_SQL = """
SELECT f.flight_id, f.rec_id AS {r}_rec_id, a.airport_id AS {r}_airport_id, f.{r}_airport,
       CAST(a.lat AS DOUBLE) AS {r}_lat, CAST(a.lon AS DOUBLE) AS {r}_lon
FROM flights f JOIN airports a ON f.{r}_airport = a.code
WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND f.flight_id IS NOT NULL
"""
FLIGHT_DISTANCE_SQL = f"""
WITH d AS ({_LEG_SQL.format(r='dep')}), a AS ({_LEG_SQL.format(r='arr')}),
p AS (SELECT d.*, a.arr_rec_id, a.arr_airport_id, a.arr_airport, a.arr_lat, a.arr_lon,
        least(1.0, greatest(0.0, pow(sin((radians(a.arr_lat) - radians(d.dep_lat)) / 2), 2)
          + cos(radians(d.dep_lat)) * cos(radians(a.arr_lat)) * pow(sin((radians(a.arr_lon) - radians(d.dep_lon)) / 2), 2))) AS h
      FROM d JOIN a ON d.flight_id = a.flight_id)
SELECT flight_id, dep_rec_id, dep_airport_id, arr_rec_id, arr_airport_id, dep_airport, arr_airport,
       6373.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) * 0.621371 AS miles
FROM p
"""
