"""Commute speeds per travel mode: over trips with a suspect speed
(``commute_type``) and over trips starting in the zips of one city
(``commute_by_city``).

speed = distance div duration, truncated toward zero; trips without a
distance or duration, or with duration 0, cannot have a speed and are
quarantined.  Sums are 64-bit.

commute_by_city never joins trip rows to place lines: a trip whose zip is
on k place lines of the city counts k times, so trips are first summed per
(origin zip, mode) and place lines counted per zip, and only those two
small aggregates are joined.  A zip holding most trips then costs one
partial-aggregation slot, not a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bands import travel_mode
from ..functions.numeric import quotient
from ..operators.provenance import lineage_links, prov_col, replay_trace, with_provenance
from ..operators.relational import with_columns_once
from ..sources.sinks import save_outputs
from ..sources.tables import read_table
from . import places

DEFAULT_MIN_SPEED = 100
DEFAULT_CITY = "Carolina"
DEFAULT_SHARE = 0.5
# Trips of one mode and speed are ranked in blocks of this many consecutive rec_ids.
RANKED_TOGETHER = 1_000_000


def has_speed() -> Column:
    """True for trips with a distance and a non-zero duration."""
    return F.col("distance").isNotNull() & F.col("duration").isNotNull() & (F.col("duration") != 0)


def speed() -> Column:
    """distance div duration, truncated toward zero, as a 64-bit value."""
    # Guarded so the division is only evaluated for rows that have a speed.
    return F.when(has_speed(), quotient("distance", "duration"))


def quarantine(trips: DataFrame) -> DataFrame:
    """Trips without a speed: missing distance or duration, or duration 0."""
    return trips.where(~has_speed())


def with_speed(trips: DataFrame) -> DataFrame:
    """Trips that have a speed, with their speed and travel mode."""
    return (trips.where(has_speed())
            .withColumn("speed", speed())
            .withColumn("mode", travel_mode(F.col("speed"))))


def tap_predicate(min_speed: int | None = DEFAULT_MIN_SPEED) -> Column:
    """The tap's row predicate over the raw trips columns."""
    keep = has_speed()
    if min_speed is not None:
        keep = keep & (speed() > min_speed)
    return keep


def tap(trips: DataFrame, min_speed: int | None = DEFAULT_MIN_SPEED) -> DataFrame:
    """rec_id, mode and speed of the trips faster than ``min_speed``."""
    rows = with_speed(trips)
    if min_speed is not None:
        rows = rows.where(F.col("speed") > min_speed)
    return rows.select("rec_id", "mode", "speed")


def trace(trips: DataFrame, min_speed: int | None = DEFAULT_MIN_SPEED) -> DataFrame:
    """The whole trips rows behind the tap, each once."""
    return replay_trace(trips, tap_predicate(min_speed))


def result(trips: DataFrame, min_speed: int | None = DEFAULT_MIN_SPEED) -> DataFrame:
    """The 64-bit sum of the tap's speeds per travel mode."""
    return tap(trips, min_speed).groupBy("mode").agg(F.sum("speed").alias("speed_sum"))


def result_trace(trips: DataFrame, min_speed: int | None = DEFAULT_MIN_SPEED) -> DataFrame:
    """(mode, rec_id) for every trip whose speed counted in that mode's sum.

    Every tap row lands in exactly one result group, so tracing through the
    aggregation is a projection of the tap's group key and row id.
    """
    return tap(trips, min_speed).select("mode", "rec_id")


def dominant(trips: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Per mode the fewest trips, fastest first, that make up ``share`` of its speed sum.

    Returns mode, rank, rec_id, speed and the running sum up to the trip.
    Equal speeds go by rec_id.  Trips are counted per speed first, which says
    where each speed's ranks and sums start, and only speeds that the answer
    reaches are ranked by trip.  A common speed is ranked in blocks of
    rec_ids, so no mode or speed meets in one task.
    """
    rows = (tap(trips, None).where(F.col("speed") > 0)
            .withColumn("_block", F.floor(F.col("rec_id") / RANKED_TOGETHER)))
    counts = rows.groupBy("mode", "speed", "_block").agg(F.count(F.lit(1)).alias("_n"))

    mode = Window.partitionBy("mode")
    faster = mode.orderBy(F.desc("speed")).rowsBetween(Window.unboundedPreceding, -1)
    speeds = (counts.groupBy("mode", "speed").agg(F.sum("_n").alias("_n"))
              .select("mode", "speed", F.coalesce(F.sum("_n").over(faster), F.lit(0)).alias("_trips"),
                      F.coalesce(F.sum(F.col("_n") * F.col("speed")).over(faster), F.lit(0)).alias("_sum"),
                      (share * F.sum(F.col("_n") * F.col("speed")).over(mode)).alias("_goal"))
              .where(F.col("_sum") < F.col("_goal")))
    earlier = Window.partitionBy("mode", "speed").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
              .join(speeds, ["mode", "speed"]).where(F.col("_sum") + F.col("_before") * F.col("speed") < F.col("_goal")))

    place = F.row_number().over(Window.partitionBy("mode", "speed", "_block").orderBy("rec_id"))
    return (rows.join(blocks, ["mode", "speed", "_block"]).withColumn("_place", F.col("_before") + place)
            .select("mode", (F.col("_trips") + F.col("_place")).alias("rank"), "rec_id", "speed",
                    (F.col("_sum") + F.col("_place") * F.col("speed")).alias("running_sum"), "_goal")
            .where(F.col("running_sum") - F.col("speed") < F.col("_goal")).drop("_goal"))


# --- commute_by_city -------------------------------------------------------

def city_predicate(city: str | None = DEFAULT_CITY, fields: Column | None = None) -> Column:
    """True for whole place lines whose fourth field is the city, or for all whole ones."""
    f = places.fields() if fields is None else fields
    whole = F.size(f) >= places.MIN_FIELDS
    return whole if city is None else whole & (f[3] == city)


def city_tap(zip_places: DataFrame, city: str | None = DEFAULT_CITY) -> DataFrame:
    """place_id, zip, city of the place lines whose city field equals ``city``."""
    parsed = with_columns_once(zip_places, ["place_id"], {"_f": places.fields()})
    return (parsed.where(city_predicate(city, F.col("_f")))
            .select("place_id", F.col("_f")[0].alias("zip"), F.col("_f")[3].alias("city")))


def city_trace(zip_places: DataFrame, city: str | None = DEFAULT_CITY) -> DataFrame:
    """The raw place lines behind the city tap, each once."""
    return replay_trace(zip_places, city_predicate(city))


def city_result(trips: DataFrame, zip_places: DataFrame, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Speed sum per travel mode of the trips starting in the city's zips."""
    lines_per_zip = city_tap(zip_places, city).groupBy("zip").agg(F.count(F.lit(1)).alias("k"))
    per_zip = (with_speed(trips).where(F.col("origin_zip").isNotNull())
               .groupBy("origin_zip", "mode").agg(F.sum("speed").alias("s")))
    joined = per_zip.join(lines_per_zip, per_zip["origin_zip"] == lines_per_zip["zip"], "inner")
    return joined.groupBy("mode").agg(F.sum(F.col("s") * F.col("k")).alias("speed_sum"))


def city_result_trace(trips: DataFrame, zip_places: DataFrame, city: str | None = DEFAULT_CITY) -> DataFrame:
    """(mode, source, row_id) for every trip and every place line behind a mode's sum, each once per mode.

    Trips and place lines are traced side by side, not as joined pairs: a
    trip needs a place line of its zip, and a place line counts for the at
    most three modes of the trips from its zip.
    """
    lines = with_provenance(city_tap(zip_places, city), "zip_places", "place_id")
    moved = with_provenance(with_speed(trips), "trips")
    modes = moved.select(F.col("origin_zip").alias("zip"), "mode").distinct()
    counted_trips = moved.join(lines.select(F.col("zip").alias("origin_zip")), "origin_zip", "left_semi")
    counted_lines = lines.join(modes, "zip")
    return lineage_links(counted_trips.select("mode", prov_col("trips"))
                         .unionByName(counted_lines.select("mode", prov_col("zip_places")), allowMissingColumns=True), ["mode"])


# --- queries ---------------------------------------------------------------

def commute_type(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result(read_table(spark, data_dir, "trips"), **params)


def commute_type_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(read_table(spark, data_dir, "trips"), **params)


def commute_type_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(read_table(spark, data_dir, "trips"), **params)


def commute_type_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result_trace(read_table(spark, data_dir, "trips"), **params)


def dominant_trips(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return dominant(read_table(spark, data_dir, "trips"), **params)


def commute_by_city(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return city_result(read_table(spark, data_dir, "trips"),
                       read_table(spark, data_dir, "zip_places"), **params)


def commute_by_city_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return city_tap(read_table(spark, data_dir, "zip_places"), **params)


def commute_by_city_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return city_trace(read_table(spark, data_dir, "zip_places"), **params)


def commute_by_city_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return city_result_trace(read_table(spark, data_dir, "trips"),
                             read_table(spark, data_dir, "zip_places"), **params)


def save_commute_type(spark: SparkSession, data_dir: str, out_dir: str, **params) -> dict[str, str]:
    trips = read_table(spark, data_dir, "trips")
    return save_outputs({"trips_quarantine": quarantine(trips),
                         "commute_type_tap": tap(trips, **params),
                         "commute_type_trace": trace(trips, **params),
                         "commute_type": result(trips, **params)}, out_dir)


def save_commute_by_city(spark: SparkSession, data_dir: str, out_dir: str, **params) -> dict[str, str]:
    trips = read_table(spark, data_dir, "trips")
    zp = read_table(spark, data_dir, "zip_places")
    return save_outputs({"commute_by_city_tap": city_tap(zp, **params),
                         "commute_by_city_trace": city_trace(zp, **params),
                         "commute_by_city": city_result(trips, zp, **params)}, out_dir)


_SPEED_SQL = "(distance // duration)"
_MODE_SQL = f"CASE WHEN {_SPEED_SQL} > 40 THEN 'car' WHEN {_SPEED_SQL} > 15 THEN 'public' ELSE 'onfoot' END"
_VALID_SQL = "distance IS NOT NULL AND duration IS NOT NULL AND duration <> 0"

COMMUTE_TYPE_TAP_SQL = f"""
SELECT rec_id, {_MODE_SQL} AS mode, CAST({_SPEED_SQL} AS BIGINT) AS speed
FROM trips WHERE {_VALID_SQL} AND {_SPEED_SQL} > 100
"""
COMMUTE_TYPE_SQL = f"""
SELECT mode, CAST(sum(speed) AS BIGINT) AS speed_sum FROM ({COMMUTE_TYPE_TAP_SQL}) GROUP BY mode
"""
COMMUTE_TYPE_TRACE_SQL = f"SELECT * FROM trips WHERE {_VALID_SQL} AND {_SPEED_SQL} > 100"
COMMUTE_TYPE_RESULT_TRACE_SQL = f"SELECT mode, rec_id FROM ({COMMUTE_TYPE_TAP_SQL})"
DOMINANT_TRIPS_SQL = f"""
WITH s AS (SELECT rec_id, {_MODE_SQL} AS mode, CAST({_SPEED_SQL} AS BIGINT) AS speed
           FROM trips WHERE {_VALID_SQL} AND {_SPEED_SQL} > 0),
r AS (SELECT mode, row_number() OVER w AS rank, rec_id, speed, CAST(sum(speed) OVER w AS BIGINT) AS running_sum,
             sum(speed) OVER (PARTITION BY mode) AS total
      FROM s WINDOW w AS (PARTITION BY mode ORDER BY speed DESC, rec_id ROWS UNBOUNDED PRECEDING))
SELECT mode, rank, rec_id, speed, running_sum FROM r WHERE running_sum - speed < 0.5 * total
"""

# Place lines split DuckDB-side the same way: quotes deleted, trailing empty fields dropped.
_PLACE_FIELDS_SQL = "string_split(regexp_replace(replace(line, '\"', ''), ',+$', ''), ',')"
COMMUTE_BY_CITY_TAP_SQL = f"""
SELECT place_id, f[1] AS zip, f[4] AS city
FROM (SELECT place_id, {_PLACE_FIELDS_SQL} AS f FROM zip_places)
WHERE len(f) >= 4 AND f[4] = 'Carolina'
"""
COMMUTE_BY_CITY_TRACE_SQL = f"""
SELECT place_id, line FROM zip_places
WHERE place_id IN (SELECT place_id FROM ({COMMUTE_BY_CITY_TAP_SQL}))
"""
COMMUTE_BY_CITY_SQL = f"""
SELECT {_MODE_SQL} AS mode, CAST(sum({_SPEED_SQL}) AS BIGINT) AS speed_sum
FROM trips t JOIN ({COMMUTE_BY_CITY_TAP_SQL}) p ON t.origin_zip = p.zip
WHERE {_VALID_SQL}
GROUP BY 1
"""
COMMUTE_BY_CITY_RESULT_TRACE_SQL = f"""
SELECT {_MODE_SQL} AS mode, 'trips' AS source, rec_id AS row_id
FROM trips WHERE {_VALID_SQL} AND origin_zip IN (SELECT zip FROM ({COMMUTE_BY_CITY_TAP_SQL}))
UNION ALL
SELECT m.mode, 'zip_places' AS source, p.place_id AS row_id
FROM ({COMMUTE_BY_CITY_TAP_SQL}) p
JOIN (SELECT DISTINCT origin_zip, {_MODE_SQL} AS mode FROM trips WHERE {_VALID_SQL}) m ON m.origin_zip = p.zip
"""
PARSE_ZIP_PLACES_SQL = f"""
SELECT place_id, f[1] AS zip, TRY_CAST(f[2] AS DOUBLE) AS lat, TRY_CAST(f[3] AS DOUBLE) AS lon, f[4] AS city
FROM (SELECT place_id, {_PLACE_FIELDS_SQL} AS f FROM zip_places) WHERE len(f) >= 4
"""
