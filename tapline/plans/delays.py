"""Route delays: per departure route, how many departure-arrival pairs of a
trip gained more than ``threshold`` buckets of delay between stations.

Departures and arrivals are the two halves of ``station_events``.  Every
departure pairs with every arrival of the same trip; gained = arrival
lateness - departure lateness; bucket = gained div width, truncated toward
zero.

The count joins both halves on the trip and counts per route before the last
shuffle; AQE splits a trip that holds a large share of the rows.

The per-route trace needs no pairs at all: because the bucket only grows
with the delay gained, a departure is in a counted pair exactly when the
trip's latest arrival is far enough behind it, and an arrival is in a
counted pair of a route exactly when it is far enough behind that route's
earliest departure in the trip.  Both are per-trip aggregates joined back
to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import quotient
from ..operators.provenance import replay_trace
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

BUCKET_SECONDS = 1800
MIN_BUCKET_EXCLUSIVE = 2
#: Parts into which a trip's rows are summed up for quantiles.
QUANTILE_PARTS = 256


def side_predicate(station: str, early_only: bool = True) -> Column:
    """Rows of one station with an actual time (and, by default, earlier than advertised)."""
    keep = (F.col("station") == station) & F.col("actual").isNotNull()
    if early_only:
        keep = keep & (F.col("actual") < F.col("advertised"))
    return keep


def side(events: DataFrame, station: str, prefix: str, early_only: bool = True) -> DataFrame:
    """One station's rows as trip_id, row id, route and lateness (actual - advertised)."""
    return (events.where(side_predicate(station, early_only))
            .select("trip_id",
                    F.col("rec_id").alias(f"{prefix}_rec_id"),
                    F.col("route").alias(f"{prefix}_route"),
                    (F.col("actual") - F.col("advertised")).alias(f"{prefix}_late")))


def pairs(events: DataFrame, early_only: bool = True) -> DataFrame:
    """All departure-arrival pairs of a trip with the delay gained between them."""
    dep = side(events, "dep", "dep", early_only)
    arr = side(events, "arr", "arr", early_only)
    return (dep.join(arr, "trip_id", "inner")
            .withColumn("gained", F.col("arr_late") - F.col("dep_late")))


def _counted(gained, width: int, threshold: int):
    """A pair counts when its gained delay falls in a bucket above ``threshold``."""
    return quotient(gained, F.lit(width)) > threshold


def counted_pairs(events: DataFrame, early_only: bool = True, width: int = BUCKET_SECONDS,
                  threshold: int = MIN_BUCKET_EXCLUSIVE) -> DataFrame:
    """The counted pairs themselves, row by row (for inspection and tests)."""
    return pairs(events, early_only).where(_counted(F.col("gained"), width, threshold))


def result(events: DataFrame, early_only: bool = True, width: int = BUCKET_SECONDS,
           threshold: int = MIN_BUCKET_EXCLUSIVE) -> DataFrame:
    """The number of counted departure-arrival pairs per departure route."""
    counted = counted_pairs(events, early_only, width, threshold)
    return counted.groupBy(F.col("dep_route").alias("route")).agg(F.count(F.lit(1)).alias("n"))


def result_trace(events: DataFrame, early_only: bool = True, width: int = BUCKET_SECONDS,
                 threshold: int = MIN_BUCKET_EXCLUSIVE) -> DataFrame:
    """(route, rec_id, station) for every row in at least one counted pair of
    the route; a row appears once per route."""
    dep = side(events, "dep", "dep", early_only)
    arr = side(events, "arr", "arr", early_only)
    latest_arr = arr.groupBy("trip_id").agg(F.max("arr_late").alias("_max_arr"))
    earliest_dep = dep.groupBy("trip_id", "dep_route").agg(F.min("dep_late").alias("_min_dep"))
    deps = (dep.join(latest_arr, "trip_id", "inner")
            .where(_counted(F.col("_max_arr") - F.col("dep_late"), width, threshold))
            .select(F.col("dep_route").alias("route"), F.col("dep_rec_id").alias("rec_id"),
                    F.lit("dep").alias("station")))
    arrs = (arr.join(earliest_dep, "trip_id", "inner")
            .where(_counted(F.col("arr_late") - F.col("_min_dep"), width, threshold))
            .select(F.col("dep_route").alias("route"), F.col("arr_rec_id").alias("rec_id"),
                    F.lit("arr").alias("station")))
    return deps.unionByName(arrs)


def _summary(rows: DataFrame, group: list[str], late: str, parts: int) -> DataFrame:
    """Each group's lateness as at most 2 * ``parts`` values with weights; none is off by more than 1 / ``parts`` of the group's rows.

    Equal values are counted first.  Those that start within one part of the
    ranks are then told as the last of them, so a frequent value stays exact.
    """
    counts = rows.groupBy(*group, late).agg(F.count(F.lit(1)).alias("_n"))
    of_group = Window.partitionBy(*group)
    before = F.sum("_n").over(of_group.orderBy(late).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    part = F.floor(before * parts / F.sum("_n").over(of_group))
    return counts.withColumn("_part", part).groupBy(*group, "_part").agg(F.max(late).alias(late), F.sum("_n").alias(f"{late}_n")).drop("_part")


def gain_quantiles(events: DataFrame, parts: int = QUANTILE_PARTS) -> DataFrame:
    """Exact pair count and approximate median and 90th percentile of the
    delay gained per departure route, over all pairs (no early-row filter).

    Rows are not paired.  Each trip's departures of a route and its arrivals
    are summed up in a bounded number of weighted values, and only those meet:
    the gains of a pair of summaries stand for all pairs of their rows.  A
    rank is off by at most 2 / ``parts`` of the pairs, and trips with up to
    ``parts`` rows on each side are exact.
    """
    dep = _summary(side(events, "dep", "dep", early_only=False), ["trip_id", "dep_route"], "dep_late", parts)
    arr = _summary(side(events, "arr", "arr", early_only=False), ["trip_id"], "arr_late", parts)
    gains = (dep.join(arr, "trip_id").groupBy(F.col("dep_route").alias("route"), (F.col("arr_late") - F.col("dep_late")).alias("gained"))
             .agg(F.sum(F.col("dep_late_n") * F.col("arr_late_n")).alias("_n")))
    route = Window.partitionBy("route")
    ranked = gains.withColumn("_up_to", F.sum("_n").over(route.orderBy("gained"))).withColumn("n", F.sum("_n").over(route))
    at = lambda share: F.min(F.when(F.col("_up_to") >= share * F.col("n"), F.col("gained")))
    return ranked.groupBy("route").agg(F.max("n").alias("n"), at(0.5).alias("p50"), at(0.9).alias("p90"))


def tap(events: DataFrame, early_only: bool = True) -> DataFrame:
    """Departures that left earlier than advertised."""
    return (events.where(side_predicate("dep", early_only))
            .select("rec_id", "trip_id", "actual", "advertised", "route"))


def trace(events: DataFrame, early_only: bool = True) -> DataFrame:
    """The whole station_events rows behind the tap, each once."""
    return replay_trace(events, side_predicate("dep", early_only))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_events")


def route_delays(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result(_events(spark, data_dir), **params)


def route_delays_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(_events(spark, data_dir), **params)


def route_delays_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(_events(spark, data_dir), **params)


def route_delays_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result_trace(_events(spark, data_dir), **params)


def delay_gain_quantiles(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return gain_quantiles(_events(spark, data_dir), **params)


def save(spark: SparkSession, data_dir: str, out_dir: str, **params) -> dict[str, str]:
    events = _events(spark, data_dir)
    early_only = params.get("early_only", True)
    return save_outputs({"route_delays_tap": tap(events, early_only),
                         "route_delays_trace": trace(events, early_only),
                         "route_delays": result(events, **params)}, out_dir)


_SIDE_SQL = ("SELECT trip_id, rec_id, route, actual - advertised AS late FROM station_events "
             "WHERE station = '{st}' AND actual IS NOT NULL AND actual < advertised")
_PAIRS_SQL = f"""
SELECT d.route AS route, d.rec_id AS dep_rec_id, a.rec_id AS arr_rec_id, (a.late - d.late) AS gained
FROM ({_SIDE_SQL.format(st='dep')}) d JOIN ({_SIDE_SQL.format(st='arr')}) a ON d.trip_id = a.trip_id
WHERE (a.late - d.late) // 1800 > 2
"""
ROUTE_DELAYS_SQL = f"SELECT route, count(*) AS n FROM ({_PAIRS_SQL}) GROUP BY route"
ROUTE_DELAYS_RESULT_TRACE_SQL = f"""
SELECT DISTINCT route, rec_id, station FROM (
  SELECT route, dep_rec_id AS rec_id, 'dep' AS station FROM ({_PAIRS_SQL})
  UNION ALL SELECT route, arr_rec_id AS rec_id, 'arr' AS station FROM ({_PAIRS_SQL}))
"""
ROUTE_DELAYS_TAP_SQL = """
SELECT rec_id, trip_id, actual, advertised, route FROM station_events
WHERE station = 'dep' AND actual IS NOT NULL AND actual < advertised
"""
ROUTE_DELAYS_TRACE_SQL = """
SELECT * FROM station_events WHERE station = 'dep' AND actual IS NOT NULL AND actual < advertised
"""
