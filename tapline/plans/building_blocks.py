"""The building blocks of the jobs, each run on its own over the tables.

These queries expose intermediate steps the jobs are made of (row-level
join outputs, typed parsing, the provenance steps) so each can be checked
and reused by itself.  Steps that are already a job's output (e.g. the
top-k rewards) are not repeated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import age_band
from ..operators import provenance as prov
from ..sources.tables import read_table
from ..sources.text import parse_delimited
from . import age_analysis, commute, customers, delays, words


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points lines typed by position (x, y, r); a missing field or a
    value that is not a number is null rather than failing the read."""
    lines = read_table(spark, data_dir, "raw_lines").where(F.col("dataset") == "points")
    return parse_delimited(lines, [("x", "int"), ("y", "int"), ("r", "int")], line_col="line", keep=["rec_id"])


def project_values(spark: SparkSession, data_dir: str, zip_code: str = age_analysis.DEFAULT_ZIP) -> DataFrame:
    """Residents of one zip keyed by age band with the value pair (income, 1)
    that a sum-and-count aggregation folds."""
    residents = read_table(spark, data_dir, "residents")
    rows = residents.where((F.col("zip") == zip_code) & F.col("age").isNotNull() & F.col("income").isNotNull())
    return rows.select("rec_id", age_band(F.col("age"), open_top=True).alias("band"),
                       F.struct(F.col("income").cast("long").alias("income"), F.lit(1).alias("n")).alias("value"))


def join_lookup(spark: SparkSession, data_dir: str, city: str = commute.DEFAULT_CITY) -> DataFrame:
    """Trips joined to the place lines of one city on origin zip, row by row:
    rec_id, place_id, origin_zip, mode, speed.  The place side is filtered
    first; a zip on k lines gives k rows."""
    trips = commute.with_speed(read_table(spark, data_dir, "trips"))
    places = commute.city_tap(read_table(spark, data_dir, "zip_places"), city)
    joined = trips.join(places, trips["origin_zip"] == places["zip"], "inner")
    return joined.select("rec_id", "place_id", "origin_zip", "mode", "speed")


def join_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every early departure paired with every early arrival of its trip,
    with the delay gained: trip_id, dep_rec_id, arr_rec_id, dep_route, gained."""
    pairs = delays.pairs(read_table(spark, data_dir, "station_events"))
    return pairs.select("trip_id", "dep_rec_id", "arr_rec_id", "dep_route", "gained")


def array_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box records as text fields ``[url, x, y, h, w, comp_id, comp_type]``
    read back by position: the middle slice cast to ints, the type from the
    end.  rec_id, url, box (array of x, y, h, w), comp_type."""
    boxes = read_table(spark, data_dir, "page_boxes")
    fields = F.array(*[F.col(c).cast("string") for c in ["url", "x", "y", "h", "w", "comp_id", "comp_type"]])
    middle = F.slice(fields, 2, F.size(fields) - 3)
    return boxes.select("rec_id", F.element_at(fields, 1).alias("url"),
                        F.transform(middle, lambda v: v.cast("int")).alias("box"),
                        F.element_at(fields, -1).alias("comp_type"))


def time_after_cutoff(spark: SparkSession, data_dir: str, cutoff: int = customers.CUTOFF) -> DataFrame:
    """Purchases strictly after the cutoff (epoch seconds), with a known customer."""
    return customers.counted_purchases(read_table(spark, data_dir, "purchases"), None, cutoff)


# --- provenance steps over the age_analysis tap ----------------------------------

def _captured_tap(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    residents = read_table(spark, data_dir, "residents")
    return residents, prov.with_provenance(age_analysis.tap(residents), "residents", "rec_id")


def lineage_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age_analysis tap with capture on: its columns plus _prov_residents."""
    return _captured_tap(spark, data_dir)[1]


def lineage_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link table (rec_id, source, row_id) of the age_analysis tap."""
    return prov.lineage_links(_captured_tap(spark, data_dir)[1], ["rec_id"])


def lineage_trace_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct input records (source, row_id) behind the age_analysis tap."""
    return prov.trace_back(lineage_links(spark, data_dir))


def lineage_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole residents rows behind the age_analysis tap, resolved through
    the link table and a semi-join."""
    residents, captured = _captured_tap(spark, data_dir)
    return prov.source_rows(residents, prov.trace_back(prov.lineage_links(captured)), "residents")


def lineage_rows_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences with their ids: word, pos and the document id they
    trace to (_prov_documents)."""
    docs = read_table(spark, data_dir, "documents")
    occ = prov.with_provenance(words.occurrences(docs), "documents", "doc_id").drop("doc_id")
    return prov.rows_with_id(occ, "pos")


JOIN_LOOKUP_SQL = f"""
SELECT t.rec_id, p.place_id, t.origin_zip, {commute._MODE_SQL} AS mode, CAST({commute._SPEED_SQL} AS BIGINT) AS speed
FROM trips t JOIN ({commute.COMMUTE_BY_CITY_TAP_SQL}) p ON t.origin_zip = p.zip
WHERE {commute._VALID_SQL}
"""
JOIN_MANY_TO_MANY_SQL = f"""
SELECT d.trip_id, d.rec_id AS dep_rec_id, a.rec_id AS arr_rec_id, d.route AS dep_route, a.late - d.late AS gained
FROM ({delays._SIDE_SQL.format(st='dep')}) d JOIN ({delays._SIDE_SQL.format(st='arr')}) a ON d.trip_id = a.trip_id
"""
TIME_AFTER_CUTOFF_SQL = "SELECT * FROM purchases WHERE customer_id IS NOT NULL AND epoch_s > 1641013200"
LINEAGE_LINKS_SQL = f"SELECT rec_id, 'residents' AS source, rec_id AS row_id FROM ({age_analysis.AGE_ANALYSIS_SQL})"
LINEAGE_TRACE_BACK_SQL = f"SELECT DISTINCT 'residents' AS source, rec_id AS row_id FROM ({age_analysis.AGE_ANALYSIS_SQL})"
LINEAGE_SOURCE_ROWS_SQL = age_analysis.AGE_ANALYSIS_TRACE_SQL
