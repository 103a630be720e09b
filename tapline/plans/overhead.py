"""What tracing costs: every record-tracing job run with provenance capture
off (tap and result only) and on (tap, result and the trace back to the
input rows), with the run times and a check that the outputs agree.

With capture on, the tap's rows carry their input row id as a provenance
column, and the trace is resolved through the link table, the distinct
traced ids and a semi-join back to the source (``operators.provenance``).
"Agree" means three things: the captured tap without its provenance columns
equals the plain tap, and the result over captured rows equals the plain
result; the traced rows equal the job's join-free trace (the tap predicate
replayed on the source); and the trace is faithful, i.e. running the tap
again over only the traced rows gives back exactly the tap.

Every output is computed once, in full, and summed up to its number of rows
and a checksum of 128 bits over all their values (``digest``).  Outputs that
hold the same rows in any order have the same digest; others share one only
by a chance of about one in 2^128.  So no output is shuffled to be compared,
and only digests and timings reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ..operators.provenance import data_columns, lineage_links, provenance_columns, source_rows, trace_back, with_provenance
from ..sources.tables import ROW_ID, read_table
from . import (age_analysis, commute, customers, delays, deliveries, flights, income_by_age, layout, loans,
               raw_datasets, words)

Frames = dict[str, DataFrame]


@dataclass(frozen=True)
class TracedJob:
    name: str
    source: str                       # the table the tap reads and the trace returns rows of
    tap: Callable[[DataFrame], DataFrame]
    trace: Callable[[DataFrame], DataFrame]
    result: Callable[[Frames], DataFrame] | None = None
    capture: Callable[[DataFrame, str, str], DataFrame] = with_provenance


JOBS = [
    TracedJob("age_analysis", "residents", age_analysis.tap, age_analysis.trace),
    TracedJob("income_by_age", "residents", income_by_age.tap, income_by_age.trace,
              lambda t: income_by_age.result(t["residents"])),
    TracedJob("commute_type", "trips", commute.tap, commute.trace, lambda t: commute.result(t["trips"])),
    TracedJob("commute_by_city", "zip_places", commute.city_tap, commute.city_trace,
              lambda t: commute.city_result(t["trips"], t["zip_places"])),
    TracedJob("repeat_customers", "purchases", customers.tap, customers.trace,
              lambda t: customers.result(t["buyers"], t["purchases"])),
    TracedJob("route_delays", "station_events", delays.tap, delays.trace,
              lambda t: delays.result(t["station_events"])),
    TracedJob("delivery_faults", "deliveries", deliveries.tap, deliveries.trace,
              lambda t: deliveries.result(t["deliveries"])),
    TracedJob("rare_words", "documents", words.occurrences, words.rare_words_trace_rows,
              lambda t: words.rare_words_result(t["documents"])),
    TracedJob("word_count", "documents", words.word_count_tap_rows, words.word_count_trace_rows,
              lambda t: words.word_count_result(t["documents"])),
    TracedJob("first_line", "documents", words.first_lines, lambda d: d),
    TracedJob("salary_total", "raw_lines", raw_datasets.salary_tap, raw_datasets.salary_trace,
              lambda t: raw_datasets.salary_result(t["raw_lines"])),
    TracedJob("circle_outliers", "raw_lines", raw_datasets.circle_tap, raw_datasets.circle_trace),
    TracedJob("number_series", "raw_lines", raw_datasets.series_tap, raw_datasets.series_trace),
    TracedJob("movie_low_ratings", "raw_lines", raw_datasets.ratings_tap, raw_datasets.ratings_trace,
              lambda t: raw_datasets.ratings_result(t["raw_lines"])),
    TracedJob("grade_outcomes", "raw_lines", raw_datasets.grades_tap, raw_datasets.grades_trace,
              lambda t: raw_datasets.grades_result(t["raw_lines"])),
    TracedJob("loan_balance", "loans", loans.tap, loans.trace),
    TracedJob("flight_distance", "airports", flights.tap, flights.trace,
              lambda t: flights.result(t["flights"], t["airports"])),
    TracedJob("layout_overlaps", "page_boxes", layout.tap, layout.trace,
              lambda t: layout.overlaps(t["page_boxes"])),
]

TABLES = ["residents", "trips", "zip_places", "buyers", "purchases", "station_events", "deliveries",
          "documents", "raw_lines", "loans", "flights", "airports", "page_boxes"]


def _plain(df: DataFrame, name: str) -> list[Column]:
    """A column as values that hash apart: hashes skip nulls, also those inside of arrays and structs."""
    column = F.col(f"`{name}`")
    nested = isinstance(df.schema[name].dataType, (ArrayType, StructType, MapType))
    return [F.to_json(F.struct(column)) if nested else column, column.isNull()]


def digest(df: DataFrame) -> tuple[int, ...]:
    """Number of rows and checksum of the data columns, whatever the order of the rows.

    Two 64-bit hashes of each row are added up, in halves that can't overflow.
    Provenance columns are computed and hashed as well, but not returned.
    """
    data, origin = ([v for name in names for v in _plain(df, name)] for names in (data_columns(df), provenance_columns(df)))
    hashed = df.select(*(F.xxhash64(F.lit(seed), *data).alias(f"h{seed}") for seed in (0, 1)), F.xxhash64(*origin, F.lit(0)).alias("origin"))
    halves = [F.sum(half) for h in ("h0", "h1") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    return tuple(hashed.agg(F.count(F.lit(1)), *halves, F.bit_xor("origin")).first())[:-1]


def _timed(action: Callable[[], tuple[int, ...]]) -> tuple[tuple[int, ...], float]:
    start = time.perf_counter()
    found = action()
    return found, time.perf_counter() - start


def measure(spark: SparkSession, tables: Frames, jobs=JOBS) -> DataFrame:
    """One row per job: job, tap_rows, trace_rows, seconds_off, seconds_on,
    overhead (on / off) and outputs_agree."""
    rows = []
    for job in jobs:
        source = tables[job.source]
        id_col = ROW_ID[job.source]
        tap = job.tap(source)
        captured = job.capture(tap, job.source, id_col)
        trace = source_rows(source, trace_back(lineage_links(captured)), job.source, id_col)

        tapped, seconds_off = _timed(lambda: digest(tap))
        again, seconds_on = _timed(lambda: digest(captured))
        traced, seconds = _timed(lambda: digest(trace))
        seconds_on += seconds
        agree = again == tapped and traced == digest(job.trace(source)) and digest(job.tap(trace)) == tapped
        if job.result:
            result, seconds = _timed(lambda: digest(job.result(tables)))
            seconds_off += seconds
            captured_source = job.capture(source, job.source, id_col)
            captured_result, seconds = _timed(lambda: digest(job.result(tables | {job.source: captured_source})))
            seconds_on += seconds
            agree = agree and captured_result == result
        rows.append((job.name, tapped[0], traced[0], seconds_off, seconds_on,
                     seconds_on / seconds_off if seconds_off > 0 else None, agree))
    return spark.createDataFrame(rows, "job string, tap_rows bigint, trace_rows bigint, seconds_off double, "
                                       "seconds_on double, overhead double, outputs_agree boolean")


def lineage_capture_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure(spark, {name: read_table(spark, data_dir, name) for name in TABLES})
