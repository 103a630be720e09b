"""Command-line runner: ``python -m tapline <job> --data DIR --out DIR``.

Reads the job's tables from ``DIR/<table>.parquet`` and writes the tap,
trace and result folders the job saves (each run replaces them).  Submit it
with ``spark-submit`` on a cluster; ``--master`` is only for local runs.

Stream jobs (``<job>_stream`` and ``live_trip_pairs``) read their input as a stream from the
Parquet files in ``--stream DIR`` (processed in file order, one file per
micro-batch), keep progress and state in ``--work DIR`` (reuse it to
resume) and write the current result to ``--out/<job>``.
"""

from __future__ import annotations

import argparse
import json

from .plans import (age_analysis, commute, customers, delays, deliveries, flights, income_by_age, layout, loans,
                    outliers, places, raw_datasets, words)
from .session import build_session
from .sources.tables import TABLE_DDL, read_table
from .streaming import jobs as stream_jobs, trip_pairs

JOBS = {
    "age_analysis": age_analysis.save,
    "income_by_age": income_by_age.save,
    "commute_type": commute.save_commute_type,
    "commute_by_city": commute.save_commute_by_city,
    "parse_zip_places": places.save,
    "repeat_customers": customers.save,
    "route_delays": delays.save,
    "delivery_faults": deliveries.save,
    "rare_words": words.save_rare_words,
    "word_count": words.save_word_count,
    "first_line": words.save_first_line,
    "raw_datasets": raw_datasets.save,
    "quarantine_raw_lines": raw_datasets.save_quarantine,
    "loan_balance": loans.save,
    "flight_distance": flights.save,
    "layout_overlaps": layout.save,
    "found_outliers": outliers.save,
}


# Stream jobs: the streamed table and the run function.
STREAMS = {
    "repeat_customers_stream": "purchases",
    "route_delays_stream": "station_events",
    "delivery_faults_stream": "deliveries",
    "rare_words_stream": "documents",
    "layout_changes_stream": "page_boxes",
    "live_trip_pairs": "station_events",
}


def parameter(given: str) -> tuple[str, object]:
    """``name=value`` as a job parameter; the value is JSON, or else text."""
    name, equals, value = given.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{given!r} is not name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def run_stream(spark, job: str, stream_dir: str, data_dir: str | None, work_dir: str | None, **params):
    stream = (spark.readStream.schema(TABLE_DDL[STREAMS[job]]).option("maxFilesPerTrigger", 1)
              .parquet(stream_dir))
    if job == "live_trip_pairs":
        return trip_pairs.live_trip_pairs(spark, stream, work_dir, **params)
    # Jobs that look rows of the stream up in a fixed table.
    looked_up = {"repeat_customers_stream": (stream_jobs.repeat_customers_stream, "buyers"),
                 "layout_changes_stream": (stream_jobs.layout_changes_stream, "page_boxes")}
    if job in looked_up:
        run, table = looked_up[job]
        if data_dir is None:
            raise SystemExit(f"{job} needs --data for the {table} table")
        return run(spark, stream, read_table(spark, data_dir, table), work_dir=work_dir, compact=True, **params)
    run = {"route_delays_stream": stream_jobs.route_delays_stream,
           "delivery_faults_stream": stream_jobs.delivery_faults_stream,
           "rare_words_stream": stream_jobs.rare_words_stream}[job]
    return run(spark, stream, work_dir=work_dir, compact=True, **params)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tapline", description="Run a record-tracing job and save its outputs.")
    parser.add_argument("job", choices=sorted([*JOBS, *STREAMS]))
    parser.add_argument("--data", help="folder with the input tables as <name>.parquet")
    parser.add_argument("--stream", help="stream jobs: folder whose Parquet files are the streamed input")
    parser.add_argument("--work", help="stream jobs: folder for progress and state (reuse it to resume)")
    parser.add_argument("--out", required=True, help="folder to write the outputs to")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--set", action="append", type=parameter, default=[], metavar="NAME=VALUE", dest="params",
                        help="a parameter of the job, as JSON or text, e.g. min_n=5, city=Ponce or city=null; may be repeated")
    args = parser.parse_args(argv)
    params = dict(args.params)
    spark = build_session(args.master, app_name=f"tapline-{args.job}", shuffle_partitions=args.shuffle_partitions)
    if args.job in STREAMS:
        if not args.stream:
            parser.error(f"{args.job} needs --stream")
        path = f"{args.out.rstrip('/')}/{args.job}"
        run_stream(spark, args.job, args.stream, args.data, args.work, **params).write.mode("overwrite").parquet(path)
        paths = {args.job: path}
    else:
        if not args.data:
            parser.error(f"{args.job} needs --data")
        paths = JOBS[args.job](spark, args.data, args.out, **params)
    print(json.dumps(paths, indent=2))


if __name__ == "__main__":
    main()
