"""Suspect patterns, renamed components and earliest arrivals against plain searches."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tapline.functions.times import minute_epoch
from tapline.operators.patterns import suspect_patterns
from tapline.plans import flights

UTC = dt.timezone.utc


def epoch(text):
    try:
        return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC).timestamp())
    except (TypeError, ValueError):
        return None


def test_minute_texts(spark):
    texts = ["2015-1-2 3:04", "2015-01-02 03:4", "2016-2-29 0:00", "2015-2-29 0:00", "2015-1-2 3:60", "2015-1-2 24:00", "2015-13-2 3:00", " 2015-1-2 3:00", "2015-1-2", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(minute_epoch("t").alias("s")).collect()
    assert [r.s for r in found] == [None if t and t[0] == " " else epoch(t) for t in texts]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suspect_patterns_against_all_combinations(spark, data_root, folder):
    columns = ["dep_airport", "arr_airport", "status", "aircraft"]
    rows = spark.read.parquet(f"{data_root}/{folder}/flights.parquet").toPandas()
    rows = rows.astype(object).where(rows.notna(), None)
    bad = [any(t is not None and epoch(t) is None for t in times) for times in zip(rows.sched_dep, rows.sched_arr)]
    counts = defaultdict(lambda: [0, 0])
    for values, suspect in zip(rows[columns].itertuples(index=False), bad):
        filled = [k for k, v in enumerate(values) if v is not None]
        for size in range(1, 5):
            for own in combinations(filled, size):
                count = counts[tuple(v if k in own else None for k, v in enumerate(values))]
                count[0] += 1
                count[1] += suspect
    expected = {p: tuple(c) for p, c in counts.items() if c[1] >= max(1, 0.01 * sum(bad)) and c[1] * len(bad) > c[0] * sum(bad)}
    found = flights.suspect_flight_patterns(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r[:4]): (r.n_rows, r.n_suspect) for r in found} == expected and len(found) == len(expected) > 10
    assert all(abs(r.lift - r.n_suspect / r.n_rows / (sum(bad) / len(bad))) < 1e-9 for r in found)


def test_no_suspect_rows_no_patterns(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "x string, y int")
    for table, suspect in ((rows, F.lit(False)), (rows.limit(0), F.lit(True)), (rows, F.lit(None).cast("boolean"))):
        assert suspect_patterns(table, suspect, ["x", "y"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_earliest_arrivals_against_a_plain_search(spark, data_root, folder):
    legs = []
    for r in spark.read.parquet(f"{data_root}/{folder}/flights.parquet").collect():
        dep, arr = epoch(r.sched_dep), epoch(r.sched_arr)
        if r.status != "Cancelled" and r.dep_airport and r.arr_airport and dep is not None and arr is not None and arr > dep:
            legs.append((dep, arr, r.rec_id, r.dep_airport, r.arr_airport))
    reached = {"KVR": (flights.DEFAULT_START, None, None)}
    # Flights in order of departure: whoever can take one has arrived before it leaves.
    for dep, arr, rec_id, start, end in sorted(legs):
        if start in reached and reached[start][0] <= dep and end != "KVR":
            reached[end] = min(reached.get(end, (arr, rec_id, start)), (arr, rec_id, start))
    del reached["KVR"]
    found = {r.airport: tuple(r)[1:] for r in flights.earliest_arrivals(spark, f"{data_root}/{folder}").collect()}
    assert found == reached and len(found) > 10
