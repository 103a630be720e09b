"""Live trip pairs: any cut of the stream gives the plain join, and what is carried stays bounded."""

import random

import pytest
from pyspark.sql import functions as F

from tapline.sources.tables import TABLE_DDL
from tapline.streaming.batches import StreamJob
from tapline.streaming.trip_pairs import PAIRED_ROWS, live_trip_pairs, partner_report

from .conftest import rows

REACH = 7


def made_up_events():
    # Made-up events: few trips, so that rows have several partners, one or none; some without trip or time, some of another station.
    draw = random.Random(5)
    return [(k, draw.choice(["dep", "arr", "arr", "dep", "via"]), None if k % 17 == 0 else f"T{draw.randrange(12)}",
             None if k % 11 == 0 else draw.randrange(90), 40, "R1") for k in range(120)]


def plain_pairs(events, reach):
    sides = {s: [(r, trip, None if actual is None else actual - due) for r, station, trip, actual, due, _ in events if station == s] for s in ("dep", "arr")}
    found, met = [], set()
    for d, trip, out in sides["dep"]:
        for a, other, back in sides["arr"]:
            if trip is not None and trip == other and abs(d - a) <= reach:
                found.append((trip, d, a, None if out is None or back is None else back - out))
                met |= {d, a}
    found += [(trip, d, None, None) for d, trip, _ in sides["dep"] if d not in met]
    return found + [(trip, None, a, None) for a, trip, _ in sides["arr"] if a not in met]


def feed(spark, events, folder):
    spark.createDataFrame(events, TABLE_DDL["station_events"]).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(TABLE_DDL["station_events"]).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("cuts", [[0, 120], [0, 3, 50, 51, 120]])
def test_any_cut_gives_the_plain_join(spark, tmp_path, cuts):
    events, work = made_up_events(), str(tmp_path / "work")
    for start, end in zip(cuts, cuts[1:]):
        got = live_trip_pairs(spark, feed(spark, events[start:end], str(tmp_path / "in")), work, REACH)
        # Pairs are there as soon as both rows are.
        assert rows(got) == sorted(plain_pairs(events[:end], REACH), key=repr)
    written = StreamJob(spark, "live_trip_pairs", work).batches(PAIRED_ROWS)
    assert max(r["count"] for r in written.where("open").groupBy("batch_id").count().collect()) <= REACH + 1
    want = plain_pairs(events, REACH)
    counts = [sum(None not in p[1:3] for p in want), sum(p[2] is None for p in want), sum(p[1] is None for p in want), 0]
    assert list(partner_report(spark, work).first()) == counts


def test_late_rows(spark, tmp_path):
    # Made-up trips; each arrival comes up to 20 ids behind the newest row.
    events = [(k, "dep" if k % 2 else "arr", f"T{k // 2}", 5, 4, "R1") for k in range(80)]
    parts = [events[:30:2], events[1:30:2] + events[30::2], events[31::2]]
    for late, folder in ((60, "allowed"), (0, "overdue")):
        for part in parts:
            got = live_trip_pairs(spark, feed(spark, part, str(tmp_path / f"{folder}-in")), str(tmp_path / folder), REACH, late)
        report = partner_report(spark, str(tmp_path / folder)).first()
        if late:
            assert rows(got) == sorted(plain_pairs(events, REACH), key=repr) and report.overdue == 0
        else:
            assert report.overdue > 0
            ids = got.select(F.explode(F.array("dep_rec_id", "arr_rec_id")).alias("r")).where("r is not null").distinct()
            assert ids.count() == len(events)


def test_no_events(spark, tmp_path):
    assert live_trip_pairs(spark, feed(spark, [], str(tmp_path / "in")), str(tmp_path / "work")).count() == 0
