"""Workloads on small made-up tables whose answers are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tapline.plans import (commute, customers, delays, deliveries, flights, income_by_age, loans,
                           places, raw_datasets, suspects, words)
from tapline.sources import raw_lines as rl

from .conftest import rows

TRIPS = "rec_id bigint, tag string, origin_zip string, dest_zip string, distance int, duration int"
EVENTS = "rec_id bigint, station string, trip_id string, actual bigint, advertised bigint, route string"
DELIVERIES = "rec_id bigint, delivery_id string, customer_id string, vendor string, rating int"
RAW = "rec_id bigint, dataset string, line string"
BOXES = "rec_id bigint, snapshot string, url string, x int, y int, h int, w int, comp_id string, comp_type string"


def test_commute_modes_and_quarantine(spark):
    trips = spark.createDataFrame([
        (1, "sr", "1", "2", 104, 1), (2, "sr", "1", "2", 81, 2), (3, "sr", "1", "2", 15, 1),
        (4, "sr", "1", "2", 41, 1), (5, "sr", "1", "2", 5, 0), (6, "sr", "1", "2", None, 3),
        (7, "sr", "1", "2", 300, 2), (8, "sr", "1", "2", -301, 3)], TRIPS)
    assert rows(commute.tap(trips, None)) == sorted(
        [(1, "car", 104), (2, "public", 40), (3, "onfoot", 15), (4, "car", 41), (7, "car", 150),
         (8, "onfoot", -100)], key=repr)
    assert rows(commute.result(trips)) == [("car", 254)]
    assert sorted(r.rec_id for r in commute.quarantine(trips).collect()) == [5, 6]
    assert rows(commute.result_trace(trips)) == [("car", 1), ("car", 7)]


def test_commute_by_city_counts_each_matching_line(spark):
    trips = spark.createDataFrame([(1, "sr", "601", "x", 100, 1), (2, "sr", "602", "x", 20, 1),
                                   (3, "sr", "603", "x", 10, 1), (4, "sr", None, "x", 10, 1)], TRIPS)
    # Made-up place lines: zip 601 on two Carolina lines, a quoted comma, a short line.
    zp = spark.createDataFrame([(1, '601,"1","2",Carolina,c'), (2, '601,"1","2",Carolina'),
                                (3, '602,"1","2","Carolina, East",x'), (4, '603,"1","2",carolina'),
                                (5, '604,"1"'), (6, '602,"1","2",Carolina ,x')], "place_id bigint, line string")
    assert rows(commute.city_tap(zp)) == [(1, "601", "Carolina"), (2, "601", "Carolina"),
                                          (3, "602", "Carolina")]
    assert rows(commute.city_result(trips, zp)) == [("car", 200), ("public", 20)]
    assert rows(commute.city_trace(zp).select("place_id")) == [(1,), (2,), (3,)]
    parsed = rows(places.parse(zp))
    assert (5,) not in [(r[0],) for r in parsed] and len(parsed) == 5
    assert rows(places.quarantine(zp).select("place_id")) == [(5,)]


def test_repeat_customers_multiplies_buyer_lines(spark):
    cutoff = customers.CUTOFF
    buyers = spark.createDataFrame([(i, "520", "n", "l") for i in range(6)] + [(10, "7", "n", "l"), (11, None, "n", "l")],
                                   "rec_id bigint, customer_id string, name string, location string")
    purchases = spark.createDataFrame(
        [(i, "o", "520", cutoff + 1 + i, "it") for i in range(5)] + [(20, "o", "520", cutoff, "it")]
        + [(30 + i, "o", "7", cutoff + 5, "it") for i in range(3)] + [(40, "o", None, cutoff + 9, "it")],
        "rec_id bigint, order_id string, customer_id string, epoch_s bigint, item_id string")
    assert rows(customers.result(buyers, purchases)) == [("520", 30), ("7", 3)]
    assert customers.rewards(buyers, purchases).count() == 0  # only two customers qualify
    assert rows(customers.rewards(buyers, purchases, k=2)) == [
        ("520", 30, 100.0, "520 has won $100.0f"), ("7", 3, 100.0, "7 has won $100.0f")]
    trace = rows(customers.result_trace(buyers, purchases))
    assert len([t for t in trace if t[0] == "520" and t[1] == "buyers"]) == 6
    assert len([t for t in trace if t[0] == "520" and t[1] == "purchases"]) == 5
    assert customers.tap(purchases).count() == 6


def test_route_delays_bucket_boundaries(spark):
    e = spark.createDataFrame([
        (1, "dep", "T1", 0, 8000, "R1"), (2, "arr", "T1", 0, 800, "X"),           # gained -800 + 8000 = 7200
        (3, "dep", "T2", 0, 1, "R2"), (4, "arr", "T2", 5398, 5400, "X"),          # gained -2 + 1 = -1
        (5, "dep", "T3", 0, 10000, "R3"), (6, "arr", "T3", 0, 4601, "X"),         # gained -4601 + 10000 = 5399
        (7, "dep", "T4", 0, 10000, "R4"), (8, "arr", "T4", 0, 4600, "X"),         # gained 5400
        (9, "dep", "T4", None, 10000, "R4"), (10, "arr", "T4", 1, 0, "X"),         # null actual; late arrival
    ], EVENTS)
    got = dict(rows(delays.result(e)))
    assert got == {"R1": 1, "R4": 1}
    assert rows(delays.result_trace(e)) == sorted([("R1", 1, "dep"), ("R1", 2, "arr"), ("R4", 7, "dep"),
                                                   ("R4", 8, "arr")], key=repr)
    assert sorted(r.rec_id for r in delays.tap(e).collect()) == [1, 3, 5, 7]
    q = {r.route: (r.n, r.p50) for r in delays.gain_quantiles(e).collect()}
    assert q["R4"][0] == 2  # predicate off: the late arrival pairs too


def test_delivery_faults_lists_vendors_in_row_order(spark):
    d = spark.createDataFrame([
        (3, "A", "c", "a", 1), (1, "A", "c", "b", 1), (5, "A", "c", "a", 3),
        (6, "B", "c", "x", 2), (7, "B", "c", "x", 2), (8, "B", "c", "x", 2),
        (9, "C", "c", "y", 1), (10, "C", "c", "y", 1),
        (11, "D", "c", None, 1), (12, "D", "c", "v ", 1), (13, "D", "c", "w", 6), (14, "D", "c", "w", None)],
        DELIVERIES)
    assert rows(deliveries.result(d)) == [("A", 3, pytest.approx(5 / 3), ",b,a,a")]
    relaxed = rows(deliveries.result(d, max_mean=3.0))
    assert ("D", 3, 8 / 3, ",,v ,w") in relaxed
    assert rows(deliveries.tap(d)) == [(13, "D", "c", "w", 6.0)]


def test_words(spark):
    # Made-up texts: 'rare' occurs ten times, 'common' eleven times.
    text = " ".join(["rare"] * 10 + ["common"] * 11) + " sentence"
    docs = spark.createDataFrame([(1, text, "en", "s", 1), (2, "This is a sentence\nsecond", None, "s", 1),
                                  (3, "", "fr", "s", 0)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    rare = dict(rows(words.rare_words_result(docs)))
    assert rare["rare"] == 10 and "common" not in rare and rare[""] == 1
    assert rows(words.word_count_result(docs)) == [("sentence", 2)]
    assert rows(words.word_count_result(docs, None, 2)) == [("", 1), ("This", 1)]
    assert rows(words.word_count_tap_rows(docs)) == [(1, 21, "sentence"), (2, 3, "sentence")]
    assert rows(words.word_count_trace_rows(docs).select("doc_id")) == [(1,), (2,)]
    assert words.word_count_result(docs, "absent").count() == 0
    assert rows(words.first_lines(docs)) == [(1, text), (2, "This is a sentence"), (3, "")]
    langs = dict(rows(words.distinct_words(docs)))
    assert langs == {"en": 3, None: 5, "fr": 1}


RAW_ROWS = [
    (1, "salaries", "$522224"), (2, "salaries", "299"), (3, "salaries", "300"), (4, "salaries", "12a"),
    (5, "salaries", ""), (6, "salaries", " 4,500"), (7, "salaries", "300"),
    (10, "points", "3,4,5"), (11, "points", "3,4,6"), (12, "points", "3,4"), (13, "points", "7, 8,1\r"),
    (14, "points", "1;2;3"), (15, "points", "9,9,3,x"), (16, "points", "a,2,3"),
    (20, "series", "t,27"), (21, "series", "t,-3"), (22, "series", "t,x"), (23, "series", "t,"),
    (30, "grades", "CS101,40"), (31, "grades", "CS101,141"), (32, "grades", "CS101,101"),
    (40, "ratings", "m1,3"), (41, "ratings", "m1,2"), (42, "ratings", "m0,1"), (43, "ratings", "m2,4"),
]


def test_raw_datasets(spark):
    raw = spark.createDataFrame(RAW_ROWS, RAW)
    assert rows(raw_datasets.salary_tap(raw)) == [(1, 52222), (3, 300), (7, 300)]
    assert raw_datasets.salary_result(raw).first().total == 52822
    empty = raw.where(F.col("dataset") == "none")
    assert raw_datasets.salary_result(empty).first().total is None
    assert rows(raw_datasets.circle_tap(raw)) == [(10, 3, 4, 5), (13, 7, 8, 1), (15, 9, 9, 3)]
    assert rows(raw_datasets.series_tap(raw)) == [(20, 27, 30), (21, -3, 0)]
    assert rows(raw_datasets.grades_result(raw)) == [("CS101 Pass", 2)]
    assert rows(raw_datasets.grades_tap(raw, None)) == [(30, "CS101 Fail"), (31, "CS101 Pass"), (32, "CS101 Pass")]
    assert rows(raw_datasets.ratings_result(raw, limit=1)) == [("m0", 1)]
    assert rows(raw_datasets.ratings_result(raw)) == [("m0", 1), ("m1", 5)]
    bad = sorted(r.rec_id for r in rl.bad_lines(raw).collect())
    assert bad == [4, 5, 6, 12, 14, 16, 22, 23]
    assert rows(raw_datasets.circle_trace(raw)) == [(10, "points", "3,4,5"), (13, "points", "7, 8,1\r"),
                                                    (15, "points", "9,9,3,x")]


def test_income_by_age_result(spark):
    residents = spark.createDataFrame([(1, "90024", 10, 100), (2, "90024", 10, 300), (3, "90024", 500, 7),
                                       (4, "90024", 30, None), (5, "90025", 30, 1)], "rec_id bigint, zip string, age int, income int")
    assert rows(income_by_age.result(residents)) == [("0-19", 400, 2, 200.0), (">65", 7, 1, 7.0)]
    assert income_by_age.tap(residents).count() == 4


def test_loans(spark):
    l = spark.createDataFrame([(1, 9947.0, 40, 0.68, "a"), (2, 1000.0, 30, 0.1, "b"), (3, None, 40, 0.1, "c"),
                               (4, 1000.0, -2, 0.5, "d")], "rec_id bigint, principal float, n_years int, rate float, name string")
    got = rows(loans.tap(l))
    assert len(got) == 1 and got[0][1] == pytest.approx(5.7144062e10, rel=1e-7) and got[0][2] == 40
    assert rows(loans.tap(l, None).select("rec_id", "balance"))[2] == (4, 1000.0)


def test_flight_legs_multiply(spark):
    f = spark.createDataFrame([(1, "F1", "p", "a", "b", "LAS", "KVR", "S", "c"), (2, "F1", "p", "a", "b", "KVR", "LAS", "S", "c"),
                               (3, "F2", "p", "a", "b", "XXX", "LAS", "S", "c")],
                              "rec_id bigint, flight_id string, flight_no string, sched_dep string, sched_arr string, "
                              "dep_airport string, arr_airport string, status string, aircraft string")
    a = spark.createDataFrame([(10, "LAS", "n", "c", 0.0, 0.0, "z"), (11, "KVR", "n", "c", 90.0, 0.0, "z"),
                               (12, "KVR", "n", "c", 90.0, 0.0, "z"), (13, "NUL", "n", "c", None, 1.0, "z")],
                              "airport_id bigint, code string, name string, city string, lon float, lat float, timezone string")
    got = flights.result(f, a).collect()
    # dep legs = row1 x LAS + row2 x 2 KVR = 3; arr legs = row1 x 2 KVR + row2 x LAS = 3; 9 pairs
    assert len(got) == 9
    same_point = [r for r in got if r.dep_airport == r.arr_airport]
    assert all(r.miles == 0.0 for r in same_point)
    assert max(r.miles for r in got) == pytest.approx(6220.35, abs=0.01)
    assert flights.result(f, a, code="LAS").count() == 1


@pytest.mark.parametrize("early_only,width,threshold", [(False, 1800, 2), (False, 600, 0), (False, 1800, -1),
                                                        (True, 300, -3), (False, 7, 5)])
def test_route_delays_without_pairs_equals_pair_enumeration(spark, data_root, early_only, width, threshold):
    events = spark.read.parquet(f"{data_root}/odd/station_events.parquet")
    params = dict(early_only=early_only, width=width, threshold=threshold)
    pairs = delays.counted_pairs(events, **params)
    want_n = pairs.groupBy(F.col("dep_route").alias("route")).agg(F.count(F.lit(1)).alias("n"))
    assert rows(delays.result(events, **params)) == rows(want_n)
    both = F.array(F.struct(F.col("dep_rec_id").alias("rec_id"), F.lit("dep").alias("station")),
                   F.struct(F.col("arr_rec_id").alias("rec_id"), F.lit("arr").alias("station")))
    want_trace = (pairs.select(F.col("dep_route").alias("route"), F.explode(both).alias("r"))
                  .select("route", "r.rec_id", "r.station").distinct())
    assert rows(delays.result_trace(events, **params)) == rows(want_trace)


def test_route_delays_collapses_copies(spark):
    # Made-up hot trip: 300 identical departures and 200 identical arrivals.
    data = [(i, "dep", "HOT", 0, 9000, "R1") for i in range(300)]
    data += [(1000 + i, "arr", "HOT", 0, 3000, "X") for i in range(200)]
    data += [(5000, "dep", "HOT", 0, 4000, "R2")]
    e = spark.createDataFrame(data, EVENTS)
    assert rows(delays.result(e)) == [("R1", 60000)]
    trace = rows(delays.result_trace(e))
    assert len(trace) == 500 and all(r[0] == "R1" for r in trace)


@pytest.mark.parametrize("block", [2, 1_000_000])
def test_dominant_trips_rank_equal_speeds_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(commute, "RANKED_TOGETHER", block)
    speeds = [90, 50, 45, 41, 30, *[20] * 9, 0, -5]
    trips = spark.createDataFrame([(k, "sr", "1", "2", s, 1) for k, s in enumerate(speeds)], TRIPS)
    public = [("public", 1, 4, 30, 30), *(("public", k + 2, 5 + k, 20, 50 + 20 * k) for k in range(4))]
    assert rows(commute.dominant(trips)) == [("car", 1, 0, 90, 90), ("car", 2, 1, 50, 140), *public]
    assert commute.dominant(trips, share=1.0).count() == 14
    assert commute.dominant(trips.limit(0)).count() == 0


def test_vendor_rates_count_a_delivery_once_per_vendor(spark):
    lines = [("D1", "a", 1), ("D1", "a", 1), ("D1", "b", 2), (None, "b", 5), (None, None, 6), (None, "b ", 5), ("D2", "c", 1), ("D1", "c", None)]
    table = spark.createDataFrame([(k, d, "x", v, r) for k, (d, v, r) in enumerate(lines)], DELIVERIES)
    assert rows(deliveries.vendor_rates(table)) == sorted([("a", 1, 1, 1.0), ("b", 2, 1, 0.5), ("b ", 1, 0, 0.0), (None, 1, 0, 0.0)], key=repr)


def test_impact_of_a_suspect_rating(spark):
    lines = spark.createDataFrame([(k, "D", "x", "v", r) for k, r in enumerate([1, 1, 1, 6])], DELIVERIES)
    none = [spark.createDataFrame([], s) for s in ("rec_id bigint, zip string, age int, income int", TRIPS, RAW)]
    assert rows(suspects.impact(none[0], none[1], lines, none[2])) == [("delivery_faults", "D", None, 1.0, 1)]


def test_repeated_purchases_are_found_before_the_customer_join(spark):
    late, early = customers.CUTOFF + 1, customers.CUTOFF
    bought = [(1, "o", "A", late, 7), (2, "o", "A", late, 7), (3, "o", "A", late, 7), (3, "o", "A", late, 7), (4, None, "A", late, None), (5, None, "A", late, None),
              (6, "o", "B", late, 7), (7, "o", "B", late, 7), (8, "o", None, late, 7), (9, "o", None, late, 7), (10, "p", "A", early, 7), (11, "p", "A", early, 7), (12, "q", "A", late, 7)]
    purchases = spark.createDataFrame(bought, "rec_id bigint, order_id string, customer_id string, epoch_s bigint, item_id bigint")
    buyers = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "rec_id bigint, customer_id string")
    residents = spark.createDataFrame([(1, None, 30, 5), (2, None, 30, 5), (3, "z", None, 5), (4, "z", None, 5)], "rec_id bigint, zip string, age int, income bigint")
    trips = spark.createDataFrame([], "rec_id bigint, tag string, origin_zip string, dest_zip string, distance int, duration int")
    found = suspects.repeat_effects(residents, trips, buyers, purchases)
    assert rows(found) == [("purchases", i, first, "repeat_customers", "A") for i, first in ((2, 1), (3, 1), (3, 1), (5, 4))] + [("residents", 2, 1, "income_by_age", "20-39")]
    # All purchases would be joined with the repeat customers twice: to look for repeats and to list them.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 1
