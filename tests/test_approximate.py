"""Approximate queries within their stated error, against exact answers."""

import os

from pyspark.sql import functions as F

from tapline.plans import delays, income_by_age, loans, words
from tapline.functions.bands import age_band


def test_distinct_words_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    est = {r.lang: r.n_words for r in words.distinct_words(docs).collect()}
    exact = {r.lang: r.n for r in docs.select("lang", F.explode(words.tokens()).alias("w"))
             .groupBy("lang").agg(F.countDistinct("w").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for lang, n in exact.items():
        assert abs(est[lang] - n) <= 0.05 * n


def within_rank(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    target = q * n
    return below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_income_quantiles_rank_error(spark, small_dir):
    residents = spark.read.parquet(f"{small_dir}/residents.parquet")
    got = {r.band: r for r in income_by_age.quantiles_by_band(residents).collect()}
    clean = residents.where("age is not null and income is not null")
    groups = {}
    for r in clean.select(age_band(F.col("age"), open_top=True).alias("b"), "income").collect():
        groups.setdefault(r.b, []).append(r.income)
    assert got.keys() == groups.keys()
    for band, vals in groups.items():
        row = got[band]
        assert row.n == len(vals)
        for q, v in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert within_rank(vals, v, q, len(vals))


def test_delay_quantiles_rank_error(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/station_events.parquet")
    got = {r.route: r for r in delays.gain_quantiles(events).collect()}
    groups = {}
    for r in delays.pairs(events, early_only=False).select("dep_route", "gained").collect():
        groups.setdefault(r.dep_route, []).append(r.gained)
    assert got.keys() == groups.keys()
    for route, vals in groups.items():
        assert got[route].n == len(vals)
        assert within_rank(vals, got[route].p50, 0.5, len(vals))
        assert within_rank(vals, got[route].p90, 0.9, len(vals))


def test_loan_balance_against_float32_loop(spark, small_dir):
    import numpy as np
    src = spark.read.parquet(f"{small_dir}/loans.parquet")
    got = {r.rec_id: r.balance for r in loans.tap(src).collect()}
    want = {}
    for r in src.collect():
        if r.principal is None or r.n_years is None or r.rate is None or r.n_years <= 30:
            continue
        acc = np.float32(r.principal)
        factor = np.float32(np.float32(1.0) + np.float32(r.rate))
        for _ in range(min(r.n_years, 30)):
            acc = np.float32(acc * factor)
        want[r.rec_id] = float(acc)
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_delay_quantiles_of_a_trip_with_many_rows(spark):
    side = lambda station, first, spread: spark.range(100_000).selectExpr(
        f"id * 2 + {first} as rec_id", f"'{station}' as station", "'t' as trip_id", f"pmod(xxhash64(id, '{station}'), {spread}) as actual", "0L as advertised", "'R' as route")
    found = delays.gain_quantiles(side("dep", 0, 40_000).union(side("arr", 1, 90_000))).first()
    assert found.n == 10 ** 10
    # Uniform lateness on both sides: the gains are spread evenly between the two ramps of a trapezium.
    assert abs(found.p50 - 25_000) < 1200 and abs(found.p90 - 63_167) < 2000
