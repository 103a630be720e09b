"""Provenance laws: a trace reproduces its tap, identical lines stay apart,
capture never changes data, and link-based and replayed traces agree."""

from pyspark.sql import functions as F

from tapline.operators.provenance import (data_columns, lineage_links, replay_trace, rows_with_id,
                                          source_rows, trace_back, with_provenance)
from tapline.plans import age_analysis, words

from .conftest import rows

RESIDENTS = "rec_id bigint, zip string, age int, income int"
# Small made-up residents: a repeated line, null zip and age, a padded zip.
RESIDENT_ROWS = [(1, "90024", 120, 10), (2, "90024", 120, 10), (3, "90024", 50, 5), (4, None, 300, 1),
                 (5, " 90024", 500, 2), (6, "90024", None, 3), (7, "90024", 111, None), (8, "90024", 110, 9)]


def test_trace_reproduces_tap_and_rest_gives_nothing(spark):
    residents = spark.createDataFrame(RESIDENT_ROWS, RESIDENTS)
    tap = age_analysis.tap(residents)
    traced = age_analysis.trace(residents)
    assert rows(age_analysis.tap(traced)) == rows(tap)
    rest = residents.join(traced, "rec_id", "left_anti")
    assert age_analysis.tap(rest).count() == 0
    assert sorted(r.rec_id for r in traced.collect()) == [1, 2, 7]


def test_identical_lines_keep_their_ids(spark):
    residents = spark.createDataFrame(RESIDENT_ROWS, RESIDENTS)
    assert [r.rec_id for r in age_analysis.trace(residents).orderBy("rec_id").collect()][:2] == [1, 2]


def test_capture_keeps_data_columns(spark):
    residents = spark.createDataFrame(RESIDENT_ROWS, RESIDENTS)
    on = with_provenance(residents, "residents")
    off = with_provenance(residents, "residents", enabled=False)
    assert data_columns(on) == residents.columns and off.columns == residents.columns
    assert rows(on.select(*residents.columns)) == rows(residents)


def test_links_trace_back_and_source_rows_match_replay(spark):
    residents = spark.createDataFrame(RESIDENT_ROWS, RESIDENTS)
    tap = with_provenance(residents, "residents").where((F.col("zip") == "90024") & (F.col("age") > 110))
    links = lineage_links(tap.select("rec_id", "_prov_residents"), ["rec_id"])
    assert set(links.columns) == {"rec_id", "source", "row_id"}
    ids = trace_back(links)
    via_join = source_rows(residents, ids, "residents")
    assert rows(via_join) == rows(age_analysis.trace(residents))


def test_fan_out_traces_each_document_once(spark):
    # Two identical made-up documents of four tokens: eight tap rows, two traced rows.
    docs = spark.createDataFrame([(1, "a b c d", "en", "s", 7), (2, "a b c d", "en", "s", 7),
                                  (3, "   ", "en", "s", 3), (4, None, "en", "s", 0)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    tap = words.occurrences(docs)
    assert tap.count() == 8
    traced = words.rare_words_trace_rows(docs)
    assert sorted(r.doc_id for r in traced.collect()) == [1, 2]
    tapped = with_provenance(tap, "documents", "doc_id")
    via_join = source_rows(docs, trace_back(lineage_links(tapped)), "documents", "doc_id")
    assert rows(via_join) == rows(traced)
    out = rows_with_id(tapped, "pos")
    assert out.columns == ["doc_id", "word", "pos", "_prov_documents"]


def test_replay_trace_is_a_filter(spark):
    residents = spark.createDataFrame(RESIDENT_ROWS, RESIDENTS)
    assert replay_trace(residents, F.col("age") > 200).count() == 2


def test_capture_overhead_report_agrees(spark, small_dir):
    from tapline.plans import overhead
    from tapline.sources.tables import read_table
    jobs = [j for j in overhead.JOBS if j.name in ("age_analysis", "rare_words", "route_delays")]
    tables = {name: read_table(spark, small_dir, name) for name in ("residents", "documents", "station_events")}
    report = overhead.measure(spark, tables, jobs).collect()
    assert sorted(r.job for r in report) == ["age_analysis", "rare_words", "route_delays"]
    assert all(r.outputs_agree and r.seconds_on > 0 and r.seconds_off > 0 for r in report)
    assert all(r.trace_rows <= r.tap_rows or r.job == "rare_words" for r in report)


def test_capture_overhead_report_sees_a_capture_that_changes_rows(spark):
    from dataclasses import replace

    from tapline.plans import overhead
    residents = spark.createDataFrame(RESIDENT_ROWS, RESIDENTS)
    job = next(j for j in overhead.JOBS if j.name == "age_analysis")
    twice = replace(job, capture=lambda df, source, id_col: with_provenance(df.union(df), source, id_col))
    report = overhead.measure(spark, {"residents": residents}, [job, twice]).collect()
    assert [r.outputs_agree for r in report] == [True, False]


def test_capture_overhead_report_computes_each_output_once(spark):
    from tapline.plans import overhead

    calls = spark.sparkContext.accumulator(0)

    def counted(value):
        calls.add(1)
        return value

    tap = F.udf(counted, "bigint").asNondeterministic()
    job = overhead.TracedJob("counted", "residents", lambda df: df.withColumn("seen", tap("rec_id")), lambda df: df)
    residents = spark.createDataFrame([(k, k % 3) for k in range(10)], "rec_id bigint, age int")
    report = overhead.measure(spark, {"residents": residents}, [job]).first()
    assert (report.tap_rows, report.trace_rows, report.outputs_agree) == (10, 10, True)
    # Plain, captured, traced back, and again over the traced rows, which takes the trace once more.
    assert calls.value <= 60


def test_digest_tells_bags_of_rows_apart(spark):
    from tapline.plans.overhead import digest

    def of(*rows):
        return digest(spark.createDataFrame(list(rows), "a bigint, b bigint, c array<string>"))

    one, other = (1, None, ["x", None]), (None, 1, [None, "x"])
    assert of(one, other) == of(other, one)
    assert len({of(), of(one), of(other), of(one, one), of(one, other), of((1, None, ["x"])), of((1, None, None)), of((1, None, []))}) == 8
