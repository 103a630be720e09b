"""Physical plans: native expressions only, no all-pairs joins, filters and
column pruning pushed into the Parquet scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tapline.operators.relational import salted_semi_join
from tapline.plans import (age_analysis, commute, customers, delays, deliveries, flights, income_by_age,
                           loans, raw_datasets, words)
from tapline.plans.words import rare_words_result_trace_rows

QUERIES = [age_analysis.age_analysis, age_analysis.age_analysis_trace, income_by_age.income_by_age,
           income_by_age.income_quantiles_by_band, commute.commute_type, commute.commute_by_city,
           customers.repeat_customers, customers.repeat_customers_result_trace, customers.repeat_customer_rewards,
           delays.route_delays, delays.route_delays_result_trace, delays.delay_gain_quantiles,
           deliveries.delivery_faults, words.rare_words, words.word_count, words.distinct_words_approx,
           raw_datasets.salary_total, raw_datasets.number_series, raw_datasets.movie_low_ratings,
           raw_datasets.grade_outcomes, raw_datasets.quarantine_raw_lines, loans.loan_balance,
           flights.flight_distance]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plans_are_native_and_pair_free(spark, small_dir, query):
    plan = plan_text(query(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_text(age_analysis.age_analysis(spark, small_dir))
    assert "PushedFilters: [IsNotNull(zip), IsNotNull(age), EqualTo(zip,90024), GreaterThan(age,110)]" in plan
    plan = plan_text(customers.repeat_customers(spark, small_dir))
    assert "GreaterThan(epoch_s,1641013200)" in plan
    assert "ReadSchema: struct<customer_id:string,epoch_s:bigint>" in plan
    plan = plan_text(delays.route_delays(spark, small_dir))
    assert "EqualTo(station,dep)" in plan and "EqualTo(station,arr)" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, small_dir):
    for q in (customers.repeat_customers, words.rare_words, commute.commute_by_city, income_by_age.income_by_age):
        plan = plan_text(q(spark, small_dir))
        assert "partial_count" in plan or "partial_sum" in plan


def test_a_hot_word_is_dealt_over_partitions(spark):
    documents = spark.range(400).selectExpr("id as doc_id", "concat('hot word', id) as text")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        keys = spark.createDataFrame([("hot",)], "word string")
        words = documents.selectExpr("doc_id", "'hot' as word")
        met = salted_semi_join(words, keys, "word", "doc_id").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in met) == 400 and max(r["count"] for r in met) < 200
        assert rare_words_result_trace_rows(documents).where("word = 'hot'").count() == 0
        assert rare_words_result_trace_rows(documents).count() == 400
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
