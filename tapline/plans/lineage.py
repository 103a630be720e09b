"""Traces that go further than one job: through jobs built on other jobs, and between results that share input lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lineage_index import index_links, shared_rows
from ..operators.provenance import trace_through
from ..sources.tables import read_table
from . import customers, deliveries


def _steps(rows: DataFrame, result_key: str, source, row_key: str) -> DataFrame:
    source = F.lit(source) if isinstance(source, str) else source
    return rows.select(F.col(result_key).cast("string").alias("result_key"), source.alias("source"), F.col(row_key).cast("string").alias("row_key"))


def stacked_trace(buyers: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """job, result_key, source and rec_id: the raw lines behind every rewarded customer and every vendor's fault rate.

    Rewards are drawn from the repeat customers, and a vendor's rate from the
    judgement of its deliveries, so all lines of those deliveries are behind it,
    also other vendors'.
    """
    rewarded = _steps(customers.rewards(buyers, purchases), "customer_id", "repeat customer", "customer_id")
    rewarded = rewarded.withColumn("job", F.lit("repeat_customer_rewards"))
    keyed = deliveries.judged_lines(lines).withColumn("delivery", F.when(~F.col("_none"), F.col("_id")))
    rated = _steps(keyed, "vendor", "judged delivery", "delivery").withColumn("job", F.lit("vendor_fault_rates"))
    jobs = {"repeat customer": _steps(customers.result_trace(buyers, purchases), "customer_id", F.col("source"), "rec_id"),
            "judged delivery": _steps(keyed, "delivery", "deliveries", "rec_id")}
    found = trace_through(rewarded.unionByName(rated), jobs, ["job", "result_key"])
    return found.select("job", "result_key", "source", F.col("row_key").cast("long").alias("rec_id"))


def stacked_job_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked_trace(*(read_table(spark, data_dir, name) for name in ("buyers", "purchases", "deliveries")))


def vendor_links(lines: DataFrame) -> DataFrame:
    """result_key, source and row_id of the judged delivery lines that each vendor's own rating rests on."""
    return deliveries.judged_lines(lines).select(F.col("vendor").alias("result_key"), F.lit("deliveries").alias("source"), F.col("rec_id").alias("row_id"))


def lineage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact index of the lines behind three jobs' results: job, result_key, source, range, n_rows and words."""
    buyers, purchases, lines = (read_table(spark, data_dir, name) for name in ("buyers", "purchases", "deliveries"))
    bought = customers.result_trace(buyers, purchases).select(F.lit("repeat_customers").alias("job"), F.col("customer_id").alias("result_key"), "source", F.col("rec_id").alias("row_id"))
    faulty = deliveries.result_trace(lines).select(F.lit("delivery_faults"), "delivery_id", F.lit("deliveries"), "rec_id")
    rated = vendor_links(lines).select(F.lit("vendor_fault_rates"), "*")
    return index_links(reduce(DataFrame.union, (bought, faulty, rated)), ["job", "result_key"])


def shared_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each faulty delivery and each vendor, how many input lines both results rest on: delivery_id, vendor and n_rows.

    It says which vendors' rates change when a faulty delivery's lines are corrected.
    """
    lines = read_table(spark, data_dir, "deliveries")
    faulty = deliveries.result_trace(lines).select("delivery_id", F.lit("deliveries").alias("source"), F.col("rec_id").alias("row_id"))
    vendors = vendor_links(lines).withColumnRenamed("result_key", "vendor")
    common = shared_rows(index_links(faulty, ["delivery_id"]), index_links(vendors, ["vendor"]), ["delivery_id"], ["vendor"])
    return common.groupBy("delivery_id", "vendor").agg(F.count("*").alias("n_rows"))


STACKED_JOB_TRACE_SQL = """
WITH n AS (SELECT p.customer_id, count(*) AS n FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id
           WHERE p.epoch_s > 1641013200 GROUP BY p.customer_id HAVING count(*) >= 3),
t AS (SELECT customer_id FROM n ORDER BY n DESC, customer_id LIMIT 3),
w AS (SELECT customer_id FROM t WHERE (SELECT count(*) FROM t) = 3),
j AS (SELECT delivery_id FROM deliveries WHERE rating IS NOT NULL GROUP BY delivery_id HAVING count(*) >= 3),
l AS (SELECT d.* FROM deliveries d JOIN j ON d.delivery_id IS NOT DISTINCT FROM j.delivery_id WHERE rating IS NOT NULL)
SELECT 'repeat_customer_rewards' AS job, customer_id AS result_key, 'buyers' AS source, rec_id FROM buyers WHERE customer_id IN (FROM w)
UNION ALL
SELECT 'repeat_customer_rewards', customer_id, 'purchases', rec_id FROM purchases WHERE epoch_s > 1641013200 AND customer_id IN (FROM w)
UNION ALL
SELECT DISTINCT 'vendor_fault_rates', a.vendor, 'deliveries', b.rec_id FROM l a JOIN l b ON a.delivery_id IS NOT DISTINCT FROM b.delivery_id
"""
SHARED_INPUT_LINES_SQL = """
SELECT delivery_id, vendor, count(*) AS n_rows FROM deliveries d
WHERE rating IS NOT NULL AND EXISTS (SELECT 1 FROM deliveries o WHERE o.rating IS NOT NULL AND o.delivery_id IS NOT DISTINCT FROM d.delivery_id
                                     HAVING count(*) >= 3 AND avg(CAST(o.rating AS DOUBLE)) < 2.0)
GROUP BY delivery_id, vendor
"""
