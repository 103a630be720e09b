"""Delivery faults: deliveries with at least ``min_lines`` vendor lines and a
mean rating below ``max_mean``, reported with their vendor list.

The list is the expensive part, so it is gathered only for deliveries that
qualify: count and mean are computed first (a partial aggregation that
shrinks every task's rows to one per delivery), and only the lines of
qualifying deliveries are joined back and concatenated in rec_id order.
Counting, joining and listing use the same two key columns, so the lines are
shuffled once and their counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.provenance import replay_trace
from ..operators.relational import concat_in_order
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

SUSPECT_MIN_RATING = 5
DEFAULT_MIN_LINES = 3
DEFAULT_MAX_MEAN = 2.0

# A delivery id as two columns without nulls, and back.
KEY = ["_id", "_none"]
DELIVERY_ID = "if(_none, null, _id) as delivery_id"


def rated(deliveries: DataFrame, min_rating: int | None = None) -> DataFrame:
    """Delivery lines with a rating (optionally only those above ``min_rating``)."""
    keep = F.col("rating").isNotNull()
    if min_rating is not None:
        keep = keep & (F.col("rating") > min_rating)
    return deliveries.where(keep)


def qualifying(lines: DataFrame, min_lines: int = DEFAULT_MIN_LINES,
               max_mean: float = DEFAULT_MAX_MEAN) -> DataFrame:
    """Key, n and mean_rating of the deliveries that are reported."""
    return (lines.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))
            .where((F.col("n") >= min_lines) & (F.col("mean_rating") < max_mean)))


def keyed(deliveries: DataFrame, min_rating: int | None = None) -> DataFrame:
    """The rated lines with the two key columns in place of delivery_id."""
    # Neither key column is ever null, so lines without a delivery id form one
    # group like any other, and counting, joining and listing share a shuffle.
    return rated(deliveries, min_rating).select(
        F.coalesce("delivery_id", F.lit("")).alias("_id"), F.col("delivery_id").isNull().alias("_none"), "rec_id", "vendor", "rating")


def _qualifying_lines(deliveries: DataFrame, min_rating: int | None, min_lines: int,
                      max_mean: float) -> DataFrame:
    lines = keyed(deliveries, min_rating)
    return lines.join(qualifying(lines, min_lines, max_mean), KEY)


def result(deliveries: DataFrame, min_rating: int | None = None, min_lines: int = DEFAULT_MIN_LINES,
           max_mean: float = DEFAULT_MAX_MEAN) -> DataFrame:
    """delivery_id, n, mean_rating and the vendor list of the deliveries that qualify."""
    joined = _qualifying_lines(deliveries, min_rating, min_lines, max_mean)
    return (joined.groupBy(*KEY, "n", "mean_rating").agg(concat_in_order("vendor", "rec_id").alias("vendors"))
            .selectExpr(DELIVERY_ID, "n", "mean_rating", "vendors"))


def result_trace(deliveries: DataFrame, min_rating: int | None = None, min_lines: int = DEFAULT_MIN_LINES,
                 max_mean: float = DEFAULT_MAX_MEAN) -> DataFrame:
    """(delivery_id, rec_id) for every line counted in a reported delivery."""
    return _qualifying_lines(deliveries, min_rating, min_lines, max_mean).selectExpr(DELIVERY_ID, "rec_id")


def vendor_rates(deliveries: DataFrame, min_lines: int = DEFAULT_MIN_LINES,
                 max_mean: float = DEFAULT_MAX_MEAN) -> DataFrame:
    """vendor, n_deliveries, n_faulty and fault_rate over the deliveries with at least ``min_lines`` rated lines.

    A delivery counts once for each vendor with a line in it, and is faulty
    if its mean rating is below ``max_mean``.  A null vendor is one of its own.
    """
    lines = keyed(deliveries)
    judged = qualifying(lines, min_lines, float("inf")).select(*KEY, (F.col("mean_rating") < max_mean).alias("_faulty"))
    return (lines.select(*KEY, "vendor").distinct().join(judged, KEY).groupBy("vendor")
            .agg(F.count(F.lit(1)).alias("n_deliveries"), F.count_if("_faulty").alias("n_faulty"))
            .withColumn("fault_rate", F.col("n_faulty") / F.col("n_deliveries")))


def vendor_pairs(deliveries: DataFrame, min_lines: int = DEFAULT_MIN_LINES,
                 max_mean: float = DEFAULT_MAX_MEAN) -> DataFrame:
    """Each vendor's fault rate with and without every other vendor it shares a judged delivery with.

    Returns vendor, other, n_shared, n_shared_faulty, n_lines (rated lines of
    the shared deliveries), fault_rate and rate_without, which is null if the
    vendor has no judged delivery without the other.  A rate that drops
    vendor has no judged delivery without the other.  A rate that drops
    without the other vendor speaks for the other's faults.  The pairs of a
    delivery are counted where they are made, and a delivery with very many
    vendors is a large join key, which Spark splits at run time.
    """
    lines = keyed(deliveries)
    judged = qualifying(lines, min_lines, float("inf")).select(*KEY, "n", (F.col("mean_rating") < max_mean).alias("_faulty"))
    members = lines.select(*KEY, "vendor").distinct().join(judged, KEY)
    totals = members.groupBy(F.col("vendor").alias("_of")).agg(F.count(F.lit(1)).alias("_n"), F.count_if("_faulty").alias("_bad"))
    others = lines.select(*KEY, F.col("vendor").alias("other")).distinct()
    shared = (members.join(others, KEY).where(~F.col("vendor").eqNullSafe(F.col("other"))).groupBy("vendor", "other")
              .agg(F.count(F.lit(1)).alias("n_shared"), F.count_if("_faulty").alias("n_shared_faulty"), F.sum("n").alias("n_lines")))
    alone = F.col("_n") - F.col("n_shared")
    return (shared.join(totals, F.col("vendor").eqNullSafe(F.col("_of")))
            .select("vendor", "other", "n_shared", "n_shared_faulty", "n_lines", (F.col("_bad") / F.col("_n")).alias("fault_rate"),
                    F.when(alone > 0, (F.col("_bad") - F.col("n_shared_faulty")) / alone).alias("rate_without")))


def judged_lines(deliveries: DataFrame, min_lines: int = DEFAULT_MIN_LINES) -> DataFrame:
    """The rated lines, with their key columns, of the deliveries that ``vendor_rates`` judges."""
    lines = keyed(deliveries)
    return lines.join(qualifying(lines, min_lines, float("inf")).select(*KEY), KEY)


def tap_predicate(min_rating: int | None = SUSPECT_MIN_RATING) -> Column:
    """Lines with a rating above ``min_rating``, or with any rating."""
    return F.col("rating").isNotNull() if min_rating is None else F.col("rating") > min_rating


def tap(deliveries: DataFrame, min_rating: int | None = SUSPECT_MIN_RATING) -> DataFrame:
    """Lines with an out-of-scale rating, the rating shown as a float."""
    return (deliveries.where(tap_predicate(min_rating))
            .select("rec_id", "delivery_id", "customer_id", "vendor",
                    F.col("rating").cast("float").alias("rating")))


def trace(deliveries: DataFrame, min_rating: int | None = SUSPECT_MIN_RATING) -> DataFrame:
    """The whole deliveries rows behind the tap, each once."""
    return replay_trace(deliveries, tap_predicate(min_rating))


def delivery_faults(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result(read_table(spark, data_dir, "deliveries"), **params)


def delivery_faults_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result_trace(read_table(spark, data_dir, "deliveries"), **params)


def vendor_fault_rates(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return vendor_rates(read_table(spark, data_dir, "deliveries"), **params)


def vendor_blame(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return vendor_pairs(read_table(spark, data_dir, "deliveries"), **params)


def delivery_faults_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(read_table(spark, data_dir, "deliveries"), **params)


def delivery_faults_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(read_table(spark, data_dir, "deliveries"), **params)


def save(spark: SparkSession, data_dir: str, out_dir: str, **params) -> dict[str, str]:
    d = read_table(spark, data_dir, "deliveries")
    return save_outputs({"delivery_faults_tap": tap(d), "delivery_faults_trace": trace(d),
                         "delivery_faults": result(d, **params)}, out_dir)


DELIVERY_FAULTS_SQL = """
SELECT delivery_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS mean_rating,
       ',' || string_agg(coalesce(vendor, ''), ',' ORDER BY rec_id) AS vendors
FROM deliveries WHERE rating IS NOT NULL
GROUP BY delivery_id HAVING count(*) >= 3 AND avg(CAST(rating AS DOUBLE)) < 2.0
"""
DELIVERY_FAULTS_TAP_SQL = """
SELECT rec_id, delivery_id, customer_id, vendor, CAST(rating AS FLOAT) AS rating FROM deliveries WHERE rating > 5
"""
DELIVERY_FAULTS_TRACE_SQL = "SELECT * FROM deliveries WHERE rating > 5"
DELIVERY_FAULTS_RESULT_TRACE_SQL = """
SELECT d.delivery_id, d.rec_id FROM deliveries d
JOIN (SELECT delivery_id FROM deliveries WHERE rating IS NOT NULL GROUP BY delivery_id
      HAVING count(*) >= 3 AND avg(CAST(rating AS DOUBLE)) < 2.0) q
  ON d.delivery_id IS NOT DISTINCT FROM q.delivery_id
WHERE d.rating IS NOT NULL
"""
VENDOR_FAULT_RATES_SQL = """
WITH j AS (SELECT delivery_id, avg(CAST(rating AS DOUBLE)) < 2.0 AS faulty FROM deliveries WHERE rating IS NOT NULL
           GROUP BY delivery_id HAVING count(*) >= 3),
v AS (SELECT DISTINCT delivery_id, vendor FROM deliveries WHERE rating IS NOT NULL)
SELECT vendor, count(*) AS n_deliveries, count(*) FILTER (faulty) AS n_faulty, count(*) FILTER (faulty) / count(*) AS fault_rate
FROM v JOIN j ON v.delivery_id IS NOT DISTINCT FROM j.delivery_id GROUP BY vendor
"""
VENDOR_BLAME_SQL = """
WITH j AS (SELECT delivery_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) < 2.0 AS faulty FROM deliveries WHERE rating IS NOT NULL
           GROUP BY delivery_id HAVING count(*) >= 3),
v AS (SELECT DISTINCT d.delivery_id, vendor, n, faulty FROM deliveries d JOIN j ON d.delivery_id IS NOT DISTINCT FROM j.delivery_id WHERE rating IS NOT NULL),
t AS (SELECT vendor, count(*) AS n, count(*) FILTER (faulty) AS bad FROM v GROUP BY vendor),
s AS (SELECT a.vendor, b.vendor AS other, count(*) AS n_shared, count(*) FILTER (a.faulty) AS n_shared_faulty, sum(a.n)::BIGINT AS n_lines
      FROM v a JOIN v b ON a.delivery_id IS NOT DISTINCT FROM b.delivery_id AND a.vendor IS DISTINCT FROM b.vendor GROUP BY a.vendor, b.vendor)
SELECT s.vendor, other, n_shared, n_shared_faulty, n_lines, bad / n AS fault_rate,
       CASE WHEN n > n_shared THEN (bad - n_shared_faulty) / (n - n_shared) END AS rate_without
FROM s JOIN t ON s.vendor IS NOT DISTINCT FROM t.vendor
"""
