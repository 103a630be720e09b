"""Why input rows don't show up in a result: every row that a job counted nowhere, with the rule that dropped it.

A result trace goes from a result row to its input rows; this is the other
half of the input.  Each row of a job's table is either listed here or behind
one of the job's result rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import commute, customers, deliveries


def _first_reason(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule that holds (a null does not hold), or null."""
    return F.coalesce(*(F.when(rule, F.lit(reason)) for rule, reason in rules))


def lost_purchases(buyers: DataFrame, purchases: DataFrame, min_n: int = customers.DEFAULT_MIN_N,
                   cutoff: int = customers.CUTOFF) -> DataFrame:
    """rec_id and reason of the purchases behind no repeat customer."""
    after = F.coalesce(F.col("epoch_s") > cutoff, F.lit(False))
    bought = purchases.where(after & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_np"))
    lines = buyers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_nb"))
    known = lines.join(bought, "customer_id", "left")
    reason = _first_reason((F.col("_nb").isNull(), "no buyer"), (~after, "not after cutoff"), (F.col("_np") * F.col("_nb") < min_n, "too few"))
    return purchases.join(known, "customer_id", "left").select("rec_id", reason.alias("reason")).where("reason is not null")


def lost_deliveries(lines: DataFrame, min_lines: int = deliveries.DEFAULT_MIN_LINES,
                    max_mean: float = deliveries.DEFAULT_MAX_MEAN) -> DataFrame:
    """rec_id and reason of the delivery lines behind no faulty delivery."""
    unrated = lines.where("rating is null").select("rec_id", F.lit("no rating").alias("reason"))
    rated = deliveries.keyed(lines)
    reason = _first_reason((F.col("n") < min_lines, "too few"), (F.col("mean_rating") >= max_mean, "not faulty"))
    judged = deliveries.qualifying(rated, 0, float("inf")).select(*deliveries.KEY, reason.alias("reason")).where("reason is not null")
    return unrated.unionByName(rated.join(judged, deliveries.KEY).select("rec_id", "reason"))


def lost_trips(trips: DataFrame, zip_places: DataFrame, city: str | None = commute.DEFAULT_CITY) -> DataFrame:
    """rec_id and reason of the trips behind none of the city's speed sums."""
    zips = commute.city_tap(zip_places, city).select(F.col("zip").alias("origin_zip")).distinct().withColumn("_here", F.lit(True))
    reason = _first_reason((~commute.has_speed(), "no speed"), (F.col("_here").isNull(), "no place"))
    return trips.join(zips, "origin_zip", "left").select("rec_id", reason.alias("reason")).where("reason is not null")


def lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """job, rec_id and reason for the lost rows of repeat_customers, delivery_faults and commute_by_city."""
    buyers, purchases, lines, trips, places = (read_table(spark, data_dir, t) for t in ("buyers", "purchases", "deliveries", "trips", "zip_places"))
    lost = {"repeat_customers": lost_purchases(buyers, purchases), "delivery_faults": lost_deliveries(lines), "commute_by_city": lost_trips(trips, places)}
    return reduce(DataFrame.unionByName, (rows.select(F.lit(job).alias("job"), "rec_id", "reason") for job, rows in lost.items()))


LOST_ROWS_SQL = f"""
WITH b AS (SELECT customer_id, count(*) AS nb FROM buyers GROUP BY customer_id),
p AS (SELECT customer_id, count(*) AS np FROM purchases WHERE epoch_s > 1641013200 GROUP BY customer_id),
d AS (SELECT delivery_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS mean FROM deliveries WHERE rating IS NOT NULL GROUP BY delivery_id)
SELECT 'repeat_customers' AS job, rec_id, CASE WHEN nb IS NULL THEN 'no buyer' WHEN epoch_s IS NULL OR epoch_s <= 1641013200 THEN 'not after cutoff' ELSE 'too few' END AS reason
FROM purchases LEFT JOIN b USING (customer_id) LEFT JOIN p USING (customer_id)
WHERE nb IS NULL OR epoch_s IS NULL OR epoch_s <= 1641013200 OR nb * np < 3
UNION ALL
SELECT 'delivery_faults', rec_id, CASE WHEN rating IS NULL THEN 'no rating' WHEN n < 3 THEN 'too few' ELSE 'not faulty' END
FROM deliveries LEFT JOIN d ON deliveries.delivery_id IS NOT DISTINCT FROM d.delivery_id WHERE rating IS NULL OR n < 3 OR mean >= 2.0
UNION ALL
SELECT 'commute_by_city', rec_id, CASE WHEN coalesce(duration, 0) = 0 OR distance IS NULL THEN 'no speed' ELSE 'no place' END
FROM trips WHERE coalesce(duration, 0) = 0 OR distance IS NULL OR origin_zip IS NULL
   OR origin_zip NOT IN (SELECT zip FROM ({commute.COMMUTE_BY_CITY_TAP_SQL}))
"""
