"""What suspect input rows do to the results of several jobs.

``suspect_impact`` sets each result row beside the one the job would give
without its suspect rows.  ``repeated_line_effects`` follows lines that were
delivered twice to the result rows they were counted in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import age_band, grade_label, travel_mode
from ..operators.relational import repeated_rows, salted_semi_join
from ..sources.raw_lines import good_lines
from ..sources.tables import read_table
from . import commute, customers, deliveries

MAX_AGE = 110
MAX_SPEED = 100
MAX_RATING = 5
MAX_SCORE = 100


def _banded(residents: DataFrame) -> DataFrame:
    """Residents with an age and an income, of any zip or none, with their band."""
    rows = residents.where(F.col("age").isNotNull() & F.col("income").isNotNull())
    return rows.withColumn("band", age_band(F.col("age"), open_top=True))


def _compared(rows: DataFrame, job: str, key: str, suspect: Column, value) -> DataFrame:
    """``value`` (a function from a column that marks the counted rows to an aggregate) with and without suspect rows."""
    return (rows.withColumn("_suspect", suspect).groupBy(F.col(key).alias("result_key"))
            .agg(value(F.lit(True)).cast("double").alias("value_all"), value(~F.col("_suspect")).cast("double").alias("value_clean"),
                 F.count_if("_suspect").alias("n_suspect"))
            .select(F.lit(job).alias("job"), "result_key", "value_all", "value_clean", "n_suspect"))


def impact(residents: DataFrame, trips: DataFrame, delivery_lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """job, result_key, value_all, value_clean and n_suspect for every result row of four jobs.

    Both values come from one aggregation over the job's rows.  A value is
    null where the result has no such row.
    """
    def total(column: str):
        return lambda counted: F.sum(F.when(counted, F.col(column).cast("long")))

    def faulty_mean(counted: Column) -> Column:
        mean = F.avg(F.when(counted, F.col("rating").cast("double")))
        return F.when((F.count_if(counted) >= deliveries.DEFAULT_MIN_LINES) & (mean < deliveries.DEFAULT_MAX_MEAN), mean)

    grades = good_lines(raw_lines, "grades").withColumn("label", grade_label("course", "score"))
    parts = [
        _compared(_banded(residents), "income_by_age", "band", F.col("age") > MAX_AGE, total("income")),
        _compared(commute.tap(trips, None), "commute_type", "mode", F.col("speed") > MAX_SPEED, total("speed")),
        _compared(deliveries.rated(delivery_lines), "delivery_faults", "delivery_id", F.col("rating") > MAX_RATING, faulty_mean),
        _compared(grades, "grade_outcomes", "label", F.col("score") > MAX_SCORE, lambda counted: F.nullif(F.count_if(counted), F.lit(0))),
    ]
    return reduce(DataFrame.unionByName, parts).where("value_all is not null or value_clean is not null")


def repeat_effects(residents: DataFrame, trips: DataFrame, buyers: DataFrame, purchases: DataFrame) -> DataFrame:
    """source, rec_id, first_rec_id, job and result_key for every repeated line that a result row counts.

    Equal purchases have the same customer, so repeats are looked for first and
    only those are then joined with the repeat customers.
    """
    moving = trips.where(commute.has_speed())
    parts = [(_banded(residents), "residents", "income_by_age", F.col("band")),
             (moving, "trips", "commute_type", travel_mode(commute.speed())),
             (customers.counted_purchases(purchases), "purchases", "repeat_customers", F.col("customer_id"))]
    *others, bought = [repeated_rows(rows, "rec_id", "first_rec_id").select(F.lit(source).alias("source"), "rec_id", "first_rec_id", F.lit(job).alias("job"), key.alias("result_key"))
                       for rows, source, job, key in parts]
    repeat_customers = customers.result(buyers, purchases).select(F.col("customer_id").alias("result_key"))
    return reduce(DataFrame.unionByName, [*others, salted_semi_join(bought, repeat_customers, "result_key", "rec_id")])


def suspect_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact(*(read_table(spark, data_dir, t) for t in ("residents", "trips", "deliveries", "raw_lines")))


def repeated_line_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_effects(*(read_table(spark, data_dir, t) for t in ("residents", "trips", "buyers", "purchases")))


_BAND_SQL = "CASE WHEN age < 20 THEN '0-19' WHEN age < 40 THEN '20-39' WHEN age <= 65 THEN '40-65' ELSE '>65' END"
_MODE_SQL = "CASE WHEN distance // duration > 40 THEN 'car' WHEN distance // duration > 15 THEN 'public' ELSE 'onfoot' END"
_MOVING_SQL = "distance IS NOT NULL AND duration IS NOT NULL AND duration <> 0"
# A grades line: fields at commas; the second one, trimmed, is a number that fits an int.
_GRADES_SQL = """
SELECT string_split(line, ',')[1] AS course, TRY_CAST(trim(string_split(line, ',')[2], E' \\t\\r\\n') AS INT) AS score
FROM raw_lines WHERE dataset = 'grades' AND regexp_matches(trim(string_split(line, ',')[2], E' \\t\\r\\n'), '^[+-]?[0-9]+$')
"""


def _both_runs_sql(job: str, rows: str, result: str) -> str:
    """``result`` (SQL over a table ``rows`` giving k and v) on all rows and on those not suspect, side by side."""
    return f"""
SELECT '{job}' AS job, coalesce(a.k, c.k) AS result_key, a.v AS value_all, c.v AS value_clean,
       (SELECT count(*) FROM ({rows}) s WHERE suspect AND s.k IS NOT DISTINCT FROM coalesce(a.k, c.k)) AS n_suspect
FROM (WITH rows AS ({rows}) {result}) a
FULL JOIN (WITH rows AS (SELECT * FROM ({rows}) WHERE NOT suspect) {result}) c ON a.k IS NOT DISTINCT FROM c.k"""


_SUM_SQL = "SELECT k, CAST(sum(x) AS DOUBLE) AS v FROM rows GROUP BY k"
SUSPECT_IMPACT_SQL = " UNION ALL ".join([
    _both_runs_sql("income_by_age", f"SELECT {_BAND_SQL} AS k, income AS x, age > 110 AS suspect FROM residents WHERE age IS NOT NULL AND income IS NOT NULL", _SUM_SQL),
    _both_runs_sql("commute_type", f"SELECT {_MODE_SQL} AS k, distance // duration AS x, distance // duration > 100 AS suspect FROM trips WHERE {_MOVING_SQL}", _SUM_SQL),
    _both_runs_sql("delivery_faults", "SELECT delivery_id AS k, rating AS x, rating > 5 AS suspect FROM deliveries WHERE rating IS NOT NULL",
                   "SELECT k, avg(CAST(x AS DOUBLE)) AS v FROM rows GROUP BY k HAVING count(*) >= 3 AND avg(CAST(x AS DOUBLE)) < 2.0"),
    _both_runs_sql("grade_outcomes", f"SELECT course || CASE WHEN score > 40 THEN ' Pass' ELSE ' Fail' END AS k, 1 AS x, score > 100 AS suspect FROM ({_GRADES_SQL})", _SUM_SQL),
])

REPEATED_LINE_EFFECTS_SQL = f"""
WITH r AS (SELECT *, min(rec_id) OVER (PARTITION BY zip, age, income) AS first_rec_id FROM residents),
t AS (SELECT *, min(rec_id) OVER (PARTITION BY tag, origin_zip, dest_zip, distance, duration) AS first_rec_id FROM trips),
p AS (SELECT *, min(rec_id) OVER (PARTITION BY order_id, customer_id, epoch_s, item_id) AS first_rec_id FROM purchases)
SELECT 'residents' AS source, rec_id, first_rec_id, 'income_by_age' AS job, {_BAND_SQL} AS result_key
FROM r WHERE rec_id > first_rec_id AND age IS NOT NULL AND income IS NOT NULL
UNION ALL
SELECT 'trips', rec_id, first_rec_id, 'commute_type', {_MODE_SQL} FROM t WHERE rec_id > first_rec_id AND {_MOVING_SQL}
UNION ALL
SELECT 'purchases', rec_id, first_rec_id, 'repeat_customers', customer_id FROM p
WHERE rec_id > first_rec_id AND epoch_s > 1641013200 AND customer_id IN (SELECT customer_id FROM ({customers.REPEAT_CUSTOMERS_SQL}))
"""
