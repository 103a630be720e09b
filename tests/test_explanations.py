"""Lost rows, outliers and shared blame on small made-up tables."""

import random

from pyspark.sql import functions as F

from tapline.plans import commute, customers, deliveries, lost_rows, outliers
from tapline.sources.tables import TABLE_DDL, read_table

from .conftest import rows


def test_each_row_is_lost_or_behind_a_result(spark, small_dir):
    lost = lost_rows.lost_rows(spark, small_dir)
    behind = {"repeat_customers": ("purchases", customers.repeat_customers_result_trace(spark, small_dir).where("source = 'purchases'").select("rec_id")),
              "delivery_faults": ("deliveries", deliveries.delivery_faults_result_trace(spark, small_dir).select("rec_id")),
              "commute_by_city": ("trips", commute.commute_by_city_result_trace(spark, small_dir).where("source = 'trips'").select(F.col("row_id").alias("rec_id")))}
    for job, (table, traced) in behind.items():
        either = lost.where(F.col("job") == job).select("rec_id").union(traced.distinct())
        assert rows(either) == rows(read_table(spark, small_dir, table).select("rec_id")), job


def test_first_reason_counts(spark):
    late = customers.CUTOFF + 1
    # Made-up purchases: customer 1 qualifies, 2 buys too little, 3 is unknown.
    bought = [(k, "o", c, t, "i") for k, (c, t) in enumerate([("1", late)] * 3 + [("1", 0), ("1", None), ("2", late), ("2", 0), ("3", 0), (None, late)])]
    buyers = spark.createDataFrame([(0, "1", "n", "l"), (1, "2", "n", "l"), (2, None, "n", "l")], TABLE_DDL["buyers"])
    got = lost_rows.lost_purchases(buyers, spark.createDataFrame(bought, TABLE_DDL["purchases"]))
    assert rows(got) == [(3, "not after cutoff"), (4, "not after cutoff"), (5, "too few"), (6, "not after cutoff"), (7, "no buyer"), (8, "no buyer")]


def test_outliers_equal_sorted_values(spark):
    draw = random.Random(3)
    # Made-up columns: one value, few values, and wide ones on both sides of zero.
    columns = {"one": [7], "few": [1, 2, 3, 4, 50], "wide": [int(draw.gauss(0, 40) ** 3) for _ in range(400)], "equal": [5] * 9 + [6]}
    table = [(m, k, v) for m, values in columns.items() for k, v in enumerate(values)]
    want = []
    for m, values in columns.items():
        ordered = sorted(values)
        q1, q3 = (ordered[-(-part * len(values) // 4) - 1] for part in (1, 3))
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want += [(m, k, v, low, high) for k, v in enumerate(values) if v < low or v > high]
    measured = spark.createDataFrame(table, "measure string, rec_id bigint, value bigint")
    for block in (3, 1000, outliers.BLOCK):
        assert rows(outliers.outliers(measured, block=block)) == sorted(want, key=repr)
    assert outliers.outliers(measured.limit(0)).count() == 0


def test_blame_moves_to_the_other_vendor(spark):
    # Made-up deliveries: b is in just the two faulty ones of a's three.
    lines = [("D1", "a", 1), ("D1", "b", 1), ("D1", "b", 1), ("D2", "a", 1), ("D2", "b", 1), ("D2", "a", None), ("D2", "a", 2), ("D3", "a", 5), ("D3", "a", 5), ("D3", "a", 4)]
    table = spark.createDataFrame([(k, d, "c", v, r) for k, (d, v, r) in enumerate(lines)], TABLE_DDL["deliveries"])
    assert rows(deliveries.vendor_pairs(table)) == [("a", "b", 2, 2, 6, 2 / 3, 0.0), ("b", "a", 2, 2, 6, 1.0, None)]
