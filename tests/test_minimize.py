"""Narrowed rows fail, and taking away any one of them ends the failure."""

import random

import pytest
from pyspark.sql import functions as F

from tapline.operators.minimize import smallest_failing_rows
from tapline.plans import customers, deliveries, failing_inputs


def test_sets_are_smallest_for_tests_of_every_kind(spark):
    rng, rows = random.Random(2), []
    for case in range(12):
        rows += [(f"c:{case}", k, rng.choice([0, 0, 0, 1, 2, 4])) for k in range(rng.choice([1, 2, 3, 40, 300]))]
    rows += [("none", k, 0) for k in range(20)] + [("all", k, 7) for k in range(9)]
    table = spark.createDataFrame(rows, "case string, id bigint, bits int")

    def fails(trials):
        # Needs every bit, or nine rows of sevens: failures that sit in several places at once.
        seen = trials.groupBy("trial").agg(F.bit_or("bits").alias("any"), F.max("bits").alias("top"), F.count("*").alias("n"))
        return seen.where("any = 7 and (top < 7 or n = 9)")

    def fails_plainly(bits):
        any_bits = 0
        for b in bits:
            any_bits |= b
        return any_bits == 7 and (max(bits) < 7 or len(bits) == 9)

    found = {}
    for r in smallest_failing_rows(table, fails, "case", ["id"]).collect():
        found.setdefault(r.case, []).append(r.bits)
    for case in {c for c, _, _ in rows}:
        whole = [b for c, _, b in rows if c == case]
        assert (case in found) == fails_plainly(whole)
        own = found.get(case, [])
        assert not own or fails_plainly(own) and not any(fails_plainly(own[:k] + own[k + 1:]) for k in range(len(own)) if len(own) > 1)
    assert len(found["all"]) == 9 and len(found) > 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failing_results_keep_only_the_lines_they_need(spark, data_root, folder):
    found = failing_inputs.smallest_failing_input(spark, f"{data_root}/{folder}").toPandas()
    assert not found.duplicated(["job", "result_key", "source", "rec_id"]).any()
    fails = {"repeat_customers": lambda g: (g.source == "buyers").sum() * (g.source == "purchases").sum() >= 3,
             "delivery_faults": lambda g: len(g) >= 3 and g.value.mean() < 2,
             "income_by_age": lambda g: g.value.sum() > failing_inputs.MOST_INCOME,
             "commute_type": lambda g: g.value.sum() > failing_inputs.MOST_SPEED}
    for (job, _), lines in found.groupby(["job", "result_key"], dropna=False):
        assert fails[job](lines) and not any(fails[job](lines.drop(index=k)) for k in lines.index)
    reported = customers.repeat_customers(spark, f"{data_root}/{folder}").count(), deliveries.delivery_faults(spark, f"{data_root}/{folder}").count()
    assert reported == tuple(found[found.job == job].result_key.nunique(dropna=False) for job in ("repeat_customers", "delivery_faults"))
    assert min(reported) > 0
