"""Close texts against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from tapline.operators.edit_distance import _segments, close_texts
from tapline.plans import words

from .conftest import rows


def distance(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def test_close_texts_against_all_pairs(spark):
    rng = random.Random(3)
    make = lambda n: list({"".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(n)})
    some, others = make(250), make(250)
    texts = spark.createDataFrame([(t, k % 3) for k, t in enumerate(some)], "t string, edits int")
    found = close_texts(texts, "t", spark.createDataFrame([(o,) for o in others], "o string"), "o", F.col("edits")).distinct()
    pairs = [(t, k % 3, o, distance(t, o)) for k, t in enumerate(some) for o in others if k % 3 and len(o) > k % 3]
    assert rows(found) == sorted((p for p in pairs if p[3] <= p[1]), key=repr)


def test_close_texts_with_edits_by_length(spark):
    rng = random.Random(5)
    make = lambda n: list({"".join(rng.choices("abé", k=rng.randint(0, 11))) for _ in range(n)})
    some, others = make(250), make(250)
    by_length = lambda length: F.least(F.lit(2), F.floor(length / 4).cast("int"))
    found = close_texts(spark.createDataFrame([(t,) for t in some], "t string"), "t", spark.createDataFrame([(o,) for o in others], "o string"), "o", by_length)
    pairs = [(t, o, distance(t, o)) for t in some for o in others]
    assert rows(found.distinct()) == sorted((p for p in pairs if p[2] <= min(2, len(p[0]) // 4) and len(p[0]) > 3), key=repr)


def test_close_texts_leaves_out_nulls_and_keeps_repeated_rows(spark):
    texts = spark.createDataFrame([(1, "station", 1), (2, "station", 1), (3, None, 1), (4, "station", None), (5, "", 1), (6, "station", 0)], "id int, t string, edits int")
    targets = spark.createDataFrame([(1, "stations"), (2, "stations"), (3, None), (4, "")], "target_id int, o string")
    found = close_texts(texts, "t", targets, "o", F.col("edits")).select("id", "target_id", "distance").distinct()
    assert rows(found) == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1)]


def test_many_texts_are_repeated_less_than_few_targets(spark):
    texts = spark.createDataFrame([("misspelling",), ("sentence",)], "t string")
    assert _segments(texts, "t", F.lit(2)).count() == 6
    found = close_texts(texts, "t", texts.toDF("o"), "o", F.lit(2))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_corrections(spark):
    texts = ["station " * 20 + "stations " * 11 + "été " * 12 + "of " * 30, "staton sttaion Station stationss stat ét étés o off"]
    found = words.corrections(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert rows(found) == [("Station", 1, "station", 1, 20), ("stationss", 1, "stations", 1, 11), ("staton", 1, "station", 1, 20), ("étés", 1, "été", 1, 12)]
