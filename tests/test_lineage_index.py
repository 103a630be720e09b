"""The compact index holds the links it was made of, takes less room, and finds shared rows; traces go through several jobs."""

import os
import random

from pyspark.sql import functions as F

from tapline.operators.lineage_index import index_links, indexed_links, shared_rows
from tapline.operators.provenance import trace_through
from tests.conftest import rows


def folder_bytes(path):
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet"))


def test_index_holds_the_links_in_less_room(spark, tmp_path):
    rng = random.Random(1)
    pairs = {(rng.choice(["a", "b", None]), rng.choice(["x", "y"]), rng.choice([0, 63, 64, 2 ** 40, rng.randrange(20_000)])) for _ in range(30_000)}
    links = spark.createDataFrame([*pairs, ("a", "x", 0), ("a", "x", None)], "key string, source string, row_id bigint").coalesce(1)
    index = index_links(links, ["key"]).coalesce(1)
    assert rows(indexed_links(index, ["key"])) == sorted(pairs, key=repr)
    assert index.agg(F.sum("n_rows")).first()[0] == len(pairs)
    links.write.parquet(f"{tmp_path}/links")
    index.write.parquet(f"{tmp_path}/index")
    assert folder_bytes(f"{tmp_path}/index") < folder_bytes(f"{tmp_path}/links")


def test_shared_rows(spark):
    make = lambda name, links: index_links(spark.createDataFrame(links, f"{name} string, source string, row_id bigint"), [name])
    one = make("a", [("p", "s", 1), ("p", "s", 70), ("p", "t", 5), (None, "s", 1)])
    other = make("b", [("q", "s", 70), ("q", "s", 2), ("r", "t", 5), ("r", "s", 1)])
    assert rows(shared_rows(one, other, ["a"], ["b"])) == sorted([("p", "q", "s", 70), ("p", "r", "t", 5), ("p", "r", "s", 1), (None, "r", "s", 1)], key=repr)


def test_trace_through_three_jobs(spark):
    link = "result_key string, source string, row_key string"
    jobs = {"top": spark.createDataFrame([("t1", "middle", "m1"), ("t1", "middle", "m2"), (None, "raw", "9")], link),
            "middle": spark.createDataFrame([("m1", "low", "l"), ("m2", "low", "l"), ("m2", "raw", "1")], link),
            "low": spark.createDataFrame([("l", "raw", "1"), ("l", "raw", "2"), ("other", "raw", "3")], link)}
    start = spark.createDataFrame([("r", "top", "t1"), ("r", "top", None), ("r", "raw", "2")], "key string, source string, row_key string")
    assert rows(trace_through(start, jobs, ["key"])) == [("r", "raw", "1"), ("r", "raw", "2"), ("r", "raw", "9")]
