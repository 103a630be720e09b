"""Generators: counts, value ranges, and the same rows however the work is split."""

from pyspark.sql import functions as F

from tapline.plans import synthetic_inputs as si
from tapline.sources import synthetic as gen

from .conftest import rows


def test_partitioning_does_not_change_rows(spark):
    for make in (gen.people, gen.trips, gen.purchases, gen.station_events, gen.deliveries, gen.flights):
        a = rows(make(spark, 500, 11, num_partitions=1))
        b = rows(make(spark, 500, 11, num_partitions=7))
        assert a == b
    assert rows(gen.people(spark, 100, 1)) != rows(gen.people(spark, 100, 2))


def test_ranges(spark):
    p = gen.people(spark, 3000, 3).agg(F.min("age"), F.max("age"), F.min("income"), F.max("income"),
                                       F.min(F.col("zip").cast("int")), F.max(F.col("zip").cast("int"))).first()
    assert p[0] >= 0 and p[1] <= 1000 and p[2] >= 0 and p[3] <= 9999
    assert (p[4], p[5]) == (90000, 90099)
    t = gen.trips(spark, 3000, 3).collect()
    for r in t:
        gap = abs(int(r.origin_zip) - int(r.dest_zip)) * 100
        assert gap <= r.distance <= gap + 9 and r.duration >= 1
    d = gen.deliveries(spark, 2000, 5).agg(F.min("rating"), F.max("rating")).first()
    assert tuple(d) == (1, 6)
    e = gen.station_events(spark, 1000, 5)
    assert e.where("station = 'dep'").count() == 500
    s = gen.small_table(spark, "salaries", 2000, 9).collect()
    assert any(r.line.startswith("$") for r in s)
    assert all(len(r.line.lstrip("$")) == 6 for r in s if r.line.startswith("$"))
    loans = gen.small_table(spark, "loans", 200, 9).collect()
    assert all(len(r.line.split(",")) == 4 and len(r.line.split(",")[3]) == 10 for r in loans)
    b = gen.buyers(spark, 50, 1).collect()
    assert all(len(r.name) == 10 and r.name.isalnum() for r in b)


def test_queries_default_to_table_size(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/deliveries.parquet").count()
    assert si.synth_deliveries(spark, small_dir).count() == n
    assert si.synth_sentences(spark, small_dir, rows=3).select("line").distinct().first().line == "This is a sentence"
    for kind in gen.SMALL_KINDS:
        assert si.synth_small_tables(spark, small_dir, kind=kind).count() > 0


def spark_xxhash64(*values):
    """Spark's xxhash64 over (int, str, long) values: XXH64 of each value's
    bytes, seeded with the previous hash, starting from 42; signed result."""
    import struct

    import xxhash
    h = 42
    for kind, v in values:
        data = {"int": lambda x: struct.pack("<i", x), "long": lambda x: struct.pack("<q", x),
                "str": lambda x: x.encode("utf-8")}[kind](v)
        h = xxhash.xxh64_intdigest(data, seed=h)
    return h - 2**64 if h >= 2**63 else h


def test_values_follow_the_hash_rule(spark):
    seed = 9
    got = gen.people(spark, 200, seed).collect()
    letters = gen.buyers(spark, 20, seed).collect()

    def uniform(salt, name, lo, hi, row):
        return lo + spark_xxhash64(("int", seed), ("str", f"{salt}/{name}"), ("long", row)) % (hi - lo + 1)
    for r in got:
        assert r.age == uniform("people", "age", 0, 1000, r.row_id)
        assert r.income == uniform("people", "income", 0, 9999, r.row_id)
        assert r.zip == str(uniform("people", "zip", 90000, 90099, r.row_id))
    for r in letters:
        want = "".join(gen.ALPHANUMERIC[spark_xxhash64(("int", seed), ("str", "buyers/name"), ("int", i),
                                                        ("long", r.row_id)) % 62] for i in range(10))
        assert r.name == want


def test_purchases_and_buyers_in_one_output(spark, small_dir):
    found = si.synth_purchases(spark, small_dir).toPandas()
    assert list(found.columns) == ["source", "row_id", "customer_id", "order_id", "epoch_s", "item_id", "name", "location"]
    own = {"purchases": ["order_id", "epoch_s", "item_id"], "buyers": ["name", "location"]}
    for source, part in found.groupby("source"):
        assert sorted(part.row_id) == list(range(spark.read.parquet(f"{small_dir}/{source}.parquet").count()))
        assert part.customer_id.astype(int).between(0, 998).all()
        assert all(part[c].notna().all() if c in own[source] else part[c].isna().all() for c in sum(own.values(), []))
    assert found.order_id.dropna().str.fullmatch("order[0-9]{1,3}").all() and found.item_id.dropna().str.fullmatch("item[0-9]+").all()
    assert si.synth_purchases(spark, small_dir, purchase_rows=3, buyer_rows=5).count() == 8


def test_all_small_tables_in_one_output(spark, small_dir):
    found = si.synth_small_tables(spark, small_dir)
    for kind in gen.SMALL_KINDS:
        alone = rows(si.synth_small_tables(spark, small_dir, kind=kind))
        assert rows(found.where(F.col("kind") == kind)) == alone
        assert sorted(r[0] for r in alone) == list(range(len(alone)))
    assert found.select("kind").distinct().count() == 6
