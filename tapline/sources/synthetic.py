"""Seeded synthetic tables of any size, generated in parallel on ``spark.range``.

Every value is a function of (seed, column name, row id) through
``xxhash64``, so a table is the same however many partitions produce it and
a lost task recomputes exactly the rows it had; there is no shared random
state and no shuffle.  ``uniform(a, b)`` is an integer with both ends
included; ``alphanumeric(n)`` is ``n`` characters of ``[0-9A-Za-z]``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Character set of the random alphanumeric strings: digits, upper and lower case.
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MAX_INT_VALUE = 2**31 - 2  # largest value drawn for epoch seconds and item ids
DEFAULT_SENTENCE = "This is a sentence"
FLIGHT_STATUSES = ["Scheduled", "Arrived", "Cancelled"]


class Draw:
    """Column builders for one generated table; ``salt`` names the stream."""

    def __init__(self, seed: int, salt: str = ""):
        self.seed = seed
        self.salt = salt

    def _hash(self, name: str, *extra) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(f"{self.salt}/{name}"), *extra, F.col("id"))

    def uniform(self, name: str, lo: int, hi: int) -> Column:
        """Integer uniform over [lo, hi] (the hash's modulo bias is below 2^-40)."""
        return (F.lit(lo) + F.pmod(self._hash(name), F.lit(hi - lo + 1))).cast("long")

    def chance(self, name: str, percent: int) -> Column:
        return self.uniform(name, 1, 100) <= percent

    def alphanumeric(self, name: str, length: int = 10) -> Column:
        chars = [F.substring(F.lit(ALPHANUMERIC),
                             (F.pmod(self._hash(name, F.lit(i)), F.lit(len(ALPHANUMERIC))) + 1).cast("int"), 1)
                 for i in range(length)]
        return F.concat(*chars)

    def text_int(self, name: str, lo: int, hi: int, prefix: str = "") -> Column:
        return F.concat(F.lit(prefix), self.uniform(name, lo, hi).cast("string"))


def generate(spark: SparkSession, columns: dict[str, Callable[[Draw], Column]], rows: int, seed: int,
             salt: str = "", num_partitions: int | None = None) -> DataFrame:
    """``row_id`` 0..rows-1 plus one column per entry of ``columns``."""
    draw = Draw(seed, salt)
    base = _ids(spark, rows, num_partitions)
    return base.select(F.col("id").alias("row_id"),
                       *[build(draw).alias(name) for name, build in columns.items()]).drop("id")


def _ids(spark: SparkSession, rows: int, num_partitions: int | None) -> DataFrame:
    return spark.range(0, rows, numPartitions=num_partitions) if num_partitions else spark.range(0, rows)


def _text(c: Column) -> Column:
    return c.cast("string")


def _cols(spec):
    return {name: build for name, build in spec}


# --- table specs -----------------------------------------------------------------

def people(spark, rows, seed, max_age: int = 1000, **kw) -> DataFrame:
    """Residents-like rows: zip 90000-90099 as text, age 0-``max_age``, income 0-9999."""
    spec = [("zip", lambda d: d.text_int("zip", 90000, 90099)),
            ("age", lambda d: d.uniform("age", 0, max_age).cast("int")),
            ("income", lambda d: d.uniform("income", 0, 9999).cast("int"))]
    return generate(spark, _cols(spec), rows, seed, "people", **kw)


def trips(spark, rows, seed, **kw) -> DataFrame:
    """Commute trips whose distance follows the zip gap and whose duration follows a drawn speed."""
    d = Draw(seed, "trips")
    origin, dest = d.uniform("origin", 90000, 90099), d.uniform("dest", 90000, 90099)
    distance = F.abs(origin - dest) * 100 + d.uniform("noise", 0, 9)
    v = d.uniform("v", 3, 72)
    v = F.when((v <= 10) & d.chance("boost", 99), v + 10).otherwise(v)
    duration = F.greatest(F.lit(1).cast("long"), F.call_function("div", distance, v))
    base = _ids(spark, rows, kw.get("num_partitions"))
    return base.select(F.col("id").alias("row_id"), F.lit("sr").alias("tag"),
                       origin.cast("string").alias("origin_zip"), dest.cast("string").alias("dest_zip"),
                       distance.cast("int").alias("distance"), duration.cast("int").alias("duration"))


def buyers(spark, rows, seed, **kw) -> DataFrame:
    """Buyers: customer_id 0-998 as text, two ten-character alphanumeric texts."""
    spec = [("customer_id", lambda d: d.text_int("customer", 0, 998)),
            ("name", lambda d: d.alphanumeric("name")),
            ("location", lambda d: d.alphanumeric("location"))]
    return generate(spark, _cols(spec), rows, seed, "buyers", **kw)


def purchases(spark, rows, seed, **kw) -> DataFrame:
    """Purchases: order ids ``order0``-``order998``, customer ids 0-998 as text, epoch seconds and ``item`` ids up to 2^31-2."""
    spec = [("order_id", lambda d: d.text_int("order", 0, 998, "order")),
            ("customer_id", lambda d: d.text_int("customer", 0, 998)),
            ("epoch_s", lambda d: d.uniform("time", 0, MAX_INT_VALUE)),
            ("item_id", lambda d: d.text_int("item", 0, MAX_INT_VALUE, "item"))]
    return generate(spark, _cols(spec), rows, seed, "purchases", **kw)


def station_events(spark, rows, seed, **kw) -> DataFrame:
    """Departures on even row ids and arrivals on odd ones, each station drawn
    from its own stream."""
    dep, arr = Draw(seed, "dep"), Draw(seed, "arr")
    is_dep = F.col("id") % 2 == 0

    def pick(build):
        return F.when(is_dep, build(dep)).otherwise(build(arr))
    base = _ids(spark, rows, kw.get("num_partitions"))
    return base.select(F.col("id").alias("row_id"),
                       F.when(is_dep, F.lit("dep")).otherwise(F.lit("arr")).alias("station"),
                       pick(lambda d: d.text_int("trip", 0, 99998)).alias("trip_id"),
                       pick(lambda d: d.uniform("actual", 0, MAX_INT_VALUE)).alias("actual"),
                       pick(lambda d: d.uniform("advertised", 0, MAX_INT_VALUE)).alias("advertised"),
                       pick(lambda d: d.text_int("route", 0, 99)).alias("route"))


def deliveries(spark, rows, seed, **kw) -> DataFrame:
    """Delivery lines: prefixed delivery, customer and vendor ids, rating 1-6."""
    spec = [("delivery_id", lambda d: d.text_int("delivery", 0, 99998, "dlvry")),
            ("customer_id", lambda d: d.text_int("customer", 0, 99998, "cust")),
            ("vendor", lambda d: d.text_int("vendor", 0, 99998, "vend")),
            ("rating", lambda d: d.uniform("rating", 1, 6).cast("int"))]
    return generate(spark, _cols(spec), rows, seed, "deliveries", **kw)


def sentences(spark, rows, sentence: str = DEFAULT_SENTENCE, **kw) -> DataFrame:
    """``rows`` lines that all hold the same four-word sentence."""
    words = sentence.split(" ")
    if len(words) != 4 or any(not w for w in words):
        raise ValueError("the sentence must be four words separated by single spaces")
    base = _ids(spark, rows, kw.get("num_partitions"))
    return base.select(F.col("id").alias("row_id"), F.lit(sentence).alias("line"))


SMALL_KINDS = ["salaries", "points", "loans", "ratings", "series", "grades"]


def small_table(spark, kind: str, rows, seed, **kw) -> DataFrame:
    """One single-purpose input as comma-joined text lines: row_id, kind, line."""
    d = Draw(seed, kind)
    s = _text
    if kind == "salaries":
        amount = d.uniform("amount", 100, 999999)
        dollar = (amount >= 100000) & d.chance("dollar", 50)
        fields = [F.when(dollar, F.concat(F.lit("$"), s(amount))).otherwise(s(amount))]
    elif kind == "points":
        fields = [s(d.uniform("x", 1, 100)), s(d.uniform("y", 1, 100)), s(d.uniform("r", 1, 2000))]
    elif kind == "loans":
        rate = (d.uniform("rate", 0, 10000) / F.lit(10000.0)).cast("float")
        fields = [s(d.uniform("principal", 1000, 9999)), s(d.uniform("years", 10, 50)),
                  s(rate), d.alphanumeric("name")]
    elif kind == "ratings":
        fields = [d.alphanumeric("movie"), s(d.uniform("rating", 0, 100))]
    elif kind == "series":
        fields = [s(d.uniform("first", 1, 500)), s(d.uniform("second", 1, 500))]
    elif kind == "grades":
        fields = [d.text_int("course", 100, 700, "CS"), s(d.uniform("score", 0, 1000))]
    else:
        raise ValueError(f"unknown kind {kind!r}; one of {SMALL_KINDS}")
    base = _ids(spark, rows, kw.get("num_partitions"))
    return base.select(F.col("id").alias("row_id"), F.lit(kind).alias("kind"),
                       F.concat_ws(",", *fields).alias("line"))


def airport_code(seed: int, index: Column) -> Column:
    """Three upper-case letters made from the seed and a code index; the
    indexes 0..n-1 name a code list of n entries (repeats possible)."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.concat(*[F.substring(F.lit(letters),
                                  (F.pmod(F.xxhash64(F.lit(seed), F.lit("code"), index, F.lit(j)), F.lit(26)) + 1)
                                  .cast("int"), 1) for j in range(3)])


def airports(spark, rows, seed, n_codes: int = 85, **kw) -> DataFrame:
    """Airports with codes from a seeded list, names, coordinates to four decimals and a zone text."""
    d = Draw(seed, "airports")
    base = _ids(spark, rows, kw.get("num_partitions"))

    def coord(name, bound):
        return (d.uniform(name, -bound * 10000, bound * 10000) / F.lit(10000.0)).cast("float")
    return base.select(F.col("id").alias("row_id"),
                       airport_code(seed, d.uniform("code", 0, n_codes - 1)).alias("code"),
                       d.alphanumeric("name").alias("name"), d.alphanumeric("city").alias("city"),
                       coord("lon", 180).alias("lon"), coord("lat", 90).alias("lat"),
                       d.alphanumeric("timezone").alias("timezone"))


def flights(spark, rows, seed, n_codes: int = 85, **kw) -> DataFrame:
    """Scheduled flights with unpadded ``Y-M-D h:m`` times; minute 60 occurs,
    as in the inputs the flight job was written for."""
    d = Draw(seed, "flights")

    def when_text(p):
        parts = [F.concat(F.lit("20"), s(d.uniform(p + "y", 15, 22))), s(d.uniform(p + "m", 1, 12)),
                 s(d.uniform(p + "d", 1, 28))]
        return F.concat(F.concat_ws("-", *parts), F.lit(" "), s(d.uniform(p + "h", 0, 23)), F.lit(":"),
                        s(d.uniform(p + "min", 0, 60)))
    s = _text

    def code(name):
        return airport_code(seed, d.uniform(name, 0, n_codes - 1))
    statuses = F.array(*[F.lit(x) for x in FLIGHT_STATUSES])
    base = _ids(spark, rows, kw.get("num_partitions"))
    return base.select(F.col("id").alias("row_id"),
                       d.text_int("flight", 0, 99998).alias("flight_id"),
                       d.text_int("number", 1000, 9999, "PG").alias("flight_no"),
                       when_text("dep").alias("sched_dep"), when_text("arr").alias("sched_arr"),
                       code("dep_code").alias("dep_airport"), code("arr_code").alias("arr_airport"),
                       F.element_at(statuses, (d.uniform("status", 0, 2) + 1).cast("int")).alias("status"),
                       d.text_int("aircraft", 1, 10, "CR").alias("aircraft"))
