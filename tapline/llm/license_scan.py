"""License notices in texts: MinHash bands retrieve templates, exact shingle containment confirms them.

Passages are compared in windows of eight shingles, each of five words.  Texts
are cut into windows that begin at every fourth word, templates into all of
theirs.  A band takes the smallest and the largest shingle hash of a window in
an order of its own, so two windows of similarity s agree in a band with
probability s squared, and in one of the two bands with 1 - (1 - s^2)^2: 2 %
at s = 0.1, 94 % at s = 0.87, and always if they are equal.  A template is a
candidate if one of its windows agrees with one of the text.

A text that holds a passage well enough has at least eleven of its shingles in
a row somewhere, since each changed word costs five, and eleven always cover a
whole window of the text.  So single changed words hide no passage.  A notice
of fewer than eleven shingles is looked up by its first shingle.  One of fewer
than five words is a single shingle of all its words; texts are cut that short
only where a word begins such a notice.  Everything runs where the text is
read, in built-in SQL functions; nothing is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.license_texts import LICENSE_TEXTS
from tapline.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Templates of up to so many shingles must be contained wholly: a single one may hold the version or name that tells two licenses apart.
WHOLE_UP_TO = 26
#: Shingles in a window, and words from one window of a text to the next.
WINDOW = 8
STEP = 4
#: So many shingles in a row hold a whole window wherever a text's windows begin.
COVERS_WINDOW = WINDOW + STEP - 1
#: Bits that the second band flips in every hash, which puts them in another order.
OTHER_ORDER = 0x5A5A5A5A5A5A5A5A
#: The templates travel with the plan, so their size is bounded.
MOST_TEMPLATE_CHARS = 200_000


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")


def _shingles(words: str) -> Column:
    n = F.size(words)
    every = F.transform(F.sequence(F.lit(1), n - (SHINGLE_WORDS - 1)), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    return F.when(n >= SHINGLE_WORDS, every).otherwise(F.array().cast("array<bigint>"))


def _window_keys(shingles: str, step: int) -> Column:
    """For each window the smallest and the largest hash in one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles) - (WINDOW - 1), F.lit(1)), F.lit(step))
    windows = F.transform(starts, lambda i: F.slice(shingles, i, WINDOW))
    return F.transform(windows, lambda w: F.array_min(w).bitwiseXOR(F.shiftleft(F.array_max(w), 1)))


def _band_keys(df: DataFrame, step: int) -> DataFrame:
    """Add ``_bands``, the keys of all windows of ``_long`` in both bands."""
    df = df.withColumn("_other", F.transform("_long", lambda h: h.bitwiseXOR(F.lit(OTHER_ORDER))))
    return df.withColumn("_bands", F.concat(_window_keys("_long", step), _window_keys("_other", step))).drop("_other")


def _short_shingles(words: str, short: list[list[str]]) -> Column:
    """Shingles as long as the ``short`` templates, from each word that begins one."""
    if not short:
        return F.array().cast("array<bigint>")
    begins = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(sorted({t[0] for t in short})), i + 1)))
    lengths = sorted({len(t) for t in short})
    return F.flatten(F.transform(begins, lambda i: F.array(*(F.xxhash64(F.slice(words, i, n)) for n in lengths))))


def _keyed(df: DataFrame, short: list[list[str]]) -> DataFrame:
    df = df.withColumn("_words", _words("text")).withColumn("_long", _shingles("_words")).withColumn("_short", _short_shingles("_words", short))
    return _band_keys(df, STEP).select("*", F.concat("_long", "_short").alias("_shingles"))


def scan_licenses(docs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """The licenses that each text of ``docs`` (doc_id, text) contains.

    Returns a row per text and license: doc_id, license and contained, the
    share (``CONTAINED`` or more, all for short templates) of the template's distinct shingles that the
    text has.  Letter case, punctuation and line breaks do not matter.  Null
    and empty texts contain none; repeated rows are reported each.  A template
    needs at least one word.
    """
    if sum(map(len, templates.values())) > MOST_TEMPLATE_CHARS:
        raise ValueError(f"templates have more than {MOST_TEMPLATE_CHARS} characters")
    spark = docs.sparkSession
    known = spark.createDataFrame(sorted(templates.items()), "license string, text string").coalesce(1).withColumn("_words", _words("text"))
    whole = F.array(F.xxhash64("_words"))
    known = _band_keys(known.withColumn("_long", _shingles("_words")), 1).withColumn("_brief", F.size("_words") < SHINGLE_WORDS)
    known = known.withColumn("shingles", F.when(F.col("_brief"), whole).otherwise(F.array_distinct("_long")))
    banded = F.size("_long") >= COVERS_WINDOW
    known = known.select("license", F.when(F.col("_brief"), F.col("_words")).alias("words"), "shingles", banded.alias("banded"),
                         F.when(banded, F.array_distinct("_bands")).otherwise(F.slice("shingles", 1, 1)).alias("keys")).collect()
    short = [r.words for r in known if r.words is not None]
    if not all(short):
        raise ValueError("a template needs at least one word")
    every = F.from_json(F.lit(json.dumps([r.asDict() for r in known])), "array<struct<license string, shingles array<bigint>, keys array<bigint>>>")

    def hits(column: str, banded: bool) -> Column:
        keys = sorted({k for r in known if r.banded == banded for k in r["keys"]})
        return F.filter(column, lambda k: k.isin(keys)) if keys else F.array().cast("array<bigint>")

    found = _keyed(docs.select("doc_id", "text"), short)
    found = found.select("doc_id", "_shingles", F.concat(hits("_bands", True), hits("_shingles", False)).alias("_hits"))
    candidates = F.when(F.size("_hits") > 0, F.filter(every, lambda t: F.arrays_overlap(t["keys"], "_hits")))
    found = found.select("doc_id", "_shingles", F.explode(candidates).alias("t"))
    contained = F.size(F.array_intersect("t.shingles", "_shingles")) / F.size("t.shingles")
    enough = F.when(F.size("t.shingles") <= WHOLE_UP_TO, 1.0).otherwise(CONTAINED)
    return found.where(contained >= enough).select("doc_id", "t.license", contained.alias("contained"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"), LICENSE_TEXTS)
