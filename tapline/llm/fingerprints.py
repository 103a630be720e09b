"""Context-triggered piecewise hashing: fingerprints that stay alike when part of a text changes.

A rolling hash over seven bytes decides where a chunk ends, so chunks depend
on the text around their ends and not on their place.  Each chunk gives one
character.  A fingerprint holds the block size (as a power of two) and the
characters at that size and at twice it.  Two fingerprints are compared by
edit distance where they have a block size in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.text_arrays import mix, text_slices
from tapline.sources.tables import read_table

WINDOW = 7
#: A text has about this many chunks, or half as many.
CHUNKS = 64
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprint_texts(texts: list[str]) -> list[str]:
    """The fingerprint of each whole text; equal texts have equal ones."""
    coded = [t.encode() for t in texts]
    gap = bytes(WINDOW)
    data = np.frombuffer(gap + gap.join(coded) + gap, np.uint8).astype(np.uint64)
    rolling = np.zeros(len(data), np.uint64)
    for k in range(WINDOW):
        rolling[k:] += data[:len(data) - k] * np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) ** 5 % (1 << 64))
    rolling = mix(rolling)
    total = np.cumsum(rolling)
    length = np.array([len(c) for c in coded], np.int64)
    start = np.cumsum(length + WINDOW) - length
    bits = np.ceil(np.log2(np.maximum(length / CHUNKS, 1))).astype(np.int64)
    signatures = []
    for more in (0, 1):
        mask = np.repeat((np.uint64(1) << (bits + more).astype(np.uint64)) - np.uint64(1), length + WINDOW)
        ends = np.zeros(len(data), bool)
        ends[:len(mask)] = rolling[:len(mask)] & mask == 0
        # Blanks between texts end no chunk; the last byte of a text always does.
        inside = np.zeros(len(data) + 1, np.int64)
        np.add.at(inside, start, 1)
        np.add.at(inside, start + length, -1)
        ends &= np.cumsum(inside[:-1]) > 0
        ends[(start + length - 1)[length > 0]] = True
        at = np.flatnonzero(ends)
        bounds = np.searchsorted(at, np.stack([start, start + length]))
        earlier = np.concatenate([[0], at[:-1]]) if len(at) else at
        first = bounds[0][length > 0]
        earlier[first] = start[length > 0] - 1
        letters = _LETTERS[(mix(total[at] - total[earlier]) & np.uint64(63)).astype(np.int64)].tobytes().decode()
        signatures.append([letters[a:b] for a, b in bounds.T.tolist()])
    return [f"{k}:{one}:{two}" for k, one, two in zip(bits.tolist(), *signatures)]


def likeness(one: str | Column, other: str | Column) -> Column:
    """From 0 (nothing in common, or no common block size) to 1 (equal) for two fingerprints."""
    a, b = (F.split(x, ":") for x in (one, other))
    bits = a[0].cast("int") - b[0].cast("int")

    def near(x, y):
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longer)

    return F.when(bits == 0, near(a[1], b[1])).when(bits == 1, near(a[1], b[2])).when(bits == -1, near(a[2], b[1])).otherwise(0.0)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt over partitions so that each row is followed by its next one.

    Rows go by descending doc_id (null last), then by the hash of their text.
    They are dealt by ranges of doc_id.  The first row of each range also
    closes the range before it (``borrowed``), and the very first one the last.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), F.xxhash64("text").alias("tie"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 10000)).first()[0] or []
    cuts = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts))))
    rows = rows.withColumn("range", F.size(F.filter(cuts, lambda c: c > F.col("key"))))
    heads = rows.groupBy("range").agg(F.max(F.struct("key", "tie")).alias("head"))
    order = Window.orderBy("range")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("head.key", "head.tie", F.coalesce(F.lag("range").over(order), F.last("range").over(whole)).alias("closes"))
    borrowed = rows.join(F.broadcast(heads), ["key", "tie"]).select("doc_id", "text", "key", "tie", F.col("closes").alias("range"), F.lit(True).alias("borrowed"))
    every = rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    return every.repartition("range").sortWithinPartitions("range", "borrowed", F.desc("key"), F.desc("tie")).select("doc_id", "text", "range", "borrowed")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text of ``docs`` (doc_id, text), of an edited copy, and of the next text.

    The edited copy has its last half (in code points, rounded down) replaced
    by as much of the start of the next text.  Null texts count as empty.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                columns = [batch.column(k).slice(done, len(texts)).to_pylist() for k in (0, 2, 3)]
                done += len(texts)
                rows = last + list(zip(columns[0], texts.to_pylist(), columns[1], columns[2]))
                last = rows[-1:]
                edited = [a[1][:len(a[1]) - len(a[1]) // 2] + b[1][:len(a[1]) // 2] for a, b in zip(rows, rows[1:])]
                own, changed = fingerprint_texts([r[1] for r in rows]), fingerprint_texts(edited)
                out = [(a[0], len(a[1]), hashlib.sha256(e.encode()).hexdigest(), f, c, n)
                       for a, b, e, f, c, n in zip(rows, rows[1:], edited, own, changed, own[1:]) if a[2] == b[2] and not a[3]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 6, [pa.int64()] * 2 + [pa.string()] * 4)],
                                                 ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    return with_next(docs).mapInArrow(
        fingerprints, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how like they are to an edited copy's and the next document's."""
    found = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))
