"""Near-duplicate documents by SimHash fingerprints of 64 bits, joined through counts of their bits.

1. A text's shingles are hashed to 64 bits; a bit of its fingerprint is set if
   it is set in over half of the hashes.  Equal fingerprints form a class.
2. A fingerprint is embedded as 32 numbers: how many bits are set in each
   segment of two.  The Manhattan distance of two such points is at most the
   number of bits in which the fingerprints differ.
3. Points within distance 4 agree wholly in at least four of eight groups of
   coordinates.  Each choice of four groups lays a grid, and a fingerprint
   lies in one cell of each of these 70 grids, so every link shares a cell.
   Cells with more than ``CROWDED`` members are cut finer by the same rule.
4. Each cell links its members to its smallest one first.  Only members that
   are then still in different components are compared with each other, and
   all links are verified on the fingerprints.

A fingerprint has 70 cells, which Spark's estimate of a table's size leaves
out.  Joins over them are therefore told to merge sorted sides, so that no
side that grows with the documents is broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.near_dedup import connected_components
from tapline.llm.stages import stored
from tapline.sources.tables import read_table

SHINGLE_WORDS = 4
#: Bits in which linked fingerprints may differ; the grids are made for this number.
MOST_DIFFERENT = 4
#: Members from which a cell is cut finer.
CROWDED = 1000

_EVEN_BITS = 0x5555555555555555
_TOGETHER = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(groups: list[int]) -> list[int]:
    """Every choice of half of the groups, as one mask of their bits."""
    return [sum(chosen) for chosen in combinations(groups, len(groups) // 2)]


def grid_masks() -> dict[int, list[int]]:
    """The grids of eight groups of 8 bits, each with the finer grids of the bits that it leaves out."""
    whole = [0xFF << 8 * k for k in range(8)]
    return {mask: _masks([0xF << 4 * k for k in range(16) if not mask >> 4 * k & 1]) for mask in _masks(whole)}


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; A-Z count as a-z, a text without words gives 0."""
    from xxhash import xxh64_intdigest

    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    n = max(len(found) - words + 1, 1)
    starts, ends = (ends - lengths)[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for k in range(0, n, _TOGETHER):
        spans = zip(starts[k:k + _TOGETHER].tolist(), ends[k:k + _TOGETHER].tolist())
        hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 rows fit the bytes they are made of.
        for part in range(0, len(bits), 255 * 64):
            rows = bits[part:part + 255 * 64]
            full = len(rows) // 255 * 255
            ones += rows[:full].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
            ones += rows[full:].sum(0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed integer) of every row of ``docs`` (doc_id, text)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_signed(fingerprint(t.as_py(), words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(of, "doc_id bigint, fingerprint bigint")


def _segment_counts(bits: Column) -> Column:
    """How many bits are set in each segment of two, in the place of that segment."""
    low = F.shiftrightunsigned(bits, 1)
    both, one = (c.bitwiseAND(F.lit(_EVEN_BITS)) for c in (low.bitwiseAND(bits), low.bitwiseXOR(bits)))
    return F.shiftleft(both, 1).bitwiseOR(one)


def _near(one: str, other: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= MOST_DIFFERENT


def grid_cells(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """The cells with more than one member, as rows of cell and the member's columns; links share at least one cell."""
    grids = F.explode(F.array(*(F.lit(_signed(mask)) for mask in grid_masks())))
    placed = fingerprints.withColumn("grid", grids).withColumn("counts", _segment_counts(F.col("fingerprint")))
    placed = placed.withColumn("cell", F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("grid"))))
    sizes = placed.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    placed = stored(placed.join(sizes.hint("merge"), "cell"), "grid-cells")
    columns = ["cell", *fingerprints.columns]
    # 70 finer grids for each of the 70: a table of fixed size.
    finer = fingerprints.sparkSession.createDataFrame([(_signed(m), [_signed(f) for f in fine]) for m, fine in grid_masks().items()], "grid bigint, finer array<bigint>")
    cut = placed.where(F.col("members") > crowded).join(F.broadcast(finer), "grid").withColumn("fine", F.explode("finer"))
    cut = cut.withColumn("cell", F.xxhash64("cell", "fine", F.col("counts").bitwiseAND(F.col("fine"))))
    return placed.where(F.col("members") <= crowded).select(columns).union(cut.select(columns))


def linked_fingerprints(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """node and component (its smallest reachable node) of those distinct ``fingerprints`` that have a link."""
    cells = stored(grid_cells(fingerprints, crowded), "cells")
    centres = cells.groupBy("cell").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where("a < last")
    star = cells.withColumnRenamed("fingerprint", "b").join(centres.drop("last").hint("merge"), "cell").where((F.col("a") != F.col("b")) & _near("a", "b"))
    components = connected_components(star.select("a", "b"))

    # The rest: members of one cell that the stars left in different components.
    placed = cells.withColumnRenamed("fingerprint", "node").join(components.hint("merge"), "node", "left")
    one, other = (placed.select("cell", F.col("node").alias(f"bits_{k}"), F.coalesce("component", "node").alias(k)) for k in "ab")
    rest = stored(one.join(other.hint("merge"), "cell").where((F.col("a") < F.col("b")) & _near("bits_a", "bits_b")).select("a", "b").distinct(), "rest")
    if rest.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(rest))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group ``docs`` (doc_id, text) by fingerprints that differ in at most ``MOST_DIFFERENT`` bits.

    Returns per row doc_id, fingerprint (a signed integer) and component_id,
    the smallest doc_id reachable over links.  Null texts and texts without
    words have fingerprint 0 and are linked like any other.  Rows may repeat,
    and each row is grouped by its own text; one without doc_id has no
    component.  A text takes about ten times its size in memory.
    """
    found = stored(with_fingerprint(docs, words), "simhash")
    classes = stored(found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "simhash-classes")
    components = linked_fingerprints(classes.select("fingerprint")).withColumnRenamed("node", "fingerprint")
    classes = classes.join(components.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = classes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    classes = classes.join(lowest.hint("merge"), "component").select("fingerprint", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return found.join(classes.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", component)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as hexadecimal digits) and group of similar documents, for all documents."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
