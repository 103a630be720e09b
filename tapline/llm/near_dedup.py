"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate edges.

1. Texts with equal shingle sets form a class, so copies never meet in a bucket.
2. Each class gets one signature from a single hash of its shingles: the
   smallest value in each of ``BINS`` ranges.  An empty bin takes the value
   of the first filled one in an order drawn for that bin (optimal
   densification), so short texts collide as often as their similarity says.
3. Signatures are cut into ``BINS / ROWS`` bands; classes with an equal band
   share a bucket.  A pair of similarity 0.8 shares none with a chance of 3e-6.
4. Each bucket links its members to its smallest one only, and links are
   confirmed on the full sets.  What then still lies in one bucket but in
   different components is compared too, so no link that would join
   components is lost to the star.  Before the full sets, a parity sketch is
   compared: it has a bit for each of ``PARITY_BITS`` hash values, flipped by
   every shingle with that value.  Two sketches never differ in more bits
   than the sets do in shingles, so what it rules out is certainly no link.
5. Links are joined to components by alternating star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.stages import stored
from tapline.llm.text_arrays import LOWER, find_words, mix, text_bytes, text_slices
from tapline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
ROWS = 6
BINS = 42 * ROWS
PARITY_BITS = 1024
#: A node with more than one in so many links is told its lowest neighbour by a broadcast.
BUSY = 1000
PARITY = [f"parity_{k}" for k in range(PARITY_BITS // 64)]

# For each bin the order in which an empty one asks the others.
_ORDER = np.array([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and how many each text has.

    A text with fewer words than a shingle has one shingle of all its words;
    one without words has none.  A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    found = find_words(LOWER[data], offsets)
    hashes, first = found.shingles(words)
    per_text = np.diff(found.offsets)
    counts = np.maximum(per_text - words + 1, 0)
    short = np.flatnonzero((per_text > 0) & (per_text < words))
    if len(short):
        whole = [_sequence_hash(found.hash[found.offsets[t]:found.offsets[t + 1]]) for t in short]
        at = np.cumsum(counts)[short]
        hashes = np.insert(hashes, at, np.array(whole, np.uint64))
        counts[short] = 1
    ends = np.cumsum(counts)
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n > 1:
            hashes[end - n:end].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    starts = (ends - counts)[counts > 0]
    fresh[starts] = True
    total = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], total[ends] - total[ends - counts]


def _sequence_hash(words: np.ndarray) -> int:
    value = len(words)
    for word in words.tolist():
        value = (value * 0x9E3779B97F4A7C15 + word) % (1 << 64)
    return value


def band_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Band keys, a row for each set; sets must not be empty."""
    sets = np.repeat(np.arange(len(counts)), counts)
    cell = sets * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    # The hashes of a set ascend, so the first one in a bin is its smallest.
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else cell
    lowest, filled = np.zeros(len(counts) * BINS, np.uint64), np.zeros(len(counts) * BINS, bool)
    lowest[cell[first]] = hashes[first]
    filled[cell[first]] = True
    empty = np.flatnonzero(~filled)
    for asked in range(BINS):
        if not len(empty):
            break
        donor = empty - empty % BINS + _ORDER[empty % BINS, asked]
        gives = filled[donor]
        lowest[empty[gives]] = lowest[donor[gives]]
        empty = empty[~gives]
    rows = lowest.reshape(len(counts), BINS // ROWS, ROWS)
    keys = np.tile(np.arange(BINS // ROWS, dtype=np.uint64), (len(counts), 1))
    for k in range(ROWS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k]
    return mix(keys)


def parity_sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The parity sketch of each set, as 64-bit integers."""
    cell = np.repeat(np.arange(len(counts)), counts) * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(cell, minlength=len(counts) * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(counts), PARITY_BITS // 64)


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets may be similar enough, by the sizes ``n`` and the sketches of rows ``one`` and ``other``.

    Sets of similarity s or more differ in at most (1 - s) / (1 + s) of their sizes' sum.
    """
    sizes = F.col(f"{one}.n"), F.col(f"{other}.n")
    differ = sum((F.bit_count(F.col(f"{one}.{p}").bitwiseXOR(F.col(f"{other}.{p}"))) for p in PARITY), F.lit(0))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & ((100 + percent) * differ <= (100 - percent) * (sizes[0] + sizes[1]))


def _signatures(words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                hashes, counts = shingle_sets(texts, words)
                some = counts > 0
                keys = band_keys(hashes, counts[some])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * keys.shape[1])]), pa.int32()),
                                                 pa.array(keys.ravel().view(np.int64)))
                total = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(np.stack([mix(hashes + np.uint64(k)) for k in (1, 2)], 1), 0)])
                ends = np.cumsum(counts)
                key = (total[ends] - total[ends - counts]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(counts, pa.int64()),
                                                  *(pa.array(np.ascontiguousarray(c)) for c in (*key.T, *parity_sketches(hashes, counts).T)), lists],
                                                 ["doc_id", "n_shingles", "set_a", "set_b", *PARITY, "bands"])
                done += len(texts)
    return of


def _full_sets(words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                hashes, counts = shingle_sets(texts, words)
                ends = np.cumsum(counts)
                sets = [hashes[e - n:e].tobytes() for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(sets, pa.binary())], ["node", "shingles"])
                done += len(texts)
    return of


def _confirmed(percent: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return of


def confirm_links(pairs: DataFrame, docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Those of ``pairs`` (a, b: document ids) whose full shingle sets are similar enough."""
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "linked")
    sets = docs.join(nodes, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_full_sets(words), "node bigint, shingles binary")
    sets = stored(sets, "shingle-sets")
    one, other = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(percent), "a bigint, b bigint")


def _with_lowest(edges: DataFrame, total: int, lowest: Column) -> DataFrame:
    """``edges`` (a, b) with ``low``, the aggregate ``lowest`` over the edges of each ``a``.

    Nodes that hold more than one in ``BUSY`` of ``total`` edges get it by a
    broadcast, so their edges stay where they are and meet in no one task.
    There are at most ``BUSY`` such nodes for every ``total`` edges.  The
    others grow with the edges and are merged, never broadcast.
    """
    lows = edges.groupBy("a").agg(lowest.alias("low"), F.count(F.lit(1)).alias("_n"))
    busy = F.col("_n") * BUSY > total
    few = F.broadcast(lows.where(busy).drop("_n"))
    others = edges.join(few, "a", "left_anti").join(lows.where(~busy).drop("_n").hint("merge"), "a")
    return edges.join(few, "a").unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``links`` (a, b).

    A large-star step ties each node's larger neighbours to the smallest one,
    a small-star step does so with its smaller neighbours.  Both repeat until
    nothing changes, which takes a logarithmic number of rounds.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    before, total = None, edges.count()
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _with_lowest(both, total, F.least("a", F.min("b"))).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _with_lowest(stored(large, "large-star"), total, F.min("b"))
        small = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(edges.select("b", "b").distinct())
        before, total = now, now[0]


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) by near-duplicate texts.

    Returns per row doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether that is its own).  Texts without
    words are linked with nothing.  Rows that share a doc_id count as one
    document.  A row without doc_id is kept and has no component.
    """
    docs = docs.select("doc_id", "text")
    columns = ["doc_id bigint", "n_shingles bigint", "set_a bigint", "set_b bigint", *(f"{p} bigint" for p in PARITY), "bands array<bigint>"]
    signatures = stored(docs.mapInArrow(_signatures(words), ", ".join(columns)), "signatures")
    sets = ["set_a", "set_b", "n_shingles"]
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy(*sets).agg(F.min("doc_id").alias("node")), "classes")
    chosen = filled.join(classes.withColumnRenamed("node", "doc_id"), ["doc_id", *sets], "left_semi").withColumnRenamed("doc_id", "node")
    sketches = chosen.select("node", F.col("n_shingles").alias("n"), *PARITY)
    banded = chosen.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    members = stored(banded.join(buckets.drop("last"), "band"), "buckets")
    sketches = stored(sketches.join(members.select("node").distinct(), "node", "left_semi"), "sketches")
    star = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    star = star.join(sketches.alias("x"), F.col("a") == F.col("x.node")).join(sketches.alias("y"), F.col("b") == F.col("y.node"))
    links = stored(confirm_links(stored(star.where(may_link("x", "y", percent)).select("a", "b"), "star"), docs, words, percent), "links")
    components = connected_components(links)

    # The rest: members of one bucket that the stars left in different components.
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    placed = placed.where("node <> centre").join(mixed, "band", "left_semi").join(sketches, "node").drop("centre")
    rest = placed.alias("x").join(placed.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")) & may_link("x", "y", percent))
    rest = stored(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "rest")
    if not rest.isEmpty():
        more = stored(confirm_links(rest, docs, words, percent), "links")
        if not more.isEmpty():
            components = connected_components(components.toDF("a", "b").union(more))

    classes = classes.join(components, "node", "left").select(*sets, F.coalesce("component", "node").alias("component"))
    grouped = signatures.select("doc_id", *sets).join(classes, sets, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
