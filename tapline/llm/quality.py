"""Quality rules: countable statistics of a text, and an isolation forest that judges them together.

The forest splits rows at random until few are left together.  Unusual rows
are alone after few splits, so a short mean path marks an anomaly.  All rows
labelled good are dealt to the trees, and each tree grows on its own share in
one task.  The threshold is the quantile of all their scores, counted in steps
of 1 / ``SCORE_STEPS``, above which ``GOOD_REJECTED`` of them lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.stages import stored
from tapline.llm.text_arrays import IN_WORD, find_words, sum_by_text, text_bytes, text_slices
from tapline.sources.tables import read_table

GOOD_REJECTED = 0.002
SCORE_STEPS = 1 << 17
TREES = 200
#: A tree's least share of the rows, where that many are given; rows are dealt to several trees for it.
TREE_ROWS = 1024
DEPTH = 10

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEATED_WINDOW = 5

_BLANK = " \t\n\v\f\r"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?\"'()/:;=@[]\\^_`{}~+")) | _SYMBOL

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


def _repeated_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines)), len(lines)


def rule_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text of a slice.

    n_repeat_words counts the words that lie in a window of five words found
    twice or more in the text.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    windows, first = words.shingles(REPEATED_WINDOW)
    keyed = windows + words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keyed)
    same = keyed[order[1:]] == keyed[order[:-1]]
    again = np.zeros(len(keyed), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    repeated = np.zeros(len(words.hash), bool)
    for k in range(REPEATED_WINDOW):
        repeated[first[again] + k] = True
    lines = np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    inside = IN_WORD[data]
    return np.stack([np.diff(words.offsets), sum_by_text(inside & (data & 0xC0 != 0x80), offsets), sum_by_text(_SYMBOL[data], offsets),
                     lines[:, 0], sum_by_text(repeated, words.offsets), lines[:, 1],
                     sum_by_text(_CAPITAL[data], offsets), sum_by_text(_MARK[data], offsets)], 1)


def features(statistics: np.ndarray) -> np.ndarray:
    """What the forest splits on: the statistics in proportion to the length of the text, as logarithms."""
    n, chars, symbols, dup_lines, repeat_words, lines, capitals, marks = statistics.astype(float).T
    n, chars, lines = (np.maximum(x, 1) for x in (n, chars, lines))
    shares = np.stack([chars / n, symbols / n, dup_lines / lines, repeat_words / n, capitals / chars, marks / n], 1)
    return np.log(shares + [0, 0.01, 0.01, 0.01, 0.01, 0.05])


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    n, repeated = statistics[:, 0], statistics[:, STATISTICS.index("n_repeat_words")]
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def _usual_path(n: float) -> float:
    """Mean path length to a row among ``n`` in a random binary tree."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_tree(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split ``rows`` at random, at most ``DEPTH`` times one after the other; see ``IsolationForest.trees``."""
    rng, nodes, waiting = np.random.default_rng(seed), [], [(rows, 0)]
    for place in range(2 << DEPTH):
        if place == len(waiting):
            break
        own, depth = waiting[place]
        waiting[place] = None
        low, high = own.min(0), own.max(0)
        wide = np.flatnonzero(high > low)
        if depth >= min(DEPTH, np.ceil(np.log2(max(len(rows), 2)))) or not len(wide):
            nodes.append((-1, 0.0, 0, depth + _usual_path(len(own))))
        else:
            feature = rng.choice(wide)
            at = rng.uniform(low[feature], high[feature])
            nodes.append((feature, at, len(waiting), 0.0))
            waiting += [(own[own[:, feature] <= at], depth + 1), (own[own[:, feature] > at], depth + 1)]
    return tuple(np.array(c) for c in zip(*nodes))


@dataclass
class IsolationForest:
    """Trees as arrays: per node the feature (-1 at a leaf), where it splits, its left child (the right one follows), and the path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    usual: float
    threshold: float = np.inf

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher is more unusual."""
        path = np.zeros(len(rows))
        for feature, at, child, length in self.trees:
            node = np.zeros(len(rows), int)
            active = np.arange(len(rows)) if feature[0] >= 0 else np.zeros(0, int)
            while len(active):
                here = node[active]
                node[active] = child[here] + (rows[active, feature[here]] > at[here])
                active = active[feature[node[active]] >= 0]
            path += length[node]
        return 2.0 ** (-path / max(len(self.trees), 1) / self.usual)


def _good_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and statistics of all rows that are labelled good and pass the base rules."""
    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                found = rule_statistics(texts)
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *map(pa.array, found.T.copy())], ["doc_id", *STATISTICS])
                yield rows.filter(pa.array(~base_failed(found)))
                done += len(texts)

    kinds = ", ".join(f"{s} bigint" for s in STATISTICS)
    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(statistics, f"doc_id bigint, {kinds}")
    return found.join(labels.where("quality = 1").select("doc_id"), "doc_id")


def _rows(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return features(np.stack([np.asarray(batch[s]) for s in STATISTICS], 1))


def _grown(group: pa.Table) -> pa.Table:
    tree = group["tree"][0].as_py()
    rows = _rows(group)
    # The order of a group's rows may change between runs; the tree must not.
    grown = grow_tree(rows[np.lexsort(rows.T)], tree)
    return pa.table({"tree": pa.array([tree], pa.int32()), **{name: [c.tolist()] for name, c in zip(("feature", "at", "child", "length"), grown)}})


def fit_forest(docs: DataFrame, labels: DataFrame) -> IsolationForest:
    """Fit on all rows of ``labels`` (doc_id, quality 0 or 1) and set the threshold by them.

    The forest grows on rows labelled good, so bad ones stand out however
    common they are.  Without labels nothing is rejected.
    """
    good = stored(_good_statistics(docs, labels), "good-statistics")
    total = good.count()
    if not total:
        return IsolationForest([], 1.0)
    # A row goes to as many trees as it takes to give each its rows, in steps that visit every tree.
    shares = min(TREES, -(-TREES * TREE_ROWS // total))
    steps = F.array(*(F.lit(k) for k in range(1, TREES) if gcd(k, TREES) == 1))
    first, step = F.pmod(F.xxhash64("doc_id", *STATISTICS), F.lit(TREES)), F.element_at(steps, (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.size(steps)) + 1).cast("int"))
    dealt = good.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("tree", ((first + F.col("k") * step) % TREES).cast("int"))
    grown = dealt.select("tree", *STATISTICS).groupBy("tree").applyInArrow(
        _grown, "tree int, feature array<bigint>, at array<double>, child array<bigint>, length array<double>").toArrow().sort_by("tree")
    trees = [tuple(grown[name][k].values.to_numpy() for name in ("feature", "at", "child", "length")) for k in range(len(grown))]
    forest = IsolationForest(trees, _usual_path(total * shares / TREES) or 1.0)

    def steps_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.ceil(forest.score(_rows(batch)) * SCORE_STEPS).astype(np.int64))], ["step"])

    counts = good.select(*STATISTICS).mapInArrow(steps_of, "step bigint").groupBy("step").count().toPandas().sort_values("step")
    at = (1 - GOOD_REJECTED) * (total - 1)
    low, high = (counts["step"].iloc[np.searchsorted(counts["count"].cumsum(), k, side="right")] for k in (np.floor(at), np.ceil(at)))
    forest.threshold = float(low + (high - low) * (at % 1)) / SCORE_STEPS
    return forest


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every whole text of ``docs``.

    Returns all columns of ``docs`` with their names, followed by a struct
    column ``_quality``: ``STATISTICS``, base_failed, score and kept.  Null
    and empty texts have no words and fail the base rules.
    """
    from pyspark.sql.functions import arrow_udf

    forest = fit_forest(docs, labels)
    kinds = ", ".join(f"{s}: bigint" for s in STATISTICS)

    @arrow_udf(f"struct<{kinds}, base_failed: boolean, score: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [rule_statistics(part) for part in text_slices(texts)]
        found = np.concatenate(found) if found else np.zeros((0, len(STATISTICS)), np.int64)
        failed, score = base_failed(found), forest.score(features(found))
        return pa.StructArray.from_arrays([*map(pa.array, found.T.copy()), pa.array(failed), pa.array(score), pa.array(~failed & (score <= forest.threshold))],
                                          [*STATISTICS, "base_failed", "score", "kept"])

    return docs.withColumn("_quality", judge.asNondeterministic()("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of all documents."""
    judged = judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *(f"_quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")))
