"""Toxicity by logistic regression over hashed words, word pairs and skip-grams, trained with FTRL-proximal.

Every coordinate has a learning rate of its own, and an L1 penalty keeps
most weights at exactly zero, so only the few others travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.text_arrays import LOWER, find_words, mix, text_bytes, text_slices
from tapline.sources.tables import read_table

#: Labelled rows to learn from, chosen by the hash of their id.
LABELLED_ROWS = 12_000
BUCKETS = 1 << 20
PASSES = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.1
#: A bucket counts once this many of the labelled texts have it.
LEAST_TEXTS = 5
TOXIC_FROM = 0.7

# Letters of any language and digits make up words; ASCII marks part them.
_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(33, 128) if not chr(b).isalnum()]] = 32


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, every pair of neighbours and every pair with one word between."""
    data, offsets = text_bytes(texts)
    words = find_words(_PLAIN[data], offsets)
    grams, owner = [words.hash], [words.text]
    for gap in (1, 2):
        near = words.text[gap:] == words.text[:-gap]
        grams.append(mix(words.hash[:-gap][near] * np.uint64(2 * gap + 1) + words.hash[gap:][near]))
        owner.append(words.text[gap:][near])
    return (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owner)


def train(rows: list[np.ndarray], marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over ``rows`` (distinct buckets of each text) and their 0/1 ``marks``.

    Returns the buckets with a weight, the weights and the intercept.  The
    last bucket is the intercept's.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = np.full(BUCKETS + 1, L1)
    penalty[-1] = 0

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0.0, (np.sign(z[at]) * penalty[at] - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    rng = np.random.default_rng(11)
    for _ in range(PASSES):
        for k in rng.permutation(len(rows)):
            at = np.append(rows[k], BUCKETS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - marks[k]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    every = weights(np.arange(BUCKETS + 1))
    used = np.flatnonzero(every[:-1])
    return used, every[used], float(every[-1])


def best_cut(sums: np.ndarray, marks: np.ndarray) -> float | None:
    """The sum of weights from which a text best counts as toxic, a wrongly accused text weighing as much as ten missed ones.

    None if one of the two kinds is missing.
    """
    toxic, clean = np.sort(sums[marks == 1]), np.sort(sums[marks == 0])
    if not len(toxic) or not len(clean):
        return None
    caught = 1 - np.arange(len(toxic)) / len(toxic)
    accused = 1 - np.searchsorted(clean, toxic) / len(clean)
    at = toxic[np.argmax(caught - 10 * accused)]
    below = sums[sums < at]
    return float((at + below.max()) / 2) if len(below) else float(at)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from at most ``rows`` rows of ``labels`` (doc_id, toxic 0 or 1); without labels every score is a half.

    A fifth of them is kept back from training to place the cut that ``TOXIC_FROM`` stands for.
    """
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                grams, owner = hashed_grams(texts)
                own = np.unique(owner * BUCKETS + grams)
                ends = np.searchsorted(own // BUCKETS, np.arange(1, len(texts)))
                lists = [x.astype("<u4").tobytes() for x in np.split(own % BUCKETS, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), batch.column(2).slice(done, len(texts)).cast(pa.int64()), pa.array(lists, pa.binary())],
                                                 ["doc_id", "toxic", "buckets"])
                done += len(texts)

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(buckets, "doc_id bigint, toxic bigint, buckets binary").toArrow()
    # Views into the table: what the rows hold is never copied as a whole.
    every = [np.frombuffer(b.as_buffer(), "<u4") for b in found["buckets"]]
    order = sorted(zip(found["doc_id"].to_pylist(), found["toxic"].to_pylist(), map(crc32, every), range(len(every))))
    texts = np.zeros(BUCKETS, np.int32)
    for x in every:
        texts[x] += 1
    common = texts >= LEAST_TEXTS
    own, marks = [every[k][common[every[k]]] for *_, k in order], np.array([toxic for _, toxic, *_ in order], float)
    del found, every
    kept_back = np.arange(len(own)) % 5 == 0
    used, weights, _ = model = train([x for x, back in zip(own, kept_back) if not back], marks[~kept_back])
    table = np.zeros(BUCKETS)
    table[used] = weights
    cut = best_cut(np.array([table[x].sum() for x, back in zip(own, kept_back) if back]), marks[kept_back])
    return model if cut is None else (used, weights, float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)) - cut))


def toxicity_score(model: tuple[np.ndarray, np.ndarray, float], text: str | Column) -> Column:
    """Between 0 and 1; higher is likelier toxic.  Null and empty texts get the score of a text without features."""
    from pyspark.sql.functions import arrow_udf

    used, weights, intercept = model

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS)
        table[used] = weights
        found = []
        for part in text_slices(texts):
            grams, owner = hashed_grams(part)
            weighty = table[grams] != 0
            own = np.unique(owner[weighty] * BUCKETS + grams[weighty])
            found.append(np.bincount(own // BUCKETS, table[own % BUCKETS], minlength=len(part)))
        total = np.concatenate(found) if found else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(total + intercept, -35, 35))))

    return score.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.withColumn("score", toxicity_score(model, "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
