"""Stretches of a text that repeat with a period, such as looped output and copied tables.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, for its smallest such period, and which no neighbouring word extends.

1. Periods are searched by octave: from ``size`` to twice that, for ``size``
   8, 16, 32 and so on; the first octave takes the shorter ones too.  For
   each octave a text is cut into overlapping tiles of blocks of ``size`` words.
2. A tile is solved on its own.  A run of three periods or more holds a whole
   block that is equal to the words one period on.  From the boundaries of
   such blocks, Z-values (how far the words before and after stay equal to
   those one period on) give the interval.  Hashes of 1, 2, 4 ... words find both.
3. Intervals are fragments where a tile ends.  They are shuffled by document
   and period, and stitched where they overlap.
4. The same stretch with a multiple of its period is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.text_arrays import IN_WORD, find_words, mix, text_bytes, text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
FIRST_SIZE = 8
#: Words of a tile, or more where blocks are long: eight blocks at least.
TILE_WORDS = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_KEY = ["doc_id", "text_key"]
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _reach(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """Z-values: how many words from ``at`` on (or before it) equal those ``period`` on, ``room`` and one less than a block at most."""
    reached = np.zeros(len(at), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        step, level = 1 << k, levels[k]
        more = reached + step <= room
        begin = np.where(more, at - reached - step if back else at + reached, 0)
        reached += step * (more & (level[begin] == level[np.where(more, begin + period, 0)]))
    return reached


def solve_tile(words: np.ndarray, text: np.ndarray, offsets: np.ndarray, size: int, first: int, stop: int) -> np.ndarray:
    """Intervals that start or end with a block between ``first`` and ``stop``.

    ``words`` are hashes, ``text`` says which text each belongs to and
    ``offsets`` where the texts begin.  A row holds text, period, the first
    and last (exclusive) place in the text at which a word equals the one a
    period on, and whether the tile may have cut the interval.  Uncut ones
    that are too short for a run are left out.
    """
    left, right = max(0, first - size), min(len(words), stop + 3 * size)
    levels, text = [words[left:right]], text[left:right]
    while 1 << len(levels) <= size:
        half, short = 1 << len(levels) - 1, levels[-1]
        levels.append(mix(short[:-half] * _BASE + short[half:]) if len(short) > half else short[:0])
    whole, blocks = levels[-1], np.arange(first, stop, size) - left
    blocks = blocks[blocks < len(whole)]
    found = []
    for shortest in (0, size) if size == FIRST_SIZE else (size,):
        ahead = np.zeros(len(blocks) * size, np.uint64)
        there = whole[blocks[0] + shortest:][:len(ahead)] if len(blocks) else ahead
        ahead[:len(there)] = there
        block, further = np.nonzero(ahead.reshape(-1, size) == whole[blocks][:, None])
        found.append(np.stack([blocks[block], further + shortest]))
    at, period = np.concatenate(found, 1)
    real = (period > 0) & (at + period < len(whole))
    at, period = at[real], period[real]
    real = text[at] == text[at + period + size - 1]
    at, period = at[real], period[real]
    if not len(at):
        return np.zeros((0, 5), np.int64)

    # Blocks that follow each other with one period belong to one interval.
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    opens = np.ones(len(at), bool)
    opens[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + size) | (text[at[1:]] != text[at[:-1]])
    head, tail, period = at[opens], at[np.append(opens[1:], True)] + size, period[opens]
    owner = text[head]
    begin, end = offsets[owner] - left, offsets[owner + 1] - left
    before = _reach(levels, head, period, np.minimum(head, head - begin), True)
    after = _reach(levels, tail, period, np.minimum(len(text), end) - period - tail, False)
    length = tail + after - head + before
    cut = (head == blocks[0]) & (before == size - 1) | (tail == blocks[-1] + size) & (after == size - 1)
    keep = cut | (length >= np.maximum(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period))
    return np.stack([owner, period, head - before - begin, tail + after - begin, cut], 1)[keep]


def matching_intervals(texts: pa.Array, tile_words: int = TILE_WORDS) -> np.ndarray:
    """text, period, start and stop of the intervals of all tiles; of whole ones that cover the same words, that of the smallest period."""
    data, offsets = text_bytes(texts)
    found = find_words(data, offsets)
    counts, out, size = np.diff(found.offsets), [np.zeros((0, 5), np.int64)], FIRST_SIZE
    while True:
        long = np.flatnonzero(counts >= max(LEAST_WORDS, LEAST_PERIODS * size))
        if not len(long):
            break
        chosen = np.isin(found.text, long)
        words, text = found.hash[chosen], np.repeat(np.arange(len(long)), counts[long])
        starts, width = np.concatenate([[0], np.cumsum(counts[long])]), max(tile_words // size, 8) * size
        for first in range(0, len(words), width):
            tile = solve_tile(words, text, starts, size, first, min(first + width, len(words)))
            tile[:, 0] = long[tile[:, 0]]
            out.append(tile)
        size *= 2
    text, period, start, stop, cut = found = np.concatenate(out).T
    order = np.lexsort((period, stop + period, start, text, cut))
    same = np.stack([text, start, stop + period])[:, order]
    again = np.zeros(len(order), bool)
    again[1:] = (same[:, 1:] == same[:, :-1]).all(0) & (cut[order[1:]] == 0)
    return found[:4, order[~again]].T


def find_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """doc_id, text_key (hash of the text) and runs, by start and period, for the texts of ``docs`` (doc_id, text) that have any.

    Only runs of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods
    count.  Starts are word numbers from 0.  The words of a text take
    about 8 bytes times the logarithm of their number in memory.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(2)):
                text, period, start, stop = matching_intervals(texts, tile_words).T
                keys = [batch.column(k).take(pa.array(text + done)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c) for c in (period, start, stop))], [*_KEY, "period", "start", "stop"])
                done += len(texts)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    fragments = texts.mapInArrow(of, "doc_id bigint, text_key bigint, period bigint, start bigint, stop bigint")
    one_period = Window.partitionBy(*_KEY, "period").orderBy("start", "stop")
    opens = F.coalesce(F.col("start") > F.max("stop").over(one_period.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stitched = fragments.withColumn("opens", opens).withColumn("run", F.sum(F.col("opens").cast("int")).over(one_period))
    stitched = stitched.groupBy(*_KEY, "period", "run").agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("end"))
    long = F.col("end") - F.col("start") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))
    runs = stitched.where(long).groupBy(*_KEY, "start", "end").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return runs.groupBy(*_KEY).agg(F.array_sort(F.collect_list(run)).alias("runs"))


def without_repeats(text: str | None, runs: list[dict] | None) -> str:
    """The words of a text joined by spaces, without those after the first period of a run."""
    words = _words(text or "")
    if not runs:
        return " ".join(words)
    drop = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        drop[run["start"] + run["period"]] += 1
        drop[run["start"] + run["length"]] -= 1
    return " ".join([word for word, dropped in zip(words, np.cumsum(drop).tolist()) if not dropped])


_SPACES = str.maketrans({chr(k): " " for k in np.flatnonzero(~IN_WORD).tolist()})


def _words(text: str) -> list[str]:
    return [word for word in text.translate(_SPACES).split(" ") if word]


def collapse_repeats(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with ``_runs``, the runs of each text, and ``_collapsed``, its words without what they repeat.

    Null and empty texts have no runs and an empty collapsed text.  Rows may repeat.
    """
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("string")
    def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(map(without_repeats, texts.to_pylist(), runs.to_pylist()), pa.string())

    runs = find_runs(docs, tile_words).toDF("_doc_id", "_text_key", "_found")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    found = docs.join(runs, same, "left").drop("_doc_id", "_text_key")
    return found.withColumns({"_runs": F.coalesce("_found", F.array().cast(_RUNS)), "_collapsed": collapsed("text", "_found")}).drop("_found")
