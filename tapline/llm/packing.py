"""Packing documents into training sequences of a fixed length with minimum slack.

A document longer than a sequence is cut: its full pieces are sequences of
their own and the rest is packed.  Rests are packed some thousands at a time,
where they are read, so nothing is shuffled.  Each sequence starts with the
longest rest left; a subset-sum over a bitset of reachable lengths then picks
the rests that fill it closest to capacity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.subset_sum import best_subset
from tapline.llm.text_arrays import text_slices
from tapline.llm.tokens import encoder, tokenizer_path
from tapline.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Rests packed together: more leave less padding and take more memory (at most a sequence each).
RESTS_TOGETHER = 8192

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def closest_fill(left: Counter, capacity: int) -> Counter:
    """How many rests of each length fill a sequence best, the longest one included."""
    first = Counter({max(left): 1})
    return first + best_subset(left - first, capacity - max(left))


def fill_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    """Distribute rests (by position in ``lengths``) over sequences of at most ``capacity``."""
    places: dict[int, list[int]] = {}
    for place in range(len(lengths) - 1, -1, -1):
        places.setdefault(lengths[place], []).append(place)
    left, sequences = Counter(lengths), []
    while left:
        chosen = closest_fill(left, capacity)
        for _ in range(min(left[n] // k for n, k in chosen.items())):
            sequences.append([places[n].pop() for n, k in chosen.items() for _ in range(k)])
        left = Counter({n: len(p) for n, p in places.items() if p})
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every whole text of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, its first token there, its
    length, the document's token count, the sequence and the offset it has in
    it, and the token ids (little-endian unsigned 32-bit integers).  Every
    document ends with id 0, which is all that a null or empty text has.
    Repeated rows are packed each on its own.
    """
    tokenizer = tokenizer or tokenizer_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 33
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        ready, rests = [], []

        def packed():
            nonlocal next_sequence
            for members in fill_sequences([r[2] for r in rests], capacity):
                offset = 0
                for doc_id, start, length, total, ids in (rests[m] for m in members):
                    ready.append((doc_id, start, length, total, next_sequence, offset, ids))
                    offset += length
                next_sequence += 1
            rests.clear()

        def rows():
            columns = list(zip(*ready)) or [[]] * 7
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                for doc_id, ids in zip(batch.column(0).slice(done, len(texts)).to_pylist(), encoder(tokenizer).encode(texts.to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        length = min(capacity, total - start)
                        piece = ids[4 * start:4 * (start + length)]
                        if length == capacity:
                            ready.append((doc_id, start, length, total, next_sequence, 0, piece))
                            next_sequence += 1
                        else:
                            rests.append((doc_id, start, length, total, piece))
                done += len(texts)
                if len(rests) >= RESTS_TOGETHER:
                    packed()
                yield rows()
        packed()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
