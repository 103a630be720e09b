"""Token-id files: every document compressed on its own, with a shared dictionary and an offset index.

A token file is a folder with two Parquet tables, so any store that Spark
reaches can hold it:

``dictionary``  one row: the zstandard dictionary, its SHA-256, and the integer type of the ids.
``blocks``      runs of consecutive documents.  ``payload`` holds one zstandard frame per document,
                ``ends`` says where each frame ends in it, ``tokens`` how many ids it has, and
                ``first_token`` how many ids of the same part lie before the block.

Blocks lie in ascending order of document id.  One document is read by
finding its block, cutting its frame out by the offsets and decompressing
that frame alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.text_arrays import text_slices
from tapline.llm.tokens import encoder, tokenizer_path
from tapline.session import scratch_path
from tapline.sources.tables import read_table

#: Documents whose ids train the dictionary, chosen by the hash of their id; and the dictionary's size.
SAMPLE_DOCUMENTS = 500
DICTIONARY_BYTES = 64 << 10
#: A block ends with the document that takes its payload past this size.
BLOCK_BYTES = 1 << 20
END_OF_DOCUMENT = 0

_BLOCKS = ("part int, block int, first_token bigint, doc_ids array<bigint>, tokens array<int>, ends array<int>, "
           "payload binary, dictionary string")


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for serialized id arrays; too little data to train on is used as it is."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@cache
def _codecs(dictionary: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=1, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def _dictionary_sample(docs: DataFrame, tokenizer: str, kind: str) -> list[bytes]:
    ids_first = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    chosen = docs.join(F.broadcast(ids_first), "doc_id", "left_semi").limit(SAMPLE_DOCUMENTS).select("text")

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = encoder(tokenizer).encode(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([np.frombuffer(x, "<u4").astype(kind).tobytes() for x in found], pa.binary())], ["ids"])

    return [bytes(r.ids) for r in chosen.mapInArrow(ids, "ids binary").collect()]


def write_token_file(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids to ``path``.

    Each document ends with id 0; a null or empty text is that id alone.
    Documents go by ascending doc_id (nulls first) and, where ids repeat, by
    the hash of their text.
    """
    tokenizer = tokenizer or tokenizer_path()
    docs = docs.select("doc_id", "text")
    kind = "<u2" if encoder(tokenizer).vocabulary <= 1 << 16 else "<u4"
    dictionary = train_dictionary(_dictionary_sample(docs, tokenizer, kind))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(digest, bytearray(dictionary), kind)], "sha256 string, dictionary binary, ids string") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int32())),
                            ("ends", pa.list_(pa.int32())), ("payload", pa.binary()), ("dictionary", pa.string())])
        part, block, before = TaskContext.get().partitionId(), 0, 0
        compress = _codecs(dictionary)[0].compress
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        doc_ids, tokens, frames, size = [], [], [], 0

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip((part, block, before, doc_ids, tokens, np.cumsum([len(x) for x in frames]),
                                                        b"".join(frames), digest), schema)], schema=schema)

        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                for doc_id, ids in zip(batch.column(0).slice(done, len(texts)).to_pylist(), encoder(tokenizer).encode(texts.to_pylist())):
                    ids = np.frombuffer(ids + end, "<u4").astype(kind)
                    doc_ids.append(doc_id)
                    tokens.append(len(ids))
                    frames.append(compress(ids.tobytes()))
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield row()
                        block, before = block + 1, before + sum(tokens)
                        doc_ids, tokens, frames, size = [], [], [], 0
                done += len(texts)
        if doc_ids:
            yield row()

    order = [F.col("doc_id").asc(), F.xxhash64("text").asc()]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, _BLOCKS) \
        .write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a token file: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers).

    ``start`` counts the ids of all documents before.  With ``doc_ids``, only
    the frames of those documents are decompressed.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    shared = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest, kind = bytes(shared.dictionary), shared.sha256, shared.ids
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted))) if wanted else F.lit(False))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = _codecs(dictionary)[1].decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError("a block was written with another dictionary")
                payload, begin, start, out = row["payload"], 0, row["first_token"] + row["part_start"], []
                for doc_id, n, end in zip(row["doc_ids"], row["tokens"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(decompress(payload[begin:end]), kind).astype("<u4")
                        out.append((doc_id, start, n, ids.tobytes()))
                    begin, start = end, start + n
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    list(zip(*out)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "n_tokens", "ids"])

    # One row per part file: the ids of the parts before it.
    every = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    parts = every.groupBy("part").agg(F.sum(F.expr("aggregate(tokens, 0L, (s, n) -> s + n)")).alias("ids")).selectExpr(
        "part", "sum(ids) over (order by part rows between unbounded preceding and current row) - ids as part_start")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file, read it back, and list each document's place, length and checksum."""
    path = scratch_path(spark, "token-file")
    write_token_file(read_table(spark, data_dir, "documents"), path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
