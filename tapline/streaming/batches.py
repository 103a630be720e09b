"""Idempotent per-batch outputs and the runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from ..session import scratch_path

BATCH_COLUMN = "batch_id"


def batch_folder(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write one batch's partial result, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_folder(sink_dir, batch_id))


def read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table in ``folder``, empty if there is no such folder yet; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All partial results written so far (empty before the first batch)."""
    return read_or_empty(spark, sink_dir, f"{schema}, {BATCH_COLUMN} bigint")


class StreamJob:
    """Folders of one streaming job: its Spark checkpoint and its batch outputs.

    Reuse the same ``work_dir`` to resume a stopped job; a new one (the
    default, below ``spark.checkpoint.dir``) starts from the beginning.
    """

    def __init__(self, spark: SparkSession, name: str, work_dir: str | None = None):
        self.spark = spark
        self.name = name
        self.work_dir = (work_dir or scratch_path(spark, f"streams/{name}")).rstrip("/")
        self.checkpoint = f"{self.work_dir}/checkpoint"
        self.sink = f"{self.work_dir}/batches"
        self.compacted = f"{self.work_dir}/compacted"
        self.markers = f"{self.work_dir}/compacted_markers"

    def start(self, stream: DataFrame, per_batch: Callable[..., DataFrame], available_now: bool = True,
              processing_time: str | None = None, carry: str | None = None) -> StreamingQuery:
        """Start the stream; each micro-batch is reduced by ``per_batch`` and
        written idempotently under its batch id.

        With ``carry``, the schema of what is written, ``per_batch`` also gets
        the output of the batch before (empty for the first)."""
        sink = self.sink

        def handle(batch: DataFrame, batch_id: int) -> None:
            earlier = [] if carry is None else [read_or_empty(batch.sparkSession, batch_folder(sink, batch_id - 1), carry)]
            write_batch(per_batch(batch, *earlier), sink, batch_id)

        writer = (stream.writeStream.foreachBatch(handle)
                  .option("checkpointLocation", self.checkpoint).outputMode("append"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_to_end(self, stream: DataFrame, per_batch: Callable[..., DataFrame], carry: str | None = None) -> None:
        """Process everything the source holds now, in as many batches as its
        rate limit asks for, then stop."""
        # An empty marker table, so reading it before any compaction finds no rows.
        self.spark.createDataFrame([], "through bigint").write.mode("append").parquet(self.markers)
        q = self.start(stream, per_batch, available_now=True, carry=carry)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def batches(self, schema: str) -> DataFrame:
        return read_batches(self.spark, self.sink, schema)

    def compacted_through(self) -> int | None:
        """The last batch folded into a compaction, or None."""
        return read_or_empty(self.spark, self.markers, "through bigint").agg(F.max("through")).first()[0]

    def partials(self, schema: str, upto: int | None = None) -> DataFrame:
        """The partial results to merge: the latest compaction, if any, and
        every batch written after it (up to ``upto`` when given)."""
        batches = self.batches(schema)
        if upto is not None:
            batches = batches.where(F.col(BATCH_COLUMN) <= upto)
        through = self.compacted_through()
        if through is None:
            return batches.drop(BATCH_COLUMN)
        folded = self.spark.read.schema(schema).parquet(f"{self.compacted}/through={through}")
        return folded.unionByName(batches.where(F.col(BATCH_COLUMN) > through).drop(BATCH_COLUMN))

    def compact(self, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
        """Fold every partial result written so far into one table, so later
        reads merge that table and only the batches after it.

        Each compaction goes to a new folder named after its last batch; the
        marker that makes it visible is written only after the table, so a
        compaction that fails half way is never read.  Returns the last
        batch folded in.
        """
        last = self.batches(schema).agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None or last == self.compacted_through():
            return last
        merge(self.partials(schema, upto=last)).write.mode("overwrite").parquet(f"{self.compacted}/through={last}")
        self.spark.createDataFrame([(last,)], "through bigint").write.mode("append").parquet(self.markers)
        return last
