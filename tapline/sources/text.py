"""Text inputs and outputs: lines with stable ids, positional parsing, and
the nested-pair text form of saved outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions._util import as_col
from ..functions.text import split_fields


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder of text files, one row per line, with stable ids.

    Returns ``(rec_id, file, line_no, value)``: ``line_no`` is the 0-based
    line number within its file and ``rec_id`` numbers all lines, file after
    file in path order.  Ids depend only on the files, never on how the read
    is split, so a trace taken today resolves to the same lines tomorrow.

    Lines are numbered within each split in scan order; a small table of
    per-split counts (one row per split, not per line) turns that into
    file-wide and then global numbers.  Identical lines keep separate ids.
    Store the result when the ids are used more than once: numbering costs a
    second pass over the splits.  The number of splits follows the session's
    ``spark.sql.files.maxPartitionBytes`` and ``spark.sql.files.minPartitionNum``.
    """
    raw = spark.read.text(path)
    lines = raw.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Within one task the generated ids rise in scan order, and a split is
    # never divided between tasks, so the offset from the split's smallest
    # id is the line's position in the split.
    blocks = lines.groupBy("file", "block").agg(F.min("_mid").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    files = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file", "block", "_first",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file_off"),
        F.coalesce(F.sum("_n").over(files), F.lit(0)).alias("_global_off"),
    )
    # One row per split: AQE broadcasts it when its measured size is under the
    # broadcast threshold and joins by shuffle otherwise.  It is not cached, so
    # a later scan with other split settings never reuses stale offsets.
    out = lines.join(blocks, ["file", "block"], "inner")
    pos = F.col("_mid") - F.col("_first")
    return out.select((F.col("_global_off") + pos).alias("rec_id"), "file",
                      (F.col("_file_off") + pos).alias("line_no"), "value")


def parse_delimited(lines: DataFrame, schema: Sequence[tuple[str, str]], line_col: str = "value",
                    sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Turn delimited lines into typed columns by position.

    ``schema`` lists ``(name, spark_type)`` in field order.  Trailing empty
    fields are dropped and extra fields ignored; a missing field or a value
    that does not cast gives null (``try_cast``), so callers decide whether a
    row is bad instead of the job failing.  ``keep`` carries other columns.
    """
    fields = split_fields(F.col(line_col), sep)
    cols = [F.get(fields, i).try_cast(t).alias(name) for i, (name, t) in enumerate(schema)]
    return lines.select(*keep, *cols)


def pair_text(*parts) -> Column:
    """Format a row as nested pairs, e.g. ``pair_text('k', ('a', 'b'))`` gives
    ``(k,(a,b))``.  A single value is written bare; nulls as ``null``."""

    def fmt(p) -> Column:
        if isinstance(p, tuple):
            inner = [fmt(x) for x in p]
            pieces = [F.lit("(")]
            for i, c in enumerate(inner):
                if i:
                    pieces.append(F.lit(","))
                pieces.append(c)
            pieces.append(F.lit(")"))
            return F.concat(*pieces)
        return F.coalesce(as_col(p).cast("string"), F.lit("null"))

    return fmt(parts[0]) if len(parts) == 1 else fmt(tuple(parts))


def write_text(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row, one file per partition, replacing ``path``."""
    df.select(as_col(line).alias("value")).write.mode("overwrite").text(path)
