"""Results kept in the cluster's shared checkpoint folder, so a later step reads them instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapline.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
