"""Gapless ranks in groups of any size, without a group ever meeting in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts a group is split into.
PARTS = 256


def with_slot(df: DataFrame, group: Sequence[str], spread: str | Column, order: Sequence[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: each row's place in its group, from 0 without gaps.

    The hash of ``spread`` deals a group's rows over ``parts`` parts.  Parts
    are counted first; a row's place is the count of the parts before its own
    plus its place there by ``order``.  Rows equal in ``order`` get places in
    any order.  Groups may be null.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(F.lit(name), spread), F.lit(parts)))
    keys = [*group, "_part"]
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    starts = starts.select(*(F.col(k).alias(f"_of_{k}") for k in keys), "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return df.withColumn("_place", place).join(starts, same).withColumn(name, F.col("_before") + F.col("_place")).drop(*starts.columns, "_place", "_part")
