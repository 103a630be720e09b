"""Row provenance as ordinary DataFrame columns and joins.

A source is made traceable by carrying its row identity (``rec_id`` or
another unique key the table promises) in a ``_prov_<source>`` column.
Spark prunes the column when nothing downstream reads it, so capture that
is switched off costs nothing.  A trace is then a projection of those
columns (the *links*), their distinct ``(source, row_id)`` pairs, and a
left-semi join back to the source, which returns each contributing input
row once, whole and by identity: identical lines with different ids stay
separate rows.

For a tap that is a per-row function of one source (a filter, a map or a
fan-out that happens before any shuffle) the same answer comes without a
join: re-apply the tap's row predicate to the source (``replay_trace``).
The two are interchangeable; the tests check that they agree.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = "_prov_"


def prov_col(source: str) -> str:
    return PREFIX + source


def with_provenance(df: DataFrame, source: str, id_col: str = "rec_id",
                    enabled: bool = True) -> DataFrame:
    """Make the rows of ``df`` traceable as rows of ``source``.

    ``id_col`` must identify input rows (the tables here promise a unique,
    never-null ``rec_id``).  With ``enabled=False`` nothing is added.
    """
    if not enabled:
        return df
    return df.withColumn(prov_col(source), F.col(id_col).cast("long"))


def provenance_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(PREFIX)]


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith(PREFIX)]


def lineage_links(df: DataFrame, key_cols: Iterable[str] = ()) -> DataFrame:
    """The link table ``(keys..., source, row_id)`` of a traced DataFrame.

    One row per output row and source it carries an id for; rows whose id
    for a source is null (e.g. the missing side of an outer join) give no
    link for it.
    """
    keys = list(key_cols)
    sources = provenance_columns(df)
    if not sources:
        raise ValueError("DataFrame carries no provenance columns")
    pairs = F.array(*[F.struct(F.lit(c[len(PREFIX):]).alias("source"),
                               F.col(c).alias("row_id")) for c in sources])
    return (df.select(*keys, F.explode(pairs).alias("_link"))
              .select(*keys, "_link.source", "_link.row_id")
              .where(F.col("row_id").isNotNull()))


def trace_through(links: DataFrame, jobs: dict[str, DataFrame], keys: Iterable[str] = ()) -> DataFrame:
    """Follow links whose source is another job's result back to raw rows.

    ``links`` holds the columns ``keys``, source and row_key.  ``jobs`` gives,
    for each source that is a job, its own links: result_key, source and
    row_key, which may lead to further jobs.  Keys are text and may be null.
    Returns keys, source and row_key of raw rows, each once per key however
    many ways lead to it.  Each level is one join, and there are as many levels
    as jobs built on one another.
    """
    columns = [*keys, "source", "row_key"]
    known, links = list(jobs), links.select(*columns)
    if not jobs:
        return links.distinct()
    behind = reduce(DataFrame.union, (own.select(F.lit(job).alias("_job"), F.col("result_key").alias("_key"), F.col("source").alias("_source"),
                                                 F.col("row_key").alias("_row_key")) for job, own in jobs.items()))
    for _ in known:
        derived = F.col("source").isin(known)
        # Several ways to one intermediate result are followed once.
        same = (F.col("source") == F.col("_job")) & F.col("row_key").eqNullSafe(F.col("_key"))
        further = links.where(derived).distinct().join(behind, same).select(*keys, F.col("_source").alias("source"), F.col("_row_key").alias("row_key"))
        links = links.where(~derived).union(further)
    return links.where(~F.col("source").isin(known)).distinct()


def trace_back(links: DataFrame) -> DataFrame:
    """All contributing input records, each ``(source, row_id)`` once."""
    return links.select("source", "row_id").distinct()


def source_rows(source_df: DataFrame, links: DataFrame, source: str,
                id_col: str = "rec_id") -> DataFrame:
    """Resolve traced ids to the whole rows of ``source_df``, each once.

    A left-semi join never multiplies rows, so ids that appear in several
    links still return their row once.  AQE broadcasts the id side when its
    runtime size is under the broadcast threshold and shuffles otherwise.
    """
    ids = links.where(F.col("source") == source).select(F.col("row_id").alias(id_col))
    return source_df.join(ids, on=id_col, how="left_semi")


def replay_trace(source_df: DataFrame, keep: Column) -> DataFrame:
    """Trace of a narrow tap: the source rows for which the tap's per-row
    predicate holds, whole and each once, with no shuffle."""
    return source_df.where(keep)


def rows_with_id(df: DataFrame, position: str | None = None) -> DataFrame:
    """Output rows with their ids: data columns, then the position within the
    input row after a fan-out, then the provenance columns."""
    data = [c for c in data_columns(df) if c != position]
    return df.select(*data, *([position] if position else []), *provenance_columns(df))
