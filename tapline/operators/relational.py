"""Join, aggregation and top-k shapes used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_two_roles(facts: DataFrame, lookup: DataFrame, lookup_key: str, roles: dict[str, str],
                   fact_id: str, fact_cols: Sequence[str], lookup_cols: Sequence[str]) -> DataFrame:
    """Look ``lookup`` up once per role and pair the legs on the fact id.

    ``roles`` maps a prefix to the fact column holding that role's key, e.g.
    ``{"dep": "dep_airport", "arr": "arr_airport"}``.  Each leg is an inner
    equi-join, so a key on several lookup lines multiplies legs and a
    missing key gives none; legs are then paired on ``fact_id``, so facts
    that share an id also pair with each other (bag semantics throughout).
    Each leg keeps ``fact_cols`` and ``lookup_cols`` prefixed with its role,
    plus the role's key column under its own name.  A small lookup side is
    broadcast by AQE once its size is measured.
    """
    legs = []
    for role, key in roles.items():
        f = facts.where(F.col(fact_id).isNotNull()).select(fact_id, key, *fact_cols)
        side = lookup.select(*[F.col(c).alias(f"_l_{c}") for c in {lookup_key, *lookup_cols}])
        leg = f.join(side, f[key] == side[f"_l_{lookup_key}"], "inner")
        legs.append(leg.select(fact_id, key, *[F.col(c).alias(f"{role}_{c}") for c in fact_cols],
                               *[F.col(f"_l_{c}").alias(f"{role}_{c}") for c in lookup_cols]))
    first, second = legs
    return first.join(second, fact_id, "inner")


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str],
                  payload: Sequence[str], before_id: str, after_id: str) -> DataFrame:
    """Pair two snapshots on a composite key and keep pairs whose payload differs.

    Repeated keys pair every before row with every after row.  Added and
    removed keys are not reported.  Returns the keys, both row ids and the
    *after* payload.
    """
    b = before.select(*keys, F.col(before_id).alias("before_rec_id"),
                      F.struct(*payload).alias("_old"))
    a = after.select(*keys, F.col(after_id).alias("after_rec_id"),
                     *payload, F.struct(*payload).alias("_new"))
    return (b.join(a, list(keys), "inner")
             .where(~F.col("_old").eqNullSafe(F.col("_new")))
             .drop("_old", "_new"))


def concat_in_order(value: str, order: str, lead: str = ",", sep: str = ",") -> Column:
    """Aggregate: the group's values joined by ``sep`` in ``order`` order, with
    a leading ``lead``; duplicates are kept and a null value adds an empty item.

    The list is the output itself, so it is gathered only for groups that
    are reported (filter the groups on cheap aggregates first).
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return F.concat(F.lit(lead), F.array_join(F.transform(items, lambda s: F.coalesce(s["v"], F.lit(""))), sep))


def first_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows in a total order (planned as TakeOrderedAndProject,
    which keeps only ``k`` rows per task and never sorts the whole input)."""
    return df.orderBy(*order).limit(k)


def top_k_all_or_none(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows in a total order, or no rows when fewer than ``k`` exist.

    The count that guards the result runs over the at most ``k`` kept rows.
    """
    top = first_k(df, k, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return top.withColumn("_n", n).where(F.col("_n") == k).drop("_n")


def with_columns_once(df: DataFrame, keep: Sequence[str], columns: dict[str, Column]) -> DataFrame:
    """Add expensive derived columns so they are computed once per row.

    A filter on a derived column is pushed below the projection that makes
    it, with the expression copied into every reference, so a parse that a
    filter and a projection both read would run several times per row.
    Here the columns are built together in one projection (where common
    subexpressions are shared) and unpacked by a one-row generator, which
    filters cannot be pushed through.  Returns ``keep`` plus the new columns.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()]).alias("_once")
    return df.select(*keep, packed).select(*keep, F.inline(F.array(F.col("_once"))))


SALTS = 16


def salted_join(df: DataFrame, keys: DataFrame, key: str, row_id: str, how: str, salts: int = SALTS) -> DataFrame:
    """A left-semi or left-anti join of ``df`` with ``keys``, with each key's rows split in ``salts`` parts by ``row_id``.

    A key that holds much of ``df`` then does not meet in one partition.
    ``keys`` (one column, a row for each) is repeated once per part, so it
    should be the smaller side by more than that.
    """
    repeated = keys.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    parted = df.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(salts)).cast("int"))
    return parted.join(repeated, [key, "_salt"], how).drop("_salt")


def salted_semi_join(df: DataFrame, keys: DataFrame, key: str, row_id: str, salts: int = SALTS) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``."""
    return salted_join(df, keys, key, row_id, "left_semi", salts)


def repeated_rows(df: DataFrame, row_id: str, first: str) -> DataFrame:
    """The rows of ``df`` that agree with a row of lower ``row_id`` in all other columns, with the lowest such id as ``first``.

    Nulls equal nulls.  Only values found more than once are joined back.
    """
    others = [c for c in df.columns if c != row_id]
    firsts = df.groupBy(*others).agg(F.min(row_id).alias(first), F.max(row_id).alias("_last")).where(F.col(first) < F.col("_last"))
    firsts = firsts.select(*(F.col(c).alias(f"_of_{c}") for c in others), first)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in others]
    return df.join(firsts, same).where(F.col(row_id) > F.col(first)).select(*df.columns, first)
