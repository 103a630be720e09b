"""Arithmetic column expressions: truncating quotients, compounding and
Collatz lengths.  All run as native expressions (higher-order functions
included), never as Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col


def quotient(a, b) -> Column:
    """Integer division truncated toward zero, as a 64-bit value (SQL ``div``).

    Callers drop rows with a zero divisor first; under ANSI mode a zero
    divisor that reaches this expression fails the job.
    """
    return F.call_function("div", as_col(a).cast("long"), as_col(b).cast("long"))


def compound(principal, rate, years, max_years: int = 30) -> Column:
    """Multiply ``principal`` by ``1 + rate`` ``min(years, max_years)`` times.

    The factor and every intermediate product are rounded to 32-bit float,
    which is what makes e.g. 9947 at 0.68 for 40 years come to 5.7144062E10
    (a closed-form ``pow`` gives other digits).  Zero or negative years
    leave the principal unchanged.
    """
    factor = (F.lit(1.0).cast("float") + as_col(rate).cast("float")).cast("float")
    steps = F.greatest(F.lit(0), F.least(as_col(years), F.lit(max_years)))
    return F.aggregate(F.array_repeat(F.lit(0), steps), as_col(principal).cast("float"),
                       lambda acc, _: (acc * factor).cast("float"))


def collatz_length(n, cap: int = 30) -> Column:
    """Number of Collatz terms from ``n`` down to the first 1, both included,
    counted up to ``cap``; 0 when ``n <= 0``.  1 gives 1, 6 gives 9, 27 gives 30.

    Computed in 64 bits, so no intermediate term wraps around.
    """
    start = F.struct(as_col(n).cast("long").alias("v"), F.lit(1).alias("d"))

    def step(acc, _):
        v, d = acc["v"], acc["d"]
        done = v == 1
        nxt = F.when(v % 2 == 0, F.call_function("div", v, F.lit(2).cast("long"))).otherwise(v * 3 + 1)
        return F.struct(F.when(done, v).otherwise(nxt).alias("v"),
                        F.when(done, d).otherwise(d + 1).alias("d"))

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(cap - 1)), start, step, lambda acc: acc["d"])
    return F.when(as_col(n) <= 0, F.lit(0)).otherwise(walked)
