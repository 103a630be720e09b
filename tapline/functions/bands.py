"""Labelling rows by the first matching range (age bands, travel modes, grades)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col


def age_band(age, open_top: bool = False) -> Column:
    """Age band label: below 20 '0-19' (negatives included), 20-39 '20-39',
    40-65 '40-65', 66-100 '>65' and above 100 '>100'.  With ``open_top``
    '>65' has no upper end.  A null age gives null, never a label."""
    a = as_col(age)
    top = F.lit(">65") if open_top else F.when(a <= 100, F.lit(">65")).otherwise(F.lit(">100"))
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < 20, F.lit("0-19"))
            .when(a < 40, F.lit("20-39"))
            .when(a <= 65, F.lit("40-65"))
            .otherwise(top))


def travel_mode(speed) -> Column:
    """'car' above 40, 'public' above 15, else 'onfoot'; null stays null."""
    s = as_col(speed)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > 40, F.lit("car"))
            .when(s > 15, F.lit("public"))
            .otherwise(F.lit("onfoot")))


def grade_label(course, score, pass_above: int = 40) -> Column:
    """'<course> Pass' when the score is above ``pass_above``, else '<course> Fail'."""
    outcome = F.when(as_col(score) > pass_above, F.lit(" Pass")).otherwise(F.lit(" Fail"))
    return F.concat(as_col(course), outcome)
