"""Typed reading of the small delimited data sets kept as raw lines, with
the lines that do not fit their schema set apart.

Rules for every data set: a line is split on commas with trailing empty
fields dropped, and fields beyond the schema are ignored.  A number field is
trimmed of spaces and control characters (so ``7, 8`` and a trailing CR
are fine) and must then be an optional sign and digits that fit an int.
A line with fewer fields than its schema, or with a bad number, is bad.
Salary lines are a single amount (see ``parse_amount``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_amount, parse_int_field, split_fields
from ..operators.relational import with_columns_once

# Field layout of each data set: (name, kind) in line order, kind "int" or "text".
DATASET_FIELDS: dict[str, list[tuple[str, str]]] = {
    "points": [("x", "int"), ("y", "int"), ("r", "int")],
    "series": [("tag", "text"), ("n", "int")],
    "grades": [("course", "text"), ("score", "int")],
    "ratings": [("movie", "text"), ("rating", "int")],
}
SALARIES = "salaries"


def _typed_fields(dataset: str, line: Column) -> tuple[list[Column], Column]:
    """Typed field columns of ``dataset`` and a column that is true for good lines."""
    if dataset == SALARIES:
        amount = parse_amount(line)
        return [amount.alias("amount")], amount.isNotNull()
    spec = DATASET_FIELDS[dataset]
    fields = split_fields(line, ",")
    cols, good = [], F.size(fields) >= len(spec)
    for i, (name, kind) in enumerate(spec):
        raw = F.get(fields, i)
        if kind == "int":
            value = parse_int_field(raw)
            good = good & value.isNotNull()
        else:
            value = raw
        cols.append(value.alias(name))
    return cols, F.coalesce(good, F.lit(False))


def parsed(raw_lines: DataFrame, dataset: str) -> DataFrame:
    """The good lines of ``dataset`` with their typed fields next to the raw
    columns: ``rec_id, dataset, line`` then the fields.  Selecting the fields
    gives typed rows; selecting the raw columns after a filter gives the
    raw lines behind them, with no join."""
    rows = raw_lines.where(F.col("dataset") == dataset)
    cols, good = _typed_fields(dataset, F.col("line"))
    fields = {name: c for name, c in zip(field_names(dataset), cols)}
    fields["_good"] = good
    parsed_rows = with_columns_once(rows, ["rec_id", "dataset", "line"], fields)
    return parsed_rows.where(F.col("_good")).drop("_good")


def field_names(dataset: str) -> list[str]:
    return ["amount"] if dataset == SALARIES else [n for n, _ in DATASET_FIELDS[dataset]]


def good_lines(raw_lines: DataFrame, dataset: str) -> DataFrame:
    """The good lines of ``dataset`` as typed rows: ``rec_id`` then the fields."""
    return parsed(raw_lines, dataset).select("rec_id", *field_names(dataset))


def bad_lines(raw_lines: DataFrame, datasets=None) -> DataFrame:
    """Raw lines that do not fit their data set's schema, unchanged.

    Lines of data sets without a known schema are left alone.
    """
    names = list(datasets or [SALARIES, *DATASET_FIELDS])
    bad = F.lit(False)
    for name in names:
        _, good = _typed_fields(name, F.col("line"))
        bad = F.when(F.col("dataset") == name, ~good).otherwise(bad)
    rows = raw_lines.where(F.col("dataset").isin(names))
    flagged = with_columns_once(rows, ["rec_id", "dataset", "line"], {"_bad": bad})
    return flagged.where(F.col("_bad")).select("rec_id", "dataset", "line")
