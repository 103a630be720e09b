"""Jobs over the small delimited data sets kept in ``raw_lines``: salary
totals, circle outliers, Collatz lengths, low movie ratings and grade
outcomes, plus the quarantine that sets bad lines apart.

Every job reads only the good lines of its data set (see
``sources.raw_lines``).  Each tap is a per-row function of one raw line, so
every trace is the same filter over the parsed lines, projected back to the
raw columns: whole and unchanged, once per rec_id, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import grade_label
from ..functions.numeric import collatz_length
from ..functions.text import parse_amount
from ..operators.relational import first_k, with_columns_once
from ..sources import raw_lines as rl
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

MIN_AMOUNT = 300
AMOUNT_DIGITS = 5
SKIPPED_LENGTH = 25
LOW_RATING_BELOW = 4
TOP_MOVIES = 100
SUSPECT_SCORE_ABOVE = 100
TOP_LABELS = 100
RAW_COLUMNS = ["rec_id", "dataset", "line"]


def _kept(raw: DataFrame, dataset: str, keep: Column | None) -> DataFrame:
    rows = rl.parsed(raw, dataset)
    return rows.where(keep) if keep is not None else rows


def _raw_trace(raw: DataFrame, dataset: str, keep: Column | None) -> DataFrame:
    return _kept(raw, dataset, keep).select(*RAW_COLUMNS)


# --- salaries ------------------------------------------------------------------

def _salaries(raw: DataFrame, digits: int | None) -> DataFrame:
    rows = raw.where(F.col("dataset") == rl.SALARIES)
    return (with_columns_once(rows, RAW_COLUMNS, {"amount": parse_amount(F.col("line"), digits)})
            .where(F.col("amount").isNotNull()))


def _salary_keep(min_amount: int | None) -> Column | None:
    return F.col("amount") >= min_amount if min_amount is not None else None


def salary_tap(raw: DataFrame, min_amount: int | None = MIN_AMOUNT, digits: int | None = AMOUNT_DIGITS) -> DataFrame:
    """rec_id and parsed amount of the salary lines with an amount of at least ``min_amount``."""
    rows = _salaries(raw, digits)
    keep = _salary_keep(min_amount)
    return (rows.where(keep) if keep is not None else rows).select("rec_id", "amount")


def salary_trace(raw: DataFrame, min_amount: int | None = MIN_AMOUNT, digits: int | None = AMOUNT_DIGITS) -> DataFrame:
    """The raw salary lines behind the tap, each once."""
    rows = _salaries(raw, digits)
    keep = _salary_keep(min_amount)
    return (rows.where(keep) if keep is not None else rows).select(*RAW_COLUMNS)


def salary_result(raw: DataFrame, min_amount: int | None = MIN_AMOUNT, digits: int | None = AMOUNT_DIGITS) -> DataFrame:
    """One row: the 64-bit total, null when no line qualifies."""
    return (salary_tap(raw, min_amount, digits)
            .agg(F.sum(F.col("amount").cast("long")).alias("total")))


# --- points ----------------------------------------------------------------------

def _outside(on: bool) -> Column | None:
    if not on:
        return None
    x, y, r = (F.col(c).cast("long") for c in ("x", "y", "r"))
    return x * x + y * y >= r * r


def circle_tap(raw: DataFrame, on_or_outside: bool = True) -> DataFrame:
    """Good points lines on or outside their circle (64-bit arithmetic)."""
    return _kept(raw, "points", _outside(on_or_outside)).select("rec_id", "x", "y", "r")


def circle_trace(raw: DataFrame, on_or_outside: bool = True) -> DataFrame:
    """The raw points lines behind the tap, each once."""
    return _raw_trace(raw, "points", _outside(on_or_outside))


# --- series -----------------------------------------------------------------------

def _series(raw: DataFrame) -> DataFrame:
    return with_columns_once(rl.parsed(raw, "series"), [*RAW_COLUMNS, "n"],
                             {"length": collatz_length(F.col("n"))})


def _length_keep(skip_length: int | None) -> Column | None:
    return F.col("length") != skip_length if skip_length is not None else None


def series_tap(raw: DataFrame, skip_length: int | None = SKIPPED_LENGTH) -> DataFrame:
    """rec_id, n and the capped Collatz length of the good series lines, other than ``skip_length``."""
    rows, keep = _series(raw), _length_keep(skip_length)
    return (rows.where(keep) if keep is not None else rows).select("rec_id", "n", "length")


def series_trace(raw: DataFrame, skip_length: int | None = SKIPPED_LENGTH) -> DataFrame:
    """The raw series lines behind the tap, each once."""
    rows, keep = _series(raw), _length_keep(skip_length)
    return (rows.where(keep) if keep is not None else rows).select(*RAW_COLUMNS)


# --- ratings ----------------------------------------------------------------------

def _low(below: int | None) -> Column | None:
    return F.col("rating") < below if below is not None else None


def ratings_tap(raw: DataFrame, below: int | None = LOW_RATING_BELOW) -> DataFrame:
    """rec_id, movie and rating of the good ratings lines below ``below``."""
    return _kept(raw, "ratings", _low(below)).select("rec_id", "movie", "rating")


def ratings_trace(raw: DataFrame, below: int | None = LOW_RATING_BELOW) -> DataFrame:
    """The raw ratings lines behind the tap, each once."""
    return _raw_trace(raw, "ratings", _low(below))


def ratings_result(raw: DataFrame, below: int | None = LOW_RATING_BELOW, limit: int = TOP_MOVIES) -> DataFrame:
    """Sum (not mean) of the low ratings per movie, for the ``limit`` lowest
    movie texts in binary order."""
    sums = (ratings_tap(raw, below).groupBy("movie")
            .agg(F.sum(F.col("rating").cast("long")).alias("rating_sum")))
    return first_k(sums, limit, [F.col("movie").asc()])


def ratings_result_trace(raw: DataFrame, below: int | None = LOW_RATING_BELOW, limit: int = TOP_MOVIES) -> DataFrame:
    """(movie, rec_id) for every low rating summed into a reported movie."""
    keys = ratings_result(raw, below, limit).select("movie")
    return ratings_tap(raw, below).join(keys, "movie", "left_semi").select("movie", "rec_id")


# --- grades -----------------------------------------------------------------------

def _high(above: int | None) -> Column | None:
    return F.col("score") > above if above is not None else None


def grades_tap(raw: DataFrame, above: int | None = SUSPECT_SCORE_ABOVE) -> DataFrame:
    """rec_id and pass/fail label of the good grades lines above ``above``."""
    return (_kept(raw, "grades", _high(above))
            .select("rec_id", grade_label(F.col("course"), F.col("score")).alias("label")))


def grades_trace(raw: DataFrame, above: int | None = SUSPECT_SCORE_ABOVE) -> DataFrame:
    """The raw grades lines behind the tap, each once."""
    return _raw_trace(raw, "grades", _high(above))


def grades_result(raw: DataFrame, above: int | None = SUSPECT_SCORE_ABOVE, limit: int = TOP_LABELS) -> DataFrame:
    """Tap rows per label, for the ``limit`` lowest labels in binary order."""
    counts = grades_tap(raw, above).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return first_k(counts, limit, [F.col("label").asc()])


def grades_result_trace(raw: DataFrame, above: int | None = SUSPECT_SCORE_ABOVE, limit: int = TOP_LABELS) -> DataFrame:
    """(label, rec_id) for every grade counted in a reported label."""
    keys = grades_result(raw, above, limit).select("label")
    return grades_tap(raw, above).join(keys, "label", "left_semi").select("label", "rec_id")


# --- queries -----------------------------------------------------------------------

def salary_total(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return salary_result(read_table(spark, data_dir, "raw_lines"), **params)


def salary_total_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return salary_tap(read_table(spark, data_dir, "raw_lines"), **params)


def salary_total_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return salary_trace(read_table(spark, data_dir, "raw_lines"), **params)


def circle_outliers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return circle_tap(read_table(spark, data_dir, "raw_lines"), **params)


def circle_outliers_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return circle_trace(read_table(spark, data_dir, "raw_lines"), **params)


def number_series(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return series_tap(read_table(spark, data_dir, "raw_lines"), **params)


def number_series_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return series_trace(read_table(spark, data_dir, "raw_lines"), **params)


def movie_low_ratings(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return ratings_result(read_table(spark, data_dir, "raw_lines"), **params)


def movie_low_ratings_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return ratings_tap(read_table(spark, data_dir, "raw_lines"), **params)


def movie_low_ratings_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return ratings_trace(read_table(spark, data_dir, "raw_lines"), **params)


def grade_outcomes(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return grades_result(read_table(spark, data_dir, "raw_lines"), **params)


def grade_outcomes_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return grades_result_trace(read_table(spark, data_dir, "raw_lines"), **params)


def movie_low_ratings_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return ratings_result_trace(read_table(spark, data_dir, "raw_lines"), **params)


def grade_outcomes_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return grades_tap(read_table(spark, data_dir, "raw_lines"), **params)


def grade_outcomes_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return grades_trace(read_table(spark, data_dir, "raw_lines"), **params)


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.bad_lines(read_table(spark, data_dir, "raw_lines"))


def save_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the good lines of each data set as a typed table, and the bad
    lines, unchanged, to ``<out_dir>/quarantine``."""
    raw = read_table(spark, data_dir, "raw_lines")
    outputs = {f"good_{name}": rl.good_lines(raw, name) for name in [rl.SALARIES, *rl.DATASET_FIELDS]}
    outputs["quarantine"] = rl.bad_lines(raw)
    return save_outputs(outputs, out_dir)


def save(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Every job over the raw data sets with its tap, trace and result."""
    raw = read_table(spark, data_dir, "raw_lines")
    return save_outputs({
        "salary_total_tap": salary_tap(raw), "salary_total_trace": salary_trace(raw),
        "salary_total": salary_result(raw),
        "circle_outliers": circle_tap(raw), "circle_outliers_trace": circle_trace(raw),
        "number_series": series_tap(raw), "number_series_trace": series_trace(raw),
        "movie_low_ratings_tap": ratings_tap(raw), "movie_low_ratings_trace": ratings_trace(raw),
        "movie_low_ratings": ratings_result(raw),
        "grade_outcomes_tap": grades_tap(raw), "grade_outcomes_trace": grades_trace(raw),
        "grade_outcomes": grades_result(raw),
        "raw_lines_quarantine": rl.bad_lines(raw),
    }, out_dir)


# --- the same queries in DuckDB SQL, used by the tests ---------------------------------
# The same parsing rules written independently in DuckDB SQL: fields split on
# commas after trailing commas are dropped, number fields trimmed of spaces
# and control characters and then required to be an optional sign and digits.

def _fields_sql(dataset: str) -> str:
    return (f"SELECT rec_id, dataset, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f "
            f"FROM raw_lines WHERE dataset = '{dataset}'")


def _num_sql(expr: str) -> str:
    t = rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _parsed_sql(dataset: str) -> str:
    spec = rl.DATASET_FIELDS[dataset]
    cols = ", ".join((_num_sql(f"f[{i + 1}]") if kind == "int" else f"f[{i + 1}]") + f" AS {name}"
                     for i, (name, kind) in enumerate(spec))
    nums = " AND ".join(f"{name} IS NOT NULL" for name, kind in spec if kind == "int")
    return (f"SELECT * FROM (SELECT rec_id, dataset, line, len(f) AS _nf, {cols} FROM ({_fields_sql(dataset)})) "
            f"WHERE _nf >= {len(spec)} AND {nums}")


_WS = r"[ \t\n\x0B\f\r]"
_SAL_T = rf"regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g')"
_SAL_PIECE = f"CASE WHEN starts_with({_SAL_T}, '$') THEN substr({_SAL_T}, 2, 5) ELSE {_SAL_T} END"
_SALARIES_SQL = f"""
SELECT * FROM (SELECT rec_id, dataset, line,
  CASE WHEN regexp_full_match({_SAL_PIECE}, '[+-]?[0-9]+') THEN TRY_CAST({_SAL_PIECE} AS INTEGER) END AS amount
  FROM raw_lines WHERE dataset = 'salaries') WHERE amount IS NOT NULL
"""
SALARY_TOTAL_TAP_SQL = f"SELECT rec_id, amount FROM ({_SALARIES_SQL}) WHERE amount >= 300"
SALARY_TOTAL_TRACE_SQL = f"SELECT rec_id, dataset, line FROM ({_SALARIES_SQL}) WHERE amount >= 300"
SALARY_TOTAL_SQL = f"SELECT CAST(sum(amount) AS BIGINT) AS total FROM ({SALARY_TOTAL_TAP_SQL})"

_OUTSIDE_SQL = "CAST(x AS BIGINT) * x + CAST(y AS BIGINT) * y >= CAST(r AS BIGINT) * r"
CIRCLE_OUTLIERS_SQL = f"SELECT rec_id, x, y, r FROM ({_parsed_sql('points')}) WHERE {_OUTSIDE_SQL}"
CIRCLE_OUTLIERS_TRACE_SQL = f"SELECT rec_id, dataset, line FROM ({_parsed_sql('points')}) WHERE {_OUTSIDE_SQL}"

_SERIES_SQL = f"""
WITH RECURSIVE s AS ({_parsed_sql('series')}),
walk(n, v, d) AS (
  SELECT DISTINCT n, CAST(n AS BIGINT), 1 FROM s WHERE n > 0
  UNION ALL
  SELECT n, CASE WHEN v % 2 = 0 THEN v // 2 ELSE 3 * v + 1 END, d + 1 FROM walk WHERE v <> 1 AND d < 30),
lengths AS (SELECT n, max(d) AS length FROM walk GROUP BY n)
SELECT s.rec_id, s.dataset, s.line, s.n, CAST(coalesce(l.length, 0) AS INTEGER) AS length
FROM s LEFT JOIN lengths l ON s.n = l.n
"""
NUMBER_SERIES_SQL = f"SELECT rec_id, n, length FROM ({_SERIES_SQL}) WHERE length <> 25"
NUMBER_SERIES_TRACE_SQL = f"SELECT rec_id, dataset, line FROM ({_SERIES_SQL}) WHERE length <> 25"

MOVIE_LOW_RATINGS_TAP_SQL = f"SELECT rec_id, movie, rating FROM ({_parsed_sql('ratings')}) WHERE rating < 4"
MOVIE_LOW_RATINGS_TRACE_SQL = f"SELECT rec_id, dataset, line FROM ({_parsed_sql('ratings')}) WHERE rating < 4"
MOVIE_LOW_RATINGS_SQL = f"""
SELECT movie, CAST(sum(rating) AS BIGINT) AS rating_sum FROM ({MOVIE_LOW_RATINGS_TAP_SQL})
GROUP BY movie ORDER BY movie LIMIT 100
"""

GRADE_OUTCOMES_TAP_SQL = f"""
SELECT rec_id, course || CASE WHEN score > 40 THEN ' Pass' ELSE ' Fail' END AS label
FROM ({_parsed_sql('grades')}) WHERE score > 100
"""
GRADE_OUTCOMES_TRACE_SQL = f"SELECT rec_id, dataset, line FROM ({_parsed_sql('grades')}) WHERE score > 100"
GRADE_OUTCOMES_SQL = f"""
SELECT label, count(*) AS n FROM ({GRADE_OUTCOMES_TAP_SQL}) GROUP BY label ORDER BY label LIMIT 100
"""

QUARANTINE_RAW_LINES_SQL = f"""
SELECT rec_id, dataset, line FROM raw_lines
WHERE dataset IN ('salaries', 'points', 'series', 'grades', 'ratings')
  AND rec_id NOT IN (
    SELECT rec_id FROM ({_SALARIES_SQL})
    UNION ALL SELECT rec_id FROM ({_parsed_sql('points')})
    UNION ALL SELECT rec_id FROM ({_parsed_sql('series')})
    UNION ALL SELECT rec_id FROM ({_parsed_sql('grades')})
    UNION ALL SELECT rec_id FROM ({_parsed_sql('ratings')}))
"""
MOVIE_LOW_RATINGS_RESULT_TRACE_SQL = f"""
SELECT movie, rec_id FROM ({MOVIE_LOW_RATINGS_TAP_SQL}) WHERE movie IN (SELECT movie FROM ({MOVIE_LOW_RATINGS_SQL}))
"""
GRADE_OUTCOMES_RESULT_TRACE_SQL = f"""
SELECT label, rec_id FROM ({GRADE_OUTCOMES_TAP_SQL}) WHERE label IN (SELECT label FROM ({GRADE_OUTCOMES_SQL}))
"""
