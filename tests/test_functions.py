"""Column functions on small hand-made rows, including edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from tapline.functions.bands import age_band, grade_label, travel_mode
from tapline.functions.numeric import collatz_length, compound, quotient
from tapline.functions.text import (compose_key, first_line, parse_amount, parse_int_field,
                                    split_fields, tokenize)


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_tokenize_edges(spark):
    got = one_col(spark, [" a  b ", "", "   ", None, "x\x0by", "a\tb\r\n", "A,b. c d"],
                  "text string", tokenize(F.col("text")))
    assert got == [["", "a", "", "b"], [""], [], None, ["x", "y"], ["a", "b"], ["A,b.", "c d"]]


def test_split_fields_drops_trailing_empties(spark):
    got = one_col(spark, ["a,,b,,", "", ",,,", "1,2,3", ",a"], "s string", split_fields(F.col("s")))
    assert got == [["a", "", "b"], [""], [], ["1", "2", "3"], ["", "a"]]


def test_parse_amount(spark):
    lines = ["$522224", "$12", "300", " 299 ", "", "$", "12a", "4,500", "-5", "+7", "$12345", "\t$99999\r"]
    got = one_col(spark, lines, "s string", parse_amount(F.col("s")))
    assert got == [52222, 12, 300, 299, None, None, None, None, -5, 7, 12345, 99999]
    whole = one_col(spark, ["$522224"], "s string", parse_amount(F.col("s"), None))
    assert whole == [522224]


def test_parse_int_field(spark):
    got = one_col(spark, [" 8", "7\r", "x", "", None, "99999999999", "-3"], "s string",
                  parse_int_field(F.col("s")))
    assert got == [8, 7, None, None, None, None, -3]


def test_quotient_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, -2), (-7, 2), (5399, 1800), (5400, 1800), (-1799, 1800)], "a long, b long")
    assert [r[0] for r in df.select(quotient("a", "b")).collect()] == [-3, -3, 2, 3, 0]


def test_compound_matches_float_rounding(spark):
    df = spark.createDataFrame([(9947.0, 40, 0.68), (2960.0, 49, 0.4724), (5993.0, 46, 0.7565),
                                (1000.0, 0, 0.5), (1000.0, -2, 0.5), (1000.0, 1, 0.5), (1000.0, 29, 0.1)],
                               "p float, n int, r float")
    got = [r[0] for r in df.select(compound("p", "r", "n")).collect()]
    assert got[:3] == [pytest.approx(5.7144062e10, rel=1e-7), pytest.approx(3.25136256e8, rel=1e-7),
                       pytest.approx(1.30944991e11, rel=1e-7)]
    assert got[3] == 1000.0 and got[4] == 1000.0 and got[5] == 1500.0
    # 29 years: 29 rounded steps, no cap reached
    expect = 1000.0
    import numpy as np
    acc = np.float32(1000.0)
    for _ in range(29):
        acc = np.float32(acc * np.float32(np.float32(1.0) + np.float32(0.1)))
    assert got[6] == pytest.approx(float(acc), rel=1e-7) and got[6] != expect


def brute_collatz(n, cap=30):
    if n <= 0:
        return 0
    d = 1
    while n != 1 and d < cap:
        n = n // 2 if n % 2 == 0 else 3 * n + 1
        d += 1
    return d


def test_collatz_length(spark):
    values = [1, 6, 27, 0, -3, 2, 7, 97, 500, 871]
    got = one_col(spark, values, "n int", collatz_length(F.col("n")))
    assert got == [brute_collatz(v) for v in values]
    assert got[:3] == [1, 9, 30]


def test_bands_and_labels(spark):
    ages = [-1, 19, 20, 39, 40, 65, 66, 100, 101, None]
    assert one_col(spark, ages, "a int", age_band(F.col("a"))) == \
        ["0-19", "0-19", "20-39", "20-39", "40-65", "40-65", ">65", ">65", ">100", None]
    assert one_col(spark, ages, "a int", age_band(F.col("a"), open_top=True))[8] == ">65"
    assert one_col(spark, [15, 16, 40, 41, None], "s long", travel_mode(F.col("s"))) == \
        ["onfoot", "public", "public", "car", None]
    df = spark.createDataFrame([("CS101", 40), ("CS101", 41)], "c string, s int")
    assert [r[0] for r in df.select(grade_label("c", "s")).collect()] == ["CS101 Fail", "CS101 Pass"]


def test_compose_key_and_first_line(spark):
    df = spark.createDataFrame([("u", "0", "t"), ("u", None, "t")], "a string, b string, c string")
    assert [r[0] for r in df.select(compose_key("a", "b", "c")).collect()] == ["u*0*t", None]
    got = one_col(spark, ["a\r\nb", "", None, "x", "\nz"], "t string", first_line(F.col("t")))
    assert got == ["a\r", "", None, "x", ""]


def test_log10_bound_is_exact_at_ten():
    assert math.log10(10) == 1.0


def test_token_helpers_agree_with_tokenize(spark):
    from tapline.functions.text import contains_token, count_token, has_token
    # Made-up texts around the word 'ab', including look-alikes and regex characters.
    texts = ["ab", " ab", "ab ", "xab ab\tab\n", "abab", "a.b ab.", "", "   ", None, "\x0bab\x0c", "ab\r\nab",
             "(ab) ab", "é ab é"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for word in ["ab", "a.b", "(ab)", "é", "", "a b"]:
        got = df.select(count_token(F.col("t"), word).alias("c"), contains_token(F.col("t"), word).alias("h"),
                        has_token(F.col("t")).alias("any"),
                        F.size(F.filter(tokenize(F.col("t")), lambda x: x == word)).alias("want"),
                        F.size(tokenize(F.col("t"))).alias("n")).collect()
        for r, t in zip(got, texts):
            want = 0 if t is None else r.want
            assert (r.c or 0) == want, (word, t)
            assert bool(r.h) == (want > 0), (word, t)
            assert bool(r.any) == (t is not None and r.n > 0), t
