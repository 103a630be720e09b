"""Column functions against plain-Python statements of the same rules, on
random text that mixes separators, whitespace, control and non-ASCII
characters."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapline.functions.numeric import collatz_length
from tapline.functions.text import (count_token, has_token, parse_amount, parse_int_field, split_fields,
                                    tokenize)

WS = " \t\n\x0b\x0c\r"
CHARS = st.sampled_from(list(WS) + list("ab,$+-0123456789\x00\x1fé  "))
TEXTS = st.lists(st.text(CHARS, max_size=12), min_size=1, max_size=40)


def java_split(s, pattern):
    """String.split(regex): split, then drop trailing empty strings."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def amount(s, digits=5):
    t = s.strip(WS)
    piece = t[1:1 + digits] if t.startswith("$") else t
    if re.fullmatch(r"[+-]?[0-9]+", piece) and -2**31 <= int(piece) < 2**31:
        return int(piece)
    return None


def int_field(s):
    t = s.strip("".join(chr(i) for i in range(33)))
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def evaluate(spark, texts, *cols):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select(*cols).collect()


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokenize_and_split(spark, texts):
    got = evaluate(spark, texts, tokenize(F.col("t")), split_fields(F.col("t")), has_token(F.col("t")),
                   count_token(F.col("t"), "ab"))
    for t, (tok, fields, any_token, n_ab) in zip(texts, got):
        want = java_split(t, "[ \t\n\x0b\x0c\r]")
        assert tok == want
        assert fields == java_split(t, ",")
        assert any_token == (len(want) > 0)
        assert n_ab == want.count("ab")


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_number_parsing(spark, texts):
    got = evaluate(spark, texts, parse_amount(F.col("t")), parse_amount(F.col("t"), None), parse_int_field(F.col("t")))
    for t, (a5, whole, field) in zip(texts, got):
        assert a5 == amount(t)
        assert whole == amount(t, 10**6)
        assert field == int_field(t)


def test_collatz_matches_a_loop(spark):
    def length(n):
        if n <= 0:
            return 0
        d = 1
        while n != 1 and d < 30:
            n = n // 2 if n % 2 == 0 else 3 * n + 1
            d += 1
        return d
    values = list(range(-5, 2000)) + [2**31 - 1, 837799]
    got = spark.createDataFrame([(v,) for v in values], "n int").select(collatz_length(F.col("n"))).collect()
    assert [r[0] for r in got] == [length(v) for v in values]
