"""Text scanning with stable line ids, pair formatting and text output."""

import os

from pyspark.sql import functions as F

from tapline.sources.text import pair_text, parse_delimited, scan_text, write_text


def test_scan_text_ids_are_line_numbers_whatever_the_split(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    # Two made-up files; identical lines repeat so ids cannot come from content.
    a = [f"line {i % 7}" for i in range(5000)]
    b = [f"other {i % 3}" for i in range(1234)]
    (folder / "a.txt").write_text("\n".join(a) + "\n")
    (folder / "b.txt").write_text("\n".join(b) + "\n")
    results = []
    for max_bytes in ["4k", "128m"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            df = scan_text(spark, str(folder))
            results.append(sorted((r.rec_id, os.path.basename(r.file), r.line_no, r.value) for r in df.collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]
    got = results[0]
    assert [r[0] for r in got] == list(range(len(a) + len(b)))
    assert all(v == (a if f == "a.txt" else b)[n] for _, f, n, v in got)


def test_parse_delimited_by_position(spark):
    lines = spark.createDataFrame([("1,2,3",), ("4,x",), ("5,6,7,8",)], "value string")
    got = parse_delimited(lines, [("a", "int"), ("b", "int"), ("c", "int")]).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3), (4, None, None), (5, 6, 7)]


def test_pair_text_and_write_text(spark, tmp_path):
    df = spark.createDataFrame([("520", "1934341722", 1641013300), ("7", None, 5)], "c string, i string, t bigint")
    line = pair_text("c", ("i", "t"))
    assert [r[0] for r in df.select(line).collect()] == ["(520,(1934341722,1641013300))", "(7,(null,5))"]
    assert [r[0] for r in df.select(pair_text("c")).collect()] == ["520", "7"]
    out = str(tmp_path / "out")
    write_text(df, line, out)
    write_text(df, line, out)  # a rerun replaces the folder
    back = sorted(r.value for r in spark.read.text(out).collect())
    assert back == ["(520,(1934341722,1641013300))", "(7,(null,5))"]
    assert df.select(F.lit(1)).count() == 2
