"""Every job's save writes its folders, and a rerun replaces them."""

import pytest

from tapline.cli import JOBS, main

from .conftest import rows

# Folders that are not named for their query.
SAVED_AS = {"zip_places": "parse_zip_places"}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_save_and_rerun(spark, small_dir, tmp_path, job):
    out = str(tmp_path / "out")
    first = JOBS[job](spark, small_dir, out)
    counts = {name: (spark.read.text(path) if name.endswith("_text") else spark.read.parquet(path)).count()
              for name, path in first.items()}
    second = JOBS[job](spark, small_dir, out)
    assert second == first
    again = {name: (spark.read.text(path) if name.endswith("_text") else spark.read.parquet(path)).count()
             for name, path in second.items()}
    assert again == counts


def test_quarantine_and_parsed_lines_make_up_the_input(spark, small_dir, tmp_path):
    paths = JOBS["parse_zip_places"](spark, small_dir, str(tmp_path / "places"))
    whole = spark.read.parquet(f"{small_dir}/zip_places.parquet").select("place_id")
    parts = [spark.read.parquet(paths[name]).select("place_id") for name in ("zip_places", "zip_places_quarantine")]
    assert rows(parts[0].union(parts[1])) == rows(whole)
    paths = JOBS["quarantine_raw_lines"](spark, small_dir, str(tmp_path / "raw"))
    assert sum(spark.read.parquet(p).count() for p in paths.values()) == spark.read.parquet(f"{small_dir}/raw_lines.parquet").count()


def test_cli_passes_parameters(spark, small_dir, tmp_path):
    out = str(tmp_path / "o")
    main(["commute_by_city", "--data", small_dir, "--out", out, "--set", "city=null"])
    from tapline.plans import commute
    got = spark.read.parquet(f"{out}/commute_by_city_tap")
    assert rows(got) == rows(commute.commute_by_city_tap(spark, small_dir, city=None))
    assert got.select("city").distinct().count() > 1


def test_cli(small_dir, tmp_path, capsys):
    main(["loan_balance", "--data", small_dir, "--out", str(tmp_path / "o")])
    assert "loan_balance_trace" in capsys.readouterr().out


def test_cli_stream_resumes(spark, small_dir, tmp_path):
    # The purchases table split into two files arriving one after the other.
    src, work, out = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "out")
    purchases = spark.read.parquet(f"{small_dir}/purchases.parquet")
    middle = purchases.agg({"rec_id": "max"}).first()[0] // 2
    purchases.where(f"rec_id <= {middle}").coalesce(1).write.parquet(src)
    main(["repeat_customers_stream", "--data", small_dir, "--stream", src, "--work", work, "--out", out])
    purchases.where(f"rec_id > {middle}").coalesce(1).write.mode("append").parquet(src)
    main(["repeat_customers_stream", "--data", small_dir, "--stream", src, "--work", work, "--out", out])
    from tapline.plans import customers
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/repeat_customers_stream").collect())
    want = sorted(tuple(r) for r in customers.repeat_customers(spark, small_dir).collect())
    assert got == want
