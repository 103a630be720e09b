"""The building-block queries against the jobs they are part of."""

from pyspark.sql import functions as F

from tapline.plans import age_analysis, building_blocks as bb, commute, delays, income_by_age

from .conftest import rows


def test_row_level_lookup_sums_to_the_city_result(spark, small_dir):
    pairs = bb.join_lookup(spark, small_dir, city="Carolina")
    summed = pairs.groupBy("mode").agg(F.sum("speed").alias("speed_sum"))
    assert rows(summed) == rows(commute.commute_by_city(spark, small_dir))


def test_pairs_count_to_route_delays(spark, small_dir):
    pairs = bb.join_many_to_many(spark, small_dir).where(F.col("gained") >= 5400)
    counted = pairs.groupBy(F.col("dep_route").alias("route")).agg(F.count(F.lit(1)).alias("n"))
    assert rows(counted) == rows(delays.route_delays(spark, small_dir))


def test_value_pairs_fold_to_income_by_age(spark, small_dir):
    folded = (bb.project_values(spark, small_dir).groupBy("band")
              .agg(F.sum("value.income").alias("income_sum"), F.sum("value.n").alias("n")))
    want = income_by_age.income_by_age(spark, small_dir).select("band", "income_sum", "n")
    assert rows(folded) == rows(want)


def test_array_fields_round_trip(spark, small_dir):
    got = bb.array_fields(spark, small_dir).select("rec_id", "url", F.col("box")[0], F.col("box")[1],
                                                   F.col("box")[2], F.col("box")[3], "comp_type")
    src = spark.read.parquet(f"{small_dir}/page_boxes.parquet").select("rec_id", "url", "x", "y", "h", "w", "comp_type")
    assert rows(got) == rows(src)


def test_provenance_steps_resolve_to_the_trace(spark, small_dir):
    assert rows(bb.lineage_source_rows(spark, small_dir)) == rows(age_analysis.age_analysis_trace(spark, small_dir))
    assert bb.lineage_trace_back(spark, small_dir).count() == age_analysis.age_analysis(spark, small_dir).count()
    captured = bb.lineage_capture(spark, small_dir)
    assert captured.drop("_prov_residents").columns == age_analysis.age_analysis(spark, small_dir).columns
    ids = bb.lineage_rows_with_id(spark, small_dir)
    assert ids.columns == ["word", "pos", "_prov_documents"]


def test_typed_scan_and_cutoff(spark, small_dir):
    typed = bb.scan_delimited(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/raw_lines.parquet").where("dataset = 'points'")
    assert typed.count() == raw.count()
    assert bb.time_after_cutoff(spark, small_dir).where("epoch_s <= 1641013200").count() == 0


def test_scan_delimited_matches_python_parsing(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_lines.parquet").where("dataset = 'points'").collect()

    def typed(v):
        try:
            return int(v.strip(" \t\n\x0b\x0c\r"))
        except ValueError:
            return None

    def fields(line):
        parts = line.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        return (parts + [None, None, None])[:3] if line != "" else ["", None, None]
    want = sorted((r.rec_id, *[typed(f) if f is not None and f.strip(" \t\n\x0b\x0c\r") .lstrip("+-").isdigit()
                               else None for f in fields(r.line)]) for r in raw)
    got = sorted(tuple(r) for r in bb.scan_delimited(spark, small_dir).collect())
    assert got == want
