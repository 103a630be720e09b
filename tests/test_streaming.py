"""Streaming jobs equal their batch jobs, survive a restart and a failed
batch without losing or double counting rows."""

import pytest
from pyspark.sql import functions as F

from tapline.plans import customers, delays, deliveries, words
from tapline.sources.tables import TABLE_DDL
from tapline.streaming import jobs
from tapline.streaming.batches import StreamJob

from .conftest import rows


def write_chunks(spark, df, folder, order_col, chunks):
    n = df.count()
    step = max(1, (n + chunks - 1) // chunks)
    ordered = df.orderBy(order_col).collect()
    for i in range(chunks):
        part = ordered[i * step:(i + 1) * step]
        if part:
            spark.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder, table):
    return spark.readStream.schema(TABLE_DDL[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def made_up_purchases(spark):
    c = customers.CUTOFF
    # Made-up purchases: late rows with older times, a row exactly at the cutoff, a null customer.
    data = [(i, f"o{i}", str(i % 5), c + 100 - (i % 7) * 40, f"it{i}") for i in range(60)]
    data += [(60, "o", "1", c, "it"), (61, "o", None, c + 5, "it")]
    return spark.createDataFrame(data, TABLE_DDL["purchases"])


def made_up_buyers(spark):
    return spark.createDataFrame([(i, str(i % 5), "n", "l") for i in range(8)], TABLE_DDL["buyers"])


def test_repeat_customers_stream_with_restart(spark, tmp_path):
    purchases, buyers = made_up_purchases(spark), made_up_buyers(spark)
    src = str(tmp_path / "src")
    first = purchases.where("rec_id < 30")
    write_chunks(spark, first, src, "rec_id", 3)
    work = str(tmp_path / "work")
    part = jobs.repeat_customers_stream(spark, stream_of(spark, src, "purchases"), buyers, work_dir=work)
    assert rows(part) == rows(customers.result(buyers, first))
    write_chunks(spark, purchases.where("rec_id >= 30"), src, "rec_id", 3)
    full = jobs.repeat_customers_stream(spark, stream_of(spark, src, "purchases"), buyers, work_dir=work)
    assert rows(full) == rows(customers.result(buyers, purchases))


def test_failed_batch_is_replayed_once(spark, tmp_path):
    purchases, buyers = made_up_purchases(spark), made_up_buyers(spark)
    src = str(tmp_path / "src")
    write_chunks(spark, purchases, src, "rec_id", 4)
    work = str(tmp_path / "work")
    job = StreamJob(spark, "repeat_customers", work)
    calls = {"n": 0}

    def flaky(batch):
        calls["n"] += 1
        counts = jobs.purchase_counts(batch)
        if calls["n"] == 3:
            # write part of the batch's output, then fail, as a lost executor would
            counts.limit(1).write.mode("overwrite").parquet(f"{job.sink}/batch_id=2")
            raise RuntimeError("made-up failure in the middle of a batch")
        return counts

    with pytest.raises(Exception):
        job.run_to_end(stream_of(spark, src, "purchases"), flaky)
    job.run_to_end(stream_of(spark, src, "purchases"), jobs.purchase_counts)
    merged = jobs.repeat_customers_from(job.batches(jobs.PURCHASE_COUNTS).drop("batch_id"), buyers)
    assert rows(merged) == rows(customers.result(buyers, purchases))


def test_route_delays_stream_pairs_late_rows(spark, tmp_path):
    # Made-up events: arrivals come before or long after their departures.
    data = []
    for t in range(30):
        dep = (2 * t, "dep", f"T{t}", 0, 8000 + t, f"R{t % 3}")
        arr = (2 * t + 1, "arr", f"T{t}", 0, 800 + (t % 2) * 3000, "X")
        data += [arr, dep] if t % 2 else [dep, arr]
    data += [(100, "arr", "T0", 5, 900, "X"), (101, "dep", "T1", None, 9000, "R1")]
    events = spark.createDataFrame(data, TABLE_DDL["station_events"])
    # Move some arrivals to the end of the stream.
    order = events.withColumn("_o", F.when((F.col("station") == "arr") & (F.col("rec_id") % 4 == 1),
                                           F.col("rec_id") + 1000).otherwise(F.col("rec_id")))
    src = str(tmp_path / "src")
    write_chunks(spark, order, src, "_o", 5)
    stream = stream_of(spark, src, "station_events")
    got = jobs.route_delays_stream(spark, stream, work_dir=str(tmp_path / "work"))
    assert rows(got) == rows(delays.result(events))


def test_delivery_faults_and_rare_words_streams(spark, tmp_path):
    d = spark.createDataFrame([(i, f"D{i % 4}", "c", f"v{i % 3}", 1 + (i % 2)) for i in range(40)]
                              + [(40, None, "c", None, 1), (41, None, "c", "z", 1), (42, None, "c", "z", 1)],
                              TABLE_DDL["deliveries"])
    src = str(tmp_path / "d")
    write_chunks(spark, d, src, "rec_id", 4)
    got = jobs.delivery_faults_stream(spark, stream_of(spark, src, "deliveries"), work_dir=str(tmp_path / "w1"))
    want = deliveries.result(d)
    assert rows(got) == rows(want) and want.count() > 0
    # Made-up documents: 'late' is rare in the first chunks and common by the end.
    docs = spark.createDataFrame([(i, "late " * (1 if i < 6 else 3) + f"w{i}", "en", "s", 1) for i in range(12)],
                                 TABLE_DDL["documents"])
    src2 = str(tmp_path / "docs")
    write_chunks(spark, docs, src2, "doc_id", 4)
    got = jobs.rare_words_stream(spark, stream_of(spark, src2, "documents"), work_dir=str(tmp_path / "w2"))
    assert rows(got) == rows(words.rare_words_result(docs))
    assert "late" not in [r.word for r in got.collect()]


def test_compaction_between_runs(spark, tmp_path):
    purchases, buyers = made_up_purchases(spark), made_up_buyers(spark)
    src = str(tmp_path / "src")
    work = str(tmp_path / "work")
    write_chunks(spark, purchases.where("rec_id < 25"), src, "rec_id", 2)
    jobs.repeat_customers_stream(spark, stream_of(spark, src, "purchases"), buyers, work_dir=work, compact=True)
    write_chunks(spark, purchases.where("rec_id >= 25"), src, "rec_id", 3)
    got = jobs.repeat_customers_stream(spark, stream_of(spark, src, "purchases"), buyers, work_dir=work, compact=True)
    assert rows(got) == rows(customers.result(buyers, purchases))
    job = StreamJob(spark, "repeat_customers", work)
    through = job.compacted_through()
    assert through == job.compact(jobs.PURCHASE_COUNTS, jobs.merge_purchase_counts)
    assert job.partials(jobs.PURCHASE_COUNTS).count() == jobs.merge_purchase_counts(
        job.batches(jobs.PURCHASE_COUNTS)).count()

    d = spark.createDataFrame([(i, f"D{i % 3}", "c", f"v{i % 5}", 1 + (i % 2)) for i in range(30)],
                              TABLE_DDL["deliveries"])
    dsrc, dwork = str(tmp_path / "d"), str(tmp_path / "dw")
    write_chunks(spark, d.where("rec_id < 10"), dsrc, "rec_id", 2)
    jobs.delivery_faults_stream(spark, stream_of(spark, dsrc, "deliveries"), work_dir=dwork, compact=True)
    write_chunks(spark, d.where("rec_id >= 10"), dsrc, "rec_id", 2)
    got = jobs.delivery_faults_stream(spark, stream_of(spark, dsrc, "deliveries"), work_dir=dwork, compact=True,
                                      max_mean=1.6)
    assert rows(got) == rows(deliveries.result(d, max_mean=1.6))
