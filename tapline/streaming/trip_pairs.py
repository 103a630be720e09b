"""Departures paired with arrivals while both stream in, and those whose counterpart never came.

A departure and an arrival of one trip are partners if their row ids differ
by at most ``reach``.  Rows come in the order of their ids, or at most
``late`` ids behind the newest.  Each micro-batch writes the pairs that it
completes, the rows that went out of reach without a partner, and the rows
that may still meet one.  Only these open rows are read by the next batch, so
what is carried is bounded by ``reach + late`` ids however long the stream
runs.  All of it is one write under the batch's id: a batch that is repeated
after a failure replaces its own output, and a stopped stream goes on from
the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import BATCH_COLUMN, StreamJob

DEFAULT_REACH = 500
#: What a batch writes.  ``open`` rows are carried on; ``met`` says whether one has had a partner.
PAIRED_ROWS = ("trip_id string, dep_rec_id bigint, arr_rec_id bigint, gained bigint, "
               "lateness bigint, open boolean, met boolean, overdue boolean")


def pair_rows(batch: DataFrame, carried: DataFrame, reach: int = DEFAULT_REACH, late: int = 0) -> DataFrame:
    """Pairs, lone rows and open rows after ``batch`` (station events), given the open rows ``carried`` so far.

    A trip's rows meet in blocks of ``reach`` ids, so a trip with very many
    rows is spread over many tasks.
    """
    before = carried.where("open").select(
        "trip_id", F.coalesce("dep_rec_id", "arr_rec_id").alias("rec_id"), F.col("dep_rec_id").isNotNull().alias("leaves"),
        "lateness", "met", "overdue", F.lit(False).alias("fresh"))
    known = before.agg(F.max("rec_id")).first()[0]
    overdue = F.lit(False) if known is None else F.col("rec_id") < known - late
    fresh = batch.where(F.col("station").isin("dep", "arr")).select(
        "trip_id", "rec_id", (F.col("station") == "dep").alias("leaves"), (F.col("actual") - F.col("advertised")).alias("lateness"),
        F.lit(False).alias("met"), overdue.alias("overdue"), F.lit(True).alias("fresh"))
    newest = max((n for n in (known, fresh.agg(F.max("rec_id")).first()[0]) if n is not None), default=0)
    rows = before.unionByName(fresh)

    block = F.floor(F.col("rec_id") / max(reach, 1))
    dep = rows.where("leaves").select("trip_id", F.col("rec_id").alias("dep_rec_id"), F.col("lateness").alias("_dep"), F.col("fresh").alias("_new"),
                                      F.explode(F.array(block - 1, block, block + 1)).alias("_block"))
    arr = rows.where("not leaves").select("trip_id", F.col("rec_id").alias("arr_rec_id"), F.col("lateness").alias("_arr"), F.col("fresh").alias("_now"),
                                          block.alias("_block"))
    near = (F.abs(F.col("dep_rec_id") - F.col("arr_rec_id")) <= reach) & (F.col("_new") | F.col("_now"))
    pairs = dep.join(arr, ["trip_id", "_block"]).where(near).select("trip_id", "dep_rec_id", "arr_rec_id", (F.col("_arr") - F.col("_dep")).alias("gained"))

    partners = pairs.select(F.explode(F.array("dep_rec_id", "arr_rec_id")).alias("rec_id")).distinct().withColumn("_met", F.lit(True))
    left = (rows.join(partners, "rec_id", "left")
            .select("trip_id", F.when(F.col("leaves"), F.col("rec_id")).alias("dep_rec_id"), F.when(~F.col("leaves"), F.col("rec_id")).alias("arr_rec_id"),
                    "lateness", (F.col("rec_id") + reach + late >= newest).alias("open"), (F.col("met") | F.col("_met").isNotNull()).alias("met"), "overdue")
            .where("open or not met"))
    return pairs.withColumn("open", F.lit(False)).withColumn("met", F.lit(True)).unionByName(left, allowMissingColumns=True)


def _written(job: StreamJob) -> DataFrame:
    """Every pair and every row without a partner so far: of the open rows only those of the newest batch count."""
    rows = job.batches(PAIRED_ROWS)
    newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(~F.col("open") | (~F.col("met") & (F.col(BATCH_COLUMN) == F.lit(newest))))


def live_trip_pairs(spark: SparkSession, events: DataFrame, work_dir: str | None = None,
                    reach: int = DEFAULT_REACH, late: int = 0) -> DataFrame:
    """Run the stream of station ``events`` to its end and return all pairs and all rows without a partner.

    Columns: trip_id, dep_rec_id and arr_rec_id (null for a missing side) and
    gained, the arrival's lateness less the departure's (null without both
    sides and their actual times).
    """
    job = StreamJob(spark, "live_trip_pairs", work_dir)
    job.run_to_end(events, lambda batch, carried: pair_rows(batch, carried, reach, late), carry=PAIRED_ROWS)
    return _written(job).select("trip_id", "dep_rec_id", "arr_rec_id", "gained")


def partner_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row of counts for the stream kept in ``work_dir``.

    n_pairs, lone_departures and lone_arrivals, and overdue: rows without a
    partner that came later than the stream allows, whose partner may have
    been let go before.
    """
    rows = _written(StreamJob(spark, "live_trip_pairs", work_dir))
    return rows.agg(F.count_if("met").alias("n_pairs"), F.count_if(~F.col("met") & F.col("dep_rec_id").isNotNull()).alias("lone_departures"),
                    F.count_if(~F.col("met") & F.col("arr_rec_id").isNotNull()).alias("lone_arrivals"),
                    F.count_if(~F.col("met") & F.col("overdue")).alias("overdue"))


LIVE_TRIP_PAIRS_SQL = """
WITH d AS (SELECT *, actual - advertised AS lateness FROM station_events WHERE station = 'dep'),
a AS (SELECT *, actual - advertised AS lateness FROM station_events WHERE station = 'arr')
SELECT coalesce(d.trip_id, a.trip_id) AS trip_id, d.rec_id AS dep_rec_id, a.rec_id AS arr_rec_id, a.lateness - d.lateness AS gained
FROM d FULL JOIN a ON d.trip_id = a.trip_id AND abs(d.rec_id - a.rec_id) <= 500
"""
