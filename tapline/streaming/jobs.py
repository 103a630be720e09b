"""Streaming versions of repeat_customers, route_delays, delivery_faults,
rare_words and layout_changes.  Each takes a streaming DataFrame of the job's input (in arrival
order, late rows included), runs it to the end of what is available and
returns the job's current result, which equals the batch job over the same
rows.

With ``compact=True`` the partial results written so far are folded into
one table after the run (see ``StreamJob.compact``), so a stream that runs
for a long time is not re-merged from its first batch on every read.

Per micro-batch only a partial result is written: purchase counts per
customer, the station rows that can pair up, the rated delivery lines (a
vendor list keeps every line, so aggregating would not shrink them),
token counts per word, and boxes of the component.  Thresholds (``n >= 3``, ``n <= 10``, mean below 2) are applied
only after merging, so a word that looked rare early and becomes common
later is not reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokenize
from ..plans import customers, delays, deliveries, layout, words
from ..sources.tables import TABLE_DDL
from .batches import StreamJob


def same_rows(parts: DataFrame) -> DataFrame:
    """Compaction of partial results that are rows, not counts: the same rows in fewer files."""
    return parts


# --- repeat customers --------------------------------------------------------------

PURCHASE_COUNTS = "customer_id string, n_purchases bigint"


def purchase_counts(batch: DataFrame, cutoff: int = customers.CUTOFF) -> DataFrame:
    """Purchases after the cutoff counted per customer, for one micro-batch."""
    return (customers.counted_purchases(batch, None, cutoff)
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_purchases")))


def merge_purchase_counts(parts: DataFrame) -> DataFrame:
    """Sum per-batch purchase counts per customer."""
    return parts.groupBy("customer_id").agg(F.sum("n_purchases").alias("n_purchases"))


def repeat_customers_from(counts: DataFrame, buyers: DataFrame, min_n: int = customers.DEFAULT_MIN_N) -> DataFrame:
    """Merge per-batch purchase counts and multiply by the buyers lines per customer."""
    total = counts.groupBy("customer_id").agg(F.sum("n_purchases").alias("_np"))
    lines = (buyers.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_nb")))
    return (total.join(lines, "customer_id", "inner")
            .select("customer_id", (F.col("_np") * F.col("_nb")).alias("n"))
            .where(F.col("n") >= min_n))


def repeat_customers_stream(spark: SparkSession, purchases: DataFrame, buyers: DataFrame,
                            work_dir: str | None = None, min_n: int = customers.DEFAULT_MIN_N,
                            cutoff: int = customers.CUTOFF, compact: bool = False) -> DataFrame:
    """repeat_customers over a stream of purchases; returns the current result."""
    job = StreamJob(spark, "repeat_customers", work_dir)
    job.run_to_end(purchases, lambda b: purchase_counts(b, cutoff))
    if compact:
        job.compact(PURCHASE_COUNTS, merge_purchase_counts)
    return repeat_customers_from(job.partials(PURCHASE_COUNTS), buyers, min_n)


# --- route delays ------------------------------------------------------------------

STATION_ROWS = TABLE_DDL["station_events"]


def pairing_rows(batch: DataFrame, early_only: bool = True) -> DataFrame:
    """The departures and arrivals of one micro-batch that can be part of a pair.

    They are the partial result.  A departure and an arrival are paired when
    the result is read, whichever came first and however late, so the stream
    itself keeps no state.
    """
    return batch.where(delays.side_predicate("dep", early_only) | delays.side_predicate("arr", early_only))


def route_delays_stream(spark: SparkSession, events: DataFrame, work_dir: str | None = None,
                        early_only: bool = True, width: int = delays.BUCKET_SECONDS,
                        threshold: int = delays.MIN_BUCKET_EXCLUSIVE, compact: bool = False) -> DataFrame:
    """route_delays over a stream of station events; returns the current result."""
    job = StreamJob(spark, "route_delays", work_dir)
    job.run_to_end(events, lambda b: pairing_rows(b, early_only))
    if compact:
        job.compact(STATION_ROWS, same_rows)
    return delays.result(job.partials(STATION_ROWS), early_only, width, threshold)


# --- delivery faults ---------------------------------------------------------------

DELIVERY_LINES = "delivery_id string, rec_id bigint, vendor string, rating int"


def delivery_lines(batch: DataFrame, min_rating: int | None = None) -> DataFrame:
    """The rated lines of one micro-batch, projected to what the job reads.

    A per-batch aggregate would not be smaller (the vendor list keeps every
    line), so the lines themselves are the partial result, and no delivery's
    lines are ever gathered before the final, qualifying step.
    """
    return deliveries.rated(batch, min_rating).select("delivery_id", F.col("rec_id").cast("long").alias("rec_id"),
                                                      "vendor", "rating")


def delivery_faults_from(parts: DataFrame, min_lines: int = deliveries.DEFAULT_MIN_LINES,
                         max_mean: float = deliveries.DEFAULT_MAX_MEAN) -> DataFrame:
    """The batch job over the streamed lines: count and mean per delivery
    first, vendor lists only for deliveries that qualify."""
    return deliveries.result(parts, None, min_lines, max_mean)


def delivery_faults_stream(spark: SparkSession, lines: DataFrame, work_dir: str | None = None,
                           min_rating: int | None = None, min_lines: int = deliveries.DEFAULT_MIN_LINES,
                           max_mean: float = deliveries.DEFAULT_MAX_MEAN, compact: bool = False) -> DataFrame:
    """delivery_faults over a stream of delivery lines; returns the current result."""
    job = StreamJob(spark, "delivery_faults", work_dir)
    job.run_to_end(lines, lambda b: delivery_lines(b, min_rating))
    if compact:
        job.compact(DELIVERY_LINES, same_rows)
    return delivery_faults_from(job.partials(DELIVERY_LINES), min_lines, max_mean)


# --- rare words --------------------------------------------------------------------

WORD_COUNTS = "word string, n bigint"


def word_counts(batch: DataFrame) -> DataFrame:
    """Token counts of one micro-batch."""
    return (batch.select(F.explode(tokenize(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def merge_word_counts(parts: DataFrame) -> DataFrame:
    """Sum per-batch token counts per word."""
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def rare_words_from(counts: DataFrame, max_log10: float = words.RARE_MAX_LOG10) -> DataFrame:
    total = merge_word_counts(counts)
    return total.where(F.log10(F.col("n").cast("double")) <= max_log10)


def rare_words_stream(spark: SparkSession, documents: DataFrame, work_dir: str | None = None,
                      max_log10: float = words.RARE_MAX_LOG10, compact: bool = False) -> DataFrame:
    """rare_words over a stream of documents; returns the current result."""
    job = StreamJob(spark, "rare_words", work_dir)
    job.run_to_end(documents, word_counts)
    if compact:
        job.compact(WORD_COUNTS, merge_word_counts)
    return rare_words_from(job.partials(WORD_COUNTS), max_log10)


# --- layout changes ----------------------------------------------------------------

PAGE_BOXES = TABLE_DDL["page_boxes"]


def layout_changes_stream(spark: SparkSession, after: DataFrame, before: DataFrame, work_dir: str | None = None,
                          comp_id: str | None = layout.SUSPECT_COMP_ID, compact: bool = False) -> DataFrame:
    """layout_changes over a stream of after-crawl boxes; returns the current result.

    ``before`` is the finished crawl.  Micro-batches only keep the boxes of
    the component; both crawls are compared once, when the result is read, so
    a batch costs the same however large the crawl before is.
    """
    job = StreamJob(spark, "layout_changes", work_dir)
    chosen = F.lit(True) if comp_id is None else F.col("comp_id") == comp_id
    job.run_to_end(after, lambda b: b.where((F.col("snapshot") == "after") & chosen))
    if compact:
        job.compact(PAGE_BOXES, same_rows)
    return layout.changes(before.where(F.col("snapshot") == "before").unionByName(job.partials(PAGE_BOXES)), comp_id)
