"""Repeat customers: customers with at least ``min_n`` purchases after a
cutoff, where each purchase counts once per buyers line of its customer.

The count of joined rows per customer is (purchases after the cutoff) x
(buyers lines), so both tables are counted per customer first and only the
two per-customer aggregates are joined.  No purchase row is ever paired
with a buyers row, a customer holding a third of all purchases is just one
partially aggregated key, and both aggregates come out hash-partitioned on
customer_id, so the join adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.provenance import replay_trace
from ..operators.relational import salted_semi_join, top_k_all_or_none
from ..sources.sinks import save_outputs
from ..sources.tables import read_table
from ..sources.text import pair_text, write_text

CUTOFF = 1641013200  # 2022-01-01 05:00:00 UTC, epoch seconds; purchases must be strictly later
SUSPECT_CUSTOMER = "520"
DEFAULT_MIN_N = 3
REWARD = 100.0
REWARD_TEXT = " has won $100.0f"  # appended to the customer id, as the job has always printed it


def counted_purchases(purchases: DataFrame, customer: str | None = None,
                      cutoff: int = CUTOFF) -> DataFrame:
    """Purchases with a customer and strictly after the cutoff (optionally of one customer)."""
    keep = F.col("customer_id").isNotNull() & (F.col("epoch_s") > cutoff)
    if customer is not None:
        keep = keep & (F.col("customer_id") == customer)
    return purchases.where(keep)


def result(buyers: DataFrame, purchases: DataFrame, customer: str | None = None,
           min_n: int = DEFAULT_MIN_N, cutoff: int = CUTOFF) -> DataFrame:
    """customer_id and n, the purchases after the cutoff times the customer's buyers lines, for n >= min_n."""
    bought = (counted_purchases(purchases, customer, cutoff)
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_np")))
    lines = (buyers.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_nb")))
    return (bought.join(lines, "customer_id", "inner")
            .select("customer_id", (F.col("_np") * F.col("_nb")).alias("n"))
            .where(F.col("n") >= min_n))


def rewards(buyers: DataFrame, purchases: DataFrame, k: int = 3, **params) -> DataFrame:
    """The ``k`` customers with most counted purchases (ties by id text) each
    win the reward; with fewer than ``k`` repeat customers nobody wins."""
    top = top_k_all_or_none(result(buyers, purchases, **params), k,
                            [F.col("n").desc(), F.col("customer_id").asc()])
    return top.select("customer_id", "n", F.lit(REWARD).cast("float").alias("reward"),
                      F.concat(F.col("customer_id"), F.lit(REWARD_TEXT)).alias("message"))


def tap_predicate(customer: str | None = SUSPECT_CUSTOMER) -> Column:
    """Purchases of the suspect customer (exact text), or all of them."""
    return F.lit(True) if customer is None else F.col("customer_id") == customer


def tap(purchases: DataFrame, customer: str | None = SUSPECT_CUSTOMER) -> DataFrame:
    """Every purchase of the suspect customer, at any time."""
    return purchases.where(tap_predicate(customer)).select("rec_id", "customer_id", "item_id", "epoch_s")


def trace(purchases: DataFrame, customer: str | None = SUSPECT_CUSTOMER) -> DataFrame:
    """The whole purchases rows behind the tap, each once; buyers are not traced."""
    return replay_trace(purchases, tap_predicate(customer))


def tap_text(purchases: DataFrame, customer: str | None = SUSPECT_CUSTOMER) -> DataFrame:
    """The tap as nested-pair text lines, e.g. ``(520,(1934341722,1641013300))``."""
    t = tap(purchases, customer)
    return t.select("rec_id", pair_text("customer_id", ("item_id", "epoch_s")).alias("line"))


def result_rows(buyers: DataFrame, purchases: DataFrame, customer: str | None = None,
                min_n: int = DEFAULT_MIN_N, cutoff: int = CUTOFF) -> DataFrame:
    """customer_id, source, rec_id and epoch_s (null for buyers) of the rows behind each result customer.

    The rows of both sources are put together first and joined to the result
    keys in one left-semi join.  A hot customer's rows are dealt over several
    partitions by rec_id, so they fill no one task.
    """
    keys = result(buyers, purchases, customer, min_n, cutoff).select("customer_id")
    b = buyers.select("customer_id", F.lit("buyers").alias("source"), "rec_id", F.lit(None).cast("long").alias("epoch_s"))
    p = (counted_purchases(purchases, customer, cutoff)
         .select("customer_id", F.lit("purchases").alias("source"), "rec_id", "epoch_s"))
    return salted_semi_join(b.unionByName(p), keys, "customer_id", "rec_id")


def result_trace(buyers: DataFrame, purchases: DataFrame, customer: str | None = None,
                 min_n: int = DEFAULT_MIN_N, cutoff: int = CUTOFF) -> DataFrame:
    """(customer_id, source, rec_id): for each result customer its buyers
    lines and its purchases after the cutoff."""
    return result_rows(buyers, purchases, customer, min_n, cutoff).select("customer_id", "source", "rec_id")


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "buyers"), read_table(spark, data_dir, "purchases")


def repeat_customers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result(*_tables(spark, data_dir), **params)


def repeat_customer_rewards(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return rewards(*_tables(spark, data_dir), **params)


def repeat_customers_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return result_trace(*_tables(spark, data_dir), **params)


def repeat_customers_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap(read_table(spark, data_dir, "purchases"), **params)


def repeat_customers_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return trace(read_table(spark, data_dir, "purchases"), **params)


def repeat_customers_tap_text(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tap_text(read_table(spark, data_dir, "purchases"), **params)


def save(spark: SparkSession, data_dir: str, out_dir: str, customer: str = SUSPECT_CUSTOMER,
         **params) -> dict[str, str]:
    buyers, purchases = _tables(spark, data_dir)
    paths = save_outputs({"repeat_customers_tap": tap(purchases, customer),
                          "repeat_customers_trace": trace(purchases, customer),
                          "repeat_customers": result(buyers, purchases, **params)}, out_dir)
    text_path = f"{out_dir.rstrip('/')}/repeat_customers_tap_text"
    write_text(tap_text(purchases, customer), "line", text_path)
    paths["repeat_customers_tap_text"] = text_path
    return paths


REPEAT_CUSTOMERS_SQL = """
SELECT p.customer_id, count(*) AS n
FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id
WHERE p.epoch_s > 1641013200
GROUP BY p.customer_id HAVING count(*) >= 3
"""
REPEAT_CUSTOMERS_TAP_SQL = "SELECT rec_id, customer_id, item_id, epoch_s FROM purchases WHERE customer_id = '520'"
REPEAT_CUSTOMERS_TRACE_SQL = "SELECT * FROM purchases WHERE customer_id = '520'"
REPEAT_CUSTOMERS_TAP_TEXT_SQL = """
SELECT rec_id, '(' || coalesce(customer_id, 'null') || ',(' || coalesce(item_id, 'null') || ','
       || coalesce(CAST(epoch_s AS VARCHAR), 'null') || '))' AS line
FROM purchases WHERE customer_id = '520'
"""
REPEAT_CUSTOMER_REWARDS_SQL = f"""
WITH r AS ({REPEAT_CUSTOMERS_SQL}), t AS (SELECT * FROM r ORDER BY n DESC, customer_id LIMIT 3)
SELECT customer_id, n, CAST(100.0 AS FLOAT) AS reward, customer_id || ' has won $100.0f' AS message
FROM t WHERE (SELECT count(*) FROM t) = 3
"""
REPEAT_CUSTOMERS_RESULT_TRACE_SQL = f"""
WITH r AS ({REPEAT_CUSTOMERS_SQL})
SELECT customer_id, 'buyers' AS source, rec_id FROM buyers WHERE customer_id IN (SELECT customer_id FROM r)
UNION ALL
SELECT customer_id, 'purchases' AS source, rec_id FROM purchases
WHERE epoch_s > 1641013200 AND customer_id IN (SELECT customer_id FROM r)
"""
