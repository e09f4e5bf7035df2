"""Bursts of payments in quick succession, a sign that stolen cards are tried out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import RAPID_AMOUNT_SHARE, RAPID_GAP_SECONDS
from txnrisk.functions import epoch_micros, norm_text
from txnrisk.operators.history import DEFAULT_BUCKET_US, gap_seconds, mean_of, partitions_for, sequence_features


def payment_bursts(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Each account's bursts that include a payment flagged by `rule_rapid_small`.

    A burst goes on as long as each payment comes less than 300 s after the one before it, for any
    length of time.  Rows find the start of their burst within their own stretch of time, or take the
    last start of earlier stretches, so no account is ordered in one task.  The parts of a burst are
    added up within each stretch first.
    """
    partitions = partitions_for(transactions.sparkSession, transactions.count())
    seq = sequence_features(transactions, ("user_id",), bucket_us=bucket_us)
    amount, gap = F.col("transaction_amount"), gap_seconds()
    mean3 = mean_of(amount, F.col("prev_amount_1"), F.col("prev_amount_2"))
    opens = F.coalesce(gap >= F.lit(RAPID_GAP_SECONDS), F.lit(True))
    rows = seq.select(
        "user_id", "transaction_id", "timestamp", amount, norm_text("merchant_category").alias("category"), "is_fraud",
        F.coalesce(~opens & (amount < F.lit(RAPID_AMOUNT_SHARE) * mean3), F.lit(False)).alias("small"),
        F.when(opens, F.col("timestamp")).alias("opened"),
        F.floor(epoch_micros("timestamp") / F.lit(bucket_us)).alias("stretch"),
    ).repartition(partitions, "user_id", "stretch")
    earlier = Window.partitionBy("user_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("user_id", "stretch").agg(F.max("opened").alias("opened"))
    last = last.repartition(partitions, "user_id").select("user_id", "stretch", F.max("opened").over(earlier).alias("before"))
    here = Window.partitionBy("user_id", "stretch").orderBy("timestamp", "transaction_id")
    start = F.coalesce(F.max("opened").over(here.rowsBetween(Window.unboundedPreceding, 0)), F.col("before"))
    parts = rows.join(last, ["user_id", "stretch"]).withColumn("burst_start", start).groupBy("user_id", "stretch", "burst_start").agg(
        F.max("timestamp").alias("burst_end"),
        F.count("*").alias("txn_count"),
        F.count_if("small").alias("small_payments"),
        F.collect_set("category").alias("categories"),
        F.sum("transaction_amount").alias("total_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    )
    found = parts.repartition(partitions, "user_id", "burst_start").groupBy("user_id", "burst_start").agg(
        F.max("burst_end").alias("burst_end"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("small_payments").alias("small_payments"),
        F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).cast("long").alias("merchant_categories"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("fraud_count").alias("fraud_count"),
    )
    return found.where("small_payments > 0")


# Reference SQL (DuckDB dialect) over tables registered under their own names.
PAYMENT_BURSTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
s AS (
  SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w AS gap,
         avg(transaction_amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean3
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
),
b AS (
  SELECT *, coalesce(gap < 300000000 AND transaction_amount < 0.5 * mean3, false) AS small,
         sum(CASE WHEN gap < 300000000 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id) AS burst
  FROM s
)
SELECT user_id, min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS txn_count,
       count(*) FILTER (small) AS small_payments,
       count(DISTINCT upper(trim(merchant_category))) AS merchant_categories,
       sum(transaction_amount) AS total_amount, count(*) FILTER (is_fraud = 1) AS fraud_count
FROM b GROUP BY user_id, burst HAVING count(*) FILTER (small) > 0
"""
