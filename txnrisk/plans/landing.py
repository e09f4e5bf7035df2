"""Landed CSV exports joined to the stored history, and the live model checked on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import TRANSACTION_COLUMNS
from txnrisk.functions import ratio_or_zero
from txnrisk.operators import metrics
from txnrisk.operators.features import feature_columns, history_frame
from txnrisk.operators.history import partitions_for
from txnrisk.operators.trees import TreeModel, predict
from txnrisk.sources.csv_files import INGEST_TRANSACTION_CSV_SQL


def add_landed(transactions: DataFrame, ingested: DataFrame) -> DataFrame:
    """One row per transaction id of the history or of the valid landed lines.

    A stored row wins over landed lines of its id; among landed lines the
    first by file name and line number does, so loading files twice, or in
    another order, changes nothing.  One aggregation on the id decides both;
    its partitions grow in number with the rows, not in size.
    """
    content = F.struct(*[c for c in TRANSACTION_COLUMNS if c != "transaction_id"], "origin").alias("content")
    stored_rows = transactions.withColumn("origin", F.lit("history")).select(
        "transaction_id", content, F.struct(F.lit(0).alias("source"), F.lit("").alias("file_name"),
                                            F.lit(0).cast("long").alias("line_no")).alias("place")
    )
    landed = ingested.filter(F.col("status") == "ok").withColumn("origin", F.lit("landed")).select(
        "transaction_id", content, F.struct(F.lit(1).alias("source"), "file_name", "line_no").alias("place")
    )
    partitions = partitions_for(transactions.sparkSession, transactions.count() + ingested.count())
    rows = stored_rows.unionByName(landed).repartition(partitions, "transaction_id")
    first = rows.groupBy("transaction_id").agg(F.min_by("content", "place").alias("content"))
    return first.select("transaction_id", "content.*")


def score_landed(combined: DataFrame, model: TreeModel) -> DataFrame:
    """Day, label and fraud probability of every landed row with a time.

    Features come from the whole history of each account that landed rows
    touch; other accounts are left out before the history windows.
    """
    timed = combined.filter(F.col("timestamp").isNotNull())
    touched = timed.filter(F.col("origin") == "landed").select("user_id").distinct()
    rows = history_frame(timed.join(touched, "user_id", "left_semi"))
    feats = feature_columns(rows, F.lit(model.fill_mean)).filter(F.col("origin") == "landed")
    return predict(feats, model).select(
        "transaction_id", F.to_date("timestamp").alias("day"), "is_fraud", F.col("fraud_probability").alias("score")
    )


def daily_quality(scored: DataFrame, threshold: float) -> DataFrame:
    """Per day: rows, frauds, alerts, hits, precision, recall, mean probability and ROC area."""
    alert, fraud = F.col("score") >= F.lit(threshold), F.col("is_fraud") == 1
    days = scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fraud).alias("fraud_count"),
        F.count_if(alert).alias("alerts"),
        F.count_if(alert & fraud).alias("caught"),
        F.avg("score").alias("mean_probability"),
    )
    areas = metrics.roc_auc(scored, ("day",)).select("day", "roc_auc")
    return days.join(areas, "day", "left").select(
        "day", "rows", "fraud_count", "alerts", "caught",
        ratio_or_zero(F.col("caught"), F.col("alerts")).alias("precision"),
        ratio_or_zero(F.col("caught"), F.col("fraud_count")).alias("recall"),
        "mean_probability", "roc_auc",
    )


# Reference SQL (DuckDB dialect) over tables registered under their own names.
LOAD_LANDED_TRANSACTIONS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM transactions),
i AS (SELECT * FROM ({INGEST_TRANSACTION_CSV_SQL}) WHERE status = 'ok'),
l AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS place FROM i)
SELECT {", ".join(f'"{c}"' for c in TRANSACTION_COLUMNS)}, 'history' AS origin FROM h
UNION ALL
SELECT {", ".join(f'"{c}"' for c in TRANSACTION_COLUMNS)}, 'landed' FROM l
WHERE place = 1 AND transaction_id NOT IN (SELECT transaction_id FROM h)
"""
