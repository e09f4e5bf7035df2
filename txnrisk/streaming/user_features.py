"""Per-account history features kept current as scoring requests stream in.

Of each transaction only the delivery received first counts, whatever account a
retry names; if its time cannot be read, the transaction is left out.
Each account's state holds its latest known time, the count and sum of its
known amounts and the times of the last 24 hours.  State starts from the stored
history: one summary row per account, which the first micro-batch takes in
before its requests, so later ones never read the history again.  It is updated by every request in arrival order, (received_at, transaction_id).  A request timed before the account's
latest known time is flagged late and gets cold-start features, yet still
joins the history.  `applyInPandasWithState` keeps the state in the
checkpointed state store, so micro-batch boundaries and restarts never change
the result.  Accounts are dealt out to a fixed number of groups, which Python
is called for, and the state of a group has an entry for each of its accounts.
"""

from __future__ import annotations

import sys
from bisect import bisect_right, insort

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from txnrisk.config import MICROS_PER_DAY, RATIO_EPSILON
from txnrisk.functions import epoch_micros
from txnrisk.operators.cleaning import distinct_transactions
from txnrisk.session import job_folder
from txnrisk.streaming.scoring import first_deliveries, normalise_requests, request_stream

# Python workers receive this module's code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = (
    "transaction_id long, user_id long, event_time timestamp_ntz, is_late boolean, "
    "time_since_last_transaction_user double, transaction_frequency_last_24h_user long, "
    "user_avg_amount_history double, amount_deviation_from_avg double"
)
# One entry for each account of a group.
STATE_SCHEMA = (
    "user_id array<long>, last_us array<long>, n_amt array<long>, sum_amt array<double>, times array<array<long>>"
)
SUMMARY_COLUMNS = ("user_id", "h_last_us", "h_n_amt", "h_sum_amt", "h_times")
# Calling Python costs more than the work on one account, so accounts are dealt out to this many groups.
# The state of a running stream depends on the number.
ACCOUNT_GROUPS = 4096


def history_summary(transactions: DataFrame, history_end: str | None = None, window_us: int = MICROS_PER_DAY) -> DataFrame:
    """Per account: latest time, count and sum of amounts, and the times of its last 24 hours.

    Aggregated per account with partial aggregation; only rows within 24 h of
    the account's latest time are collected into the time list.
    """
    rows = distinct_transactions(transactions).filter(F.col("timestamp").isNotNull())
    if history_end is not None:
        rows = rows.filter(F.col("timestamp") < F.lit(history_end).cast("timestamp_ntz"))
    rows = rows.select("user_id", epoch_micros("timestamp").alias("_us"), "transaction_amount")
    agg = rows.groupBy("user_id").agg(
        F.max("_us").alias("h_last_us"),
        F.count("transaction_amount").alias("h_n_amt"),
        F.sum("transaction_amount").alias("h_sum_amt"),
    )
    recent = (
        rows.join(agg.select("user_id", "h_last_us"), "user_id")
        .filter(F.col("_us") > F.col("h_last_us") - F.lit(window_us))
        .groupBy("user_id")
        .agg(F.collect_list("_us").alias("h_times"))
    )
    return agg.join(recent, "user_id", "left")


def _advance(fill_mean: float, window_us: int):
    def update(key, batches, state):
        accounts = {user: known for user, *known in zip(*state.get)} if state.exists else {}
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        history = pdf[pdf["is_history"]]
        for user, last_us, n_amt, sum_amt, times in zip(*(history[c].tolist() for c in SUMMARY_COLUMNS)):
            accounts[user] = last_us, n_amt, 0.0 if pd.isna(sum_amt) else sum_amt, sorted(int(x) for x in times)
        pdf = pdf[~pdf["is_history"]].sort_values(["received_at", "transaction_id"], kind="mergesort")
        out = []
        for r in pdf.itertuples(index=False):
            last_us, n_amt, sum_amt, times = accounts.get(r.user_id, (None, 0, 0.0, []))
            t = int(r.event_us)
            amt = None if pd.isna(r.transaction_amount) else float(r.transaction_amount)
            late = last_us is not None and t < last_us
            if late:
                gap, count, mean, ratio = -1.0, 0, fill_mean, 1.0
            else:
                gap = (t - last_us) / 1e6 if last_us is not None else -1.0
                count = len(times) - bisect_right(times, t - window_us)
                prior = sum_amt / n_amt if n_amt > 0 else None
                mean = prior if prior is not None else fill_mean
                ratio = amt / (prior + RATIO_EPSILON) if (amt is not None and prior is not None) else 1.0
            out.append((int(r.transaction_id), int(r.user_id), r.event_time, late, gap, count, mean, ratio))
            insort(times, t)
            last_us = t if last_us is None else max(last_us, t)
            if amt is not None:
                n_amt += 1
                sum_amt += amt
            del times[: bisect_right(times, last_us - window_us)]
            accounts[int(r.user_id)] = last_us, n_amt, sum_amt, times
        state.update(tuple(map(list, zip(*((user, *known) for user, known in accounts.items())))))
        if out:
            yield pd.DataFrame(
                out,
                columns=[
                    "transaction_id",
                    "user_id",
                    "event_time",
                    "is_late",
                    "time_since_last_transaction_user",
                    "transaction_frequency_last_24h_user",
                    "user_avg_amount_history",
                    "amount_deviation_from_avg",
                ],
            )

    return update


def user_feature_stream(requests: DataFrame, summary: DataFrame, fill_mean: float,
                        window_us: int = MICROS_PER_DAY) -> DataFrame:
    """Streaming request features with late flags, per account in arrival order.

    `requests` holds one delivery of each transaction. `summary` is a stream of `history_summary` rows
    that all arrive with the first requests or before them.
    """
    parsed = normalise_requests(requests).filter(F.col("event_time").isNotNull())
    parsed = parsed.withColumn("event_us", epoch_micros("event_time"))
    # Whole numbers are never null, as pandas would turn them into floats.
    known = summary.where("user_id is not null").withColumns(
        {"is_history": F.lit(True), "transaction_id": F.lit(0).cast("long"), "event_us": F.lit(0).cast("long")}
    )
    fresh = parsed.withColumns({"is_history": F.lit(False), "h_last_us": F.lit(0).cast("long"), "h_n_amt": F.lit(0).cast("long")})
    arriving = fresh.unionByName(known, allowMissingColumns=True).select(
        "transaction_id", "event_time", "event_us", "transaction_amount", "received_at", "is_history", *SUMMARY_COLUMNS,
        F.pmod(F.xxhash64("user_id"), F.lit(ACCOUNT_GROUPS)).alias("account_group"),
    )
    return arriving.groupBy("account_group").applyInPandasWithState(
        _advance(float(fill_mean), window_us),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _history_folder(transactions: DataFrame, history_end: str | None, folder: str) -> str:
    """Where the summary of the history lies; it is written once for all runs of a stream.

    A table of one row, written last, names the folder, so a run that broke off leaves no half of a summary.
    """
    spark = transactions.sparkSession
    try:
        return spark.read.parquet(f"{folder}/history").agg(F.min("path")).first()[0]
    except AnalysisException:
        path = job_folder(spark, "account_history")
        history_summary(transactions, history_end).write.parquet(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{folder}/history")
        return path


def _run(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Append all rows available now to Parquet files in `sink`."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    query: StreamingQuery = writer.trigger(availableNow=True).start(sink)
    query.awaitTermination()


def run_user_feature_stream(
    spark: SparkSession,
    landing: str,
    transactions: DataFrame,
    fill_mean: float,
    folder: str,
    history_end: str | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Process every landed file to completion and return the committed features.

    One query keeps first deliveries and a second one their accounts' state, each with its own
    checkpoint below `folder`; a later call with the same folder goes on from there. The second
    reads without a limit of files, so it takes whole micro-batches of the first and keeps the
    order of arrival. The history is summarised on the first call alone.
    """
    history = _history_folder(transactions, history_end, folder)
    summary = spark.readStream.schema(spark.read.parquet(history).schema).parquet(history)
    arrived = request_stream(spark, landing, files_per_batch)
    _run(first_deliveries(arrived), f"{folder}/first", f"{folder}/first_checkpoint")
    features = user_feature_stream(request_stream(spark, f"{folder}/first"), summary, fill_mean)
    _run(features, f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/sink")
