"""Odd inputs that once gave wrong rows: line ends in fields, late retries, requests without time or amount."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.profile import head_sample
from txnrisk.plans import jobs
from txnrisk.session import CHECKPOINT_KEY, checkpoint_root
from txnrisk.sources.tables import SCORING_REQUESTS, TRANSACTIONS, read_table
from txnrisk.streaming.scoring import first_deliveries, request_stream
from txnrisk.streaming.user_features import run_user_feature_stream

NOON = dt.datetime(2026, 11, 29, 12)


def request(tid, received, time="2026-11-29 10:00:00", amount=10.0, user=7):
    # Made-up request for the test.
    return (tid, user, time, amount, "PURCHASE", "RETAIL", "WEB", "US", NOON + dt.timedelta(minutes=received))


def test_first_deliveries_of_a_much_repeated_transaction(spark, scratch):
    """Made-up requests: one transaction delivered 30,000 times, ids beyond 2^53 and no id at all."""
    landing, sink = os.path.join(scratch, "landing-hot"), os.path.join(scratch, "hot")
    big = 2**60 + 1
    once = spark.createDataFrame([request(big, 5), request(big, 3), request(big + 1, 4), request(None, 2), request(None, 1)], SCORING_REQUESTS)
    hot = spark.createDataFrame([request(1, 9)], SCORING_REQUESTS).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(29_999))))
    hot = hot.withColumn("received_at", F.col("received_at") + F.make_dt_interval(secs=F.abs(F.col("copy") - 20_000))).drop("copy")
    for part in (once.unionByName(hot), once):
        part.repartition(3).write.mode("append").parquet(landing)
        stream = first_deliveries(request_stream(spark, landing))
        writer = stream.writeStream.option("checkpointLocation", f"{sink}-checkpoint").trigger(availableNow=True)
        writer.format("parquet").start(sink).awaitTermination()
    found = [(r.transaction_id, r.received_at) for r in spark.read.parquet(sink).collect()]
    received = {r[0]: r[-1] for r in (request(1, 9), request(big, 3), request(big + 1, 4), request(None, 1))}
    assert len(found) == 4 and dict(found) == received


def test_stream_features_count_each_transaction_once(spark, scratch):
    landing = os.path.join(scratch, "landing-features-retries")
    batches = [
        [request(1, 1, "not a time"), request(2, 4, user=8), request(2, 3)],
        [request(1, 5), request(2, 6, user=9), request(3, 7, "2026-11-29 11:00:00"), request(4, 8, "2026-11-29 09:00:00")],
    ]
    history = spark.createDataFrame([], TRANSACTIONS)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCORING_REQUESTS).coalesce(1).write.parquet(f"{landing}/c{i}")
        found = run_user_feature_stream(spark, f"{landing}/c*/*.parquet", history, 99.0, os.path.join(scratch, "features-retries"))
    rows = {r.transaction_id: (r.user_id, r.is_late, r.transaction_frequency_last_24h_user) for r in found.collect()}
    assert rows == {2: (7, False, 0), 3: (7, False, 1), 4: (7, True, 0)}


def test_stream_features_keep_many_accounts_in_few_groups(spark, scratch):
    landing, folder = os.path.join(scratch, "landing-accounts"), os.path.join(scratch, "features-accounts")
    # Made-up history for the test: one payment of each account, as high as the account's number.
    user = F.col("id").alias("user_id")
    history = spark.range(1, 10_001).select(
        F.col("id").alias("transaction_id"), user, F.col("id").cast("double").alias("transaction_amount"),
        F.lit("2026-11-27 12:00:00").cast("timestamp_ntz").alias("timestamp"),
    )
    for i in range(2):
        requests = [request(20_000 * (i + 1) + n, n, user=n) for n in (1, 2, 9)]
        spark.createDataFrame(requests, SCORING_REQUESTS).coalesce(1).write.parquet(f"{landing}/c{i}")
        found = run_user_feature_stream(spark, f"{landing}/c*/*.parquet", history, 99.0, folder)
    means = {r.transaction_id: r.user_avg_amount_history for r in found.collect()}
    amount = request(1, 1)[3]
    assert means == {20_000 + n: n for n in (1, 2, 9)} | {40_000 + n: (n + amount) / 2 for n in (1, 2, 9)}
    assert spark.read.format("statestore").load(f"{folder}/checkpoint").count() <= 4096


def test_first_transactions_despite_a_much_repeated_id(spark):
    row = (7, 1.0, "PURCHASE", "RETAIL", "WEB", "US", NOON, 0)
    ids = spark.range(3000).select(F.when(F.col("id") < 2990, 1).otherwise(F.col("id")).alias("transaction_id"))
    names = [f.name for f in TRANSACTIONS.fields[1:]]
    rows = ids.crossJoin(spark.createDataFrame([row], TRANSACTIONS.__class__(TRANSACTIONS.fields[1:]))).select("transaction_id", *names)
    assert [r.transaction_id for r in head_sample(rows).orderBy("rank").collect()] == [1, 2990, 2991, 2992, 2993]
    assert head_sample(rows.limit(0)).count() == 0


def test_a_cluster_without_a_shared_folder_is_an_error():
    def session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, *default: default[0] if default else "/tables"))

    assert checkpoint_root(session("local[2]")).startswith("/tables/")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=CHECKPOINT_KEY):
            checkpoint_root(session(master))


def test_written_tables_hold_all_rows(spark, sf0001):
    found = jobs.clean_transactions(spark, sf0001)
    folders = {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()}
    assert folders == {"clean", "quarantine"}
    assert found.count() == read_table(spark, sf0001, "transactions").select("transaction_id").distinct().count()
