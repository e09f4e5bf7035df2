"""Approximate profiles against the exact ones, generated tables, and models trained with MLlib."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.functions import uniform
from txnrisk.operators import encoding, rules
from txnrisk.plans import jobs, synth


def test_approximate_quartiles_are_near_the_exact_ones(spark, sf0001):
    exact = {r.column_name: r for r in jobs.describe_columns(spark, sf0001).collect()}
    for r in jobs.approx_describe_columns(spark, sf0001).collect():
        known = exact[r.column_name]
        assert (r["count"], r["min"], r["max"]) == (known["count"], known["min"], known["max"])
        assert r["mean"] == pytest.approx(known["mean"])
        for q in ("q25", "q50", "q75"):
            assert r[q] == pytest.approx(known[q], rel=0.02, abs=0.02)


def test_approximate_roc_area_is_near_the_exact_one(spark, sf0001):
    exact = {r.model_version: r.roc_auc for r in jobs.roc_auc(spark, sf0001).collect()}
    found = {r.model_version: r.roc_auc for r in jobs.approx_roc_auc(spark, sf0001).collect()}
    assert found == pytest.approx(exact, abs=1e-3) and len(found) == 3


def test_generated_transactions_look_like_their_model(spark, sf0001):
    found = jobs.generate_labelled_transactions(spark, sf0001)
    rows = found.agg(F.count("*"), F.countDistinct("transaction_id"), F.avg("is_fraud"), F.min("transaction_amount")).first()
    assert rows[0] == rows[1] > 1000 and 0.01 < rows[2] < 0.6 and rows[3] >= 0
    assert set(found.columns) >= {"user_id", "timestamp", "location_country", "is_fraud"}


def test_generated_labels_need_no_further_shuffle(spark, sf0001):
    found = jobs.generate_labelled_transactions(spark, sf0001)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_generated_frauds_are_the_rows_of_highest_score(spark):
    hours = ["01:10", "12:00", "02:30", "13:00", "03:45", "14:00", "01:20", "15:00"]
    rows = spark.createDataFrame(
        [(i, i, 10.0, "PURCHASE", "RETAIL", "WEB", "us", f"2026-01-02 {h}:00") for i, h in enumerate(hours * 5)],
        "transaction_id long, user_id long, transaction_amount double, transaction_type string, merchant_category string, "
        "device_used string, location_country string, timestamp string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    homes = spark.createDataFrame([(i, "US") for i in range(40)], "user_id long, home_country string")
    scores = rules.gated(rules.scenario_flags(rows, homes)).withColumn("draw", uniform("exact", "transaction_id"))
    ranked = [r.transaction_id for r in scores.orderBy(F.desc("scenario_score"), "draw", "transaction_id").collect()]
    for share, frauds in ((0.03, 2), (0.1, 4), (0.5, 20), (1, 40), (0, 0)):
        found = synth.label_generated(rows, homes, share, noise=0.0).collect()
        assert {r.transaction_id for r in found if r.is_fraud} == set(ranked[:frauds])
        assert len(found) == 40 and {r.location_country for r in found} == {"us"}


def test_saved_bundle_scores_as_before(spark, sf0001):
    rows = jobs.save_load_model_bundle(spark, sf0001).toPandas()
    assert len(rows) > 500 and not rows.transaction_id.duplicated().any()
    assert (rows.fraud_probability == rows.reloaded_probability).all()
    assert (rows.decision == (rows.fraud_probability >= rows.threshold)).all() and rows.fraud_probability.between(0, 1).all()


def test_baselines_have_metrics_of_the_test_rows(spark, sf0001):
    found = {r.model: r for r in jobs.baseline_models(spark, sf0001).collect()}
    assert set(found) == {"logistic_regression", "random_forest"}
    assert all(0 <= r[m] <= 1 for r in found.values() for m in ("roc_auc", "pr_auc", "f1"))


def test_ten_thousand_categories_are_encoded(spark):
    countries = [f"C{i:05d}" for i in range(10_000)]
    vocabulary = {"transaction_type": ["A", "B"], "merchant_category": [], "device_used": ["X"], "location_country": countries}
    encoder = encoding.Preprocessor([0.0] * 7, [1.0] * 7, vocabulary)
    columns = "transaction_id long, transaction_type string, merchant_category string, device_used string, location_country string"
    rows = [(1, "a", None, "x", " c00003 "), (2, None, "q", "y", "unseen"), (3, "B", "q", "X", "C09999")]
    found = encoding.one_hot_encode(spark.createDataFrame(rows, columns), encoder).orderBy("transaction_id").collect()
    assert all(len(r.onehot) == 10_003 and set(r.onehot) <= {0.0, 1.0} for r in found)
    assert [[i for i, x in enumerate(r.onehot) if x] for r in found] == [[0, 2, 6], [], [1, 2, 10_002]]
