"""Reports on live models and inputs against plain pandas versions of the same figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from txnrisk.operators import history
from txnrisk.operators.features import build_feature_table_full
from txnrisk.plans import jobs, landing
from txnrisk.sources.tables import read_table


def test_importance_matches_row_values(spark, sf0001):
    got = jobs.global_feature_importance(spark, sf0001).toPandas().sort_values("slot")
    shap = np.array(jobs.shap_contributions(spark, sf0001).select("shap").toPandas()["shap"].tolist())
    tops = jobs.top_contributions(spark, sf0001).select(F.explode("top_features.feature").alias("f")).toPandas()["f"]
    assert np.allclose(got["mean_abs_shap"], np.abs(shap).mean(axis=0))
    share = got["feature"].map(tops.value_counts() / len(shap)).fillna(0.0)
    assert np.allclose(got["top5_share"], share)
    assert got.sort_values("importance_rank")["mean_abs_shap"].is_monotonic_decreasing
    assert got["top5_share"].sum() == pytest.approx(5)


def _drift(a: pd.Series, b: pd.Series, numeric: bool):
    a, b = a.dropna(), b.dropna()
    if a.empty or b.empty:
        return None
    values = np.union1d(a.unique(), b.unique())
    if numeric:
        cumulative = [np.searchsorted(np.sort(x), values, side="right") / len(x) for x in (a, b)]
        return np.abs(cumulative[0] - cumulative[1]).max()
    return sum(abs((a == v).mean() - (b == v).mean()) for v in values) / 2


def test_landed_rows_are_cut_into_partitions_by_their_number(spark, sf0001, monkeypatch):
    lines, stored = jobs.ingest_transaction_csv(spark, sf0001), read_table(spark, sf0001, "transactions")
    few = landing.add_landed(stored, lines)
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100)
    many = landing.add_landed(stored, lines)
    assert many.rdd.getNumPartitions() == -(-(stored.count() + lines.count()) // 100)
    assert many.count() == few.count() and many.exceptAll(few).isEmpty()


def test_loading_landed_files_again_changes_nothing(spark, sf0001):
    once = jobs.load_landed_transactions(spark, sf0001)
    lines = jobs.ingest_transaction_csv(spark, sf0001)
    again = landing.add_landed(once.drop("origin"), lines)
    assert again.filter("origin <> 'history'").count() == 0
    assert again.drop("origin").exceptAll(once.drop("origin")).count() == 0
    assert again.count() == once.count()
