"""Hand-worked cases: window edges, scored labels, encoding, sampling and tree SHAP."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import bursts, features, history, metrics
from txnrisk.operators.encoding import assemble_features, fit_preprocessor, one_hot_encode, scaler_statistics
from txnrisk.operators.history import MICROS_PER_DAY, MICROS_PER_HOUR
from txnrisk.sources.tables import TRANSACTIONS

T = dt.datetime


def _tx(spark, rows):
    full = [
        (i, u, float(a) if a is not None else None, "PURCHASE", "RETAIL", "WEB", "US", ts, 0) for i, u, ts, a in rows
    ]
    return spark.createDataFrame(full, TRANSACTIONS)


WINDOW_ROWS = [
    (1, 1, T(2024, 1, 1, 0, 0, 0), 10),
    (2, 1, T(2024, 1, 1, 0, 4, 59, 500000), 2),
    (3, 1, T(2024, 1, 2, 0, 0, 0), 30),
    (4, 1, T(2024, 1, 2, 0, 0, 0), 18),
    (5, 2, T(2024, 1, 7, 4, 59, 59), 0),
    (6, 2, T(2024, 1, 7, 5, 0, 0), 5),
    (7, 3, T(2024, 1, 3, 1, 0, 0), 75),
]
# id: hour, weekday, gap, 24 h count, history mean, ratio, 3-row mean
WINDOW_EXPECTED = {
    1: (0, 0, -1.0, 0, 20.0, 1.0, 10.0),
    2: (0, 0, 299.5, 1, 10.0, 0.19999998, 6.0),
    3: (0, 1, 86100.5, 2, 6.0, 4.99999917, 14.0),
    4: (0, 1, 0.0, 2, 14.0, 1.28571419, 16.666667),
    5: (4, 6, -1.0, 0, 20.0, 1.0, 0.0),
    6: (5, 6, 1.0, 1, 0.0, 5000000.0, 2.5),
    7: (1, 2, -1.0, 0, 20.0, 1.0, 75.0),
}


def test_partitions_grow_with_rows(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 10)
    tx = _tx(spark, [(i, i % 50, T(2024, 1, 1, i % 24), i) for i in range(300)])
    assert features.user_timeline(tx).rdd.getNumPartitions() == 30


def test_partitions_of_bursts_grow_with_rows(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 10)
    tx = _tx(spark, [(i, i % 50, T(2024, 1, 1, i % 24), i) for i in range(300)])
    assert bursts.payment_bursts(tx).rdd.getNumPartitions() == 30


@pytest.mark.parametrize("bucket_us", [MICROS_PER_HOUR, MICROS_PER_DAY])
def test_busy_accounts_have_the_same_history(spark, bucket_us):
    # Repeated rows, equal times, missing amounts, and accounts on both sides of the limit.
    rows = [(i, i * i % 7 % 5, T(2024, 1, 1) + dt.timedelta(minutes=i * i % 997 * 15), None if i % 9 == 0 else i % 13)
            for i in range(400)]
    tx = _tx(spark, rows + rows[::3])
    ranges = (history.FREQUENCY_24H, history.TRAILING_7D)

    def found(busy_rows):
        seq = history.sequence_features(tx, ranges=ranges, bucket_us=bucket_us, busy_rows=busy_rows)
        return seq.select(*sorted(seq.columns)).orderBy("transaction_id").collect()

    whole = found(10_000)
    assert len(whole) == 400
    assert found(0) == whole
    assert found(100) == whole


@pytest.mark.parametrize("bucket_us", [MICROS_PER_HOUR, 6 * MICROS_PER_HOUR, MICROS_PER_DAY, 3_600_000])
def test_window_edge_cases(spark, bucket_us):
    tx = _tx(spark, WINDOW_ROWS)
    got = {r["transaction_id"]: r for r in features.build_feature_table(tx, bucket_us=bucket_us).collect()}
    roll = {r["transaction_id"]: r["rolling_mean_3"] for r in features.rolling_mean_amount(tx, bucket_us).collect()}
    for tid, (h, wd, gap, cnt, mean, ratio, mean3) in WINDOW_EXPECTED.items():
        r = got[tid]
        assert (r["hour_of_day"], r["day_of_week"]) == (h, wd)
        assert r["time_since_last_transaction_user"] == pytest.approx(gap)
        assert r["transaction_frequency_last_24h_user"] == cnt
        assert r["user_avg_amount_history"] == pytest.approx(mean)
        assert r["amount_deviation_from_avg"] == pytest.approx(ratio, rel=1e-7)
        assert roll[tid] == pytest.approx(mean3, rel=1e-6)


def test_history_does_not_depend_on_bucket_width_or_partitions(spark, sf0001):
    from txnrisk.sources.tables import read_table

    tx = read_table(spark, sf0001, "transactions")
    base = features.build_feature_table(tx).orderBy("transaction_id").collect()
    for bucket in (600_000_000, MICROS_PER_DAY):
        other = features.build_feature_table(tx.repartition(5), bucket_us=bucket).orderBy("transaction_id").collect()
        assert len(other) == len(base)
        for a, b in zip(base, other, strict=True):
            for k in a.asDict():
                x, y = a[k], b[k]
                if isinstance(x, float):
                    assert y == pytest.approx(x, rel=1e-9, abs=1e-9), (a["transaction_id"], k)
                else:
                    assert x == y, (a["transaction_id"], k)


def test_later_rows_change_no_earlier_value(spark):
    tx = _tx(spark, WINDOW_ROWS)
    more = tx.unionByName(_tx(spark, [(8, 1, T(2024, 1, 5), 99), (9, 3, T(2024, 2, 1), 1)]))
    a = {r["transaction_id"]: r for r in features.prior_mean_amount(tx).collect()}
    b = {r["transaction_id"]: r for r in features.prior_mean_amount(more).collect()}
    for tid, r in a.items():
        assert b[tid] == r


SCORED = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.5), (1, 0.3), (0, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(
        [("m", y, s) for y, s in SCORED], "model_version string, is_fraud int, score double"
    )


def test_f1_by_threshold_and_best(scored):
    f = {r["threshold"]: r["f1"] for r in metrics.f1_by_threshold(scored).collect()}
    assert f == pytest.approx({0.1: 6 / 11, 0.2: 3 / 5, 0.3: 2 / 3, 0.5: 4 / 7, 0.7: 2 / 3, 0.9: 2 / 5})
    best = metrics.optimal_threshold(scored).first()
    assert best["threshold"] == 0.3 and best["f1"] == pytest.approx(2 / 3)


def test_areas_and_confusion(scored):
    assert metrics.roc_auc(scored).first()["roc_auc"] == pytest.approx(11 / 15)
    assert metrics.pr_auc(scored).first()["pr_auc"] == pytest.approx(11 / 18)
    cells = {(r["actual"], r["predicted"]): r["count"] for r in metrics.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 3, (0, 1): 2, (1, 0): 1, (1, 1): 2}


def test_reversed_scores_give_complement(scored):
    rev = scored.withColumn("score", -F.col("score"))
    assert metrics.roc_auc(rev).first()["roc_auc"] == pytest.approx(1 - 11 / 15)


def test_risk_bands(spark):
    from txnrisk.functions import risk_level

    df = spark.createDataFrame([(0.2,), (0.3,), (0.7,), (None,)], "p double")
    assert [r[0] for r in df.select(risk_level("p")).collect()] == ["LOW", "MEDIUM", "HIGH", None]


def test_scaling_and_one_hot(spark):
    fit = spark.createDataFrame(
        [(1.0, "WEB"), (2.0, "ATM"), (3.0, "WEB")], "transaction_amount double, device_used string"
    )
    stats = scaler_statistics(fit, ("transaction_amount",)).first()
    assert stats["std"] == pytest.approx(math.sqrt(2 / 3))
    const = scaler_statistics(spark.createDataFrame([(5.0,)] * 3, "transaction_amount double"),
                              ("transaction_amount",)).first()
    assert const["scale"] == 1.0
    from txnrisk.operators.encoding import Preprocessor

    pre = Preprocessor([2.0], [stats["scale"]], {"device_used": ["ATM", "POS", "WEB"]},
                       ("transaction_amount",), ("device_used",))
    rows = spark.createDataFrame(
        [(1, 1.0, "ATM"), (2, 2.0, " web "), (3, 3.0, "KIOSK"), (4, None, None)],
        "transaction_id long, transaction_amount double, device_used string",
    ).withColumn("is_fraud", F.lit(0))
    got = {r["transaction_id"]: r["features"] for r in assemble_features(rows, pre).collect()}
    assert got[1][0] == pytest.approx(-1.224745, rel=1e-5)
    assert got[1][1:] == [1.0, 0.0, 0.0]
    assert got[2][1:] == [0.0, 0.0, 1.0]
    assert got[3][1:] == [0.0, 0.0, 0.0]
    assert got[4][0] is None and got[4][1:] == [0.0, 0.0, 0.0]
    assert one_hot_encode(rows, pre).count() == 4


def test_percentile_label_ties(spark):
    from txnrisk.operators.rules import score_cutoff

    scores = [0.0] * 62 + [0.25] * 36 + [0.5] * 2
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "transaction_id long, scenario_score double")
    cutoff = df.select(score_cutoff(df).alias("c")).first()["c"]
    assert cutoff == 0.25
    assert df.filter(F.col("scenario_score") >= cutoff).count() == 38


def test_head_sample_with_a_heavily_repeated_first_id(spark):
    from txnrisk.operators.profile import head_sample

    # Made-up rows: the smallest id is stored 30 times.
    first = [(1, 1, 1.0, "PURCHASE", "RETAIL", "WEB", "US", T(2026, 1, 1), 0)] * 30
    rest = [(i, 1, 1.0, "PURCHASE", "RETAIL", "WEB", "US", T(2026, 1, 1), 0) for i in range(2, 9)]
    df = spark.createDataFrame(first + rest, TRANSACTIONS)
    got = head_sample(df).orderBy("rank").collect()
    assert [r["transaction_id"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
