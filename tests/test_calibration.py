"""Calibrated probabilities against pooling neighbours one by one."""

from __future__ import annotations

import random

import pytest

from txnrisk.operators.calibration import calibrate_scores
from txnrisk.plans import jobs


def pooled(counts: list[tuple[int, int]]) -> list[float]:
    """Merge neighbours (fraud, rows) as long as the share of fraud falls."""
    blocks = []
    for fraud, rows in counts:
        blocks.append([fraud, rows, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [fraud / rows for fraud, rows, scores in blocks for _ in range(scores)]


def test_calibration_matches_pooling(spark):
    rng = random.Random(3)
    rows = [("four", s, y) for s, y in ((0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1))]
    rows += [("many", (s := rng.randrange(200) / 200), int(rng.random() < s * s)) for _ in range(3000)]
    rows += [("one", 0.5, 1), ("one", 0.5, 0), ("one", 0.5, 0)]
    table = spark.createDataFrame(rows, "model_version string, score double, is_fraud int")
    found = calibrate_scores(table).orderBy("model_version", "score").collect()
    assert [r.calibrated_probability for r in found if r.model_version == "four"] == [0, 0.5, 0.5, 1]
    for version in ("many", "one"):
        own = [r for r in found if r.model_version == version]
        assert [r.calibrated_probability for r in own] == pytest.approx(pooled([(r.fraud_count, r.rows) for r in own]))
    assert calibrate_scores(table.limit(0)).count() == 0


def test_calibrated_scores_keep_the_number_of_frauds(spark, sf0001):
    rows = jobs.calibrate_scores(spark, sf0001).toPandas()
    for _, own in rows.sort_values("score").groupby("model_version"):
        assert own.calibrated_probability.is_monotonic_increasing
        assert (own["rows"] * own.calibrated_probability).sum() == pytest.approx(own.fraud_count.sum())
