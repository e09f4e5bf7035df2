"""Observed fraud probabilities for model scores.

Models trained on balanced classes give scores far above the true share of fraud. Calibration maps each
score to a probability that rises with it and fits the labels best (isotonic regression).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.metrics import score_counts
from txnrisk.session import materialize


def calibrate_scores(scored: DataFrame) -> DataFrame:
    """Per model version and distinct score: rows, fraud and the calibrated probability.

    `scored` holds usable scores (model_version, score, is_fraud).  Rows are reduced to one per distinct
    score first.  Versions, which are few, are fitted one by one and never influence each other.
    """
    counts = score_counts(scored).withColumn("rows", F.col("pos") + F.col("neg"))
    counts = materialize(counts.withColumn("rate", F.col("pos") / F.col("rows")).withColumnRenamed("threshold", "score"))
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows", predictionCol="calibrated_probability")
    parts = [counts.limit(0).withColumn("calibrated_probability", F.lit(0.0))]
    for version in counts.select("model_version").distinct().collect():
        own = counts.where(F.col("model_version") == version[0])
        parts.append(fit.fit(own).transform(own))
    found = reduce(DataFrame.unionByName, parts)
    return found.select("model_version", "score", "rows", F.col("pos").alias("fraud_count"), "calibrated_probability")
