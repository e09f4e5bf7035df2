"""Runnable jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every function takes (spark, root) where `root` is the folder holding one
Parquet dataset per table.  The work itself lives in `txnrisk.operators`,
`txnrisk.sources` and `txnrisk.plans`; these functions only wire tables to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import bursts, calibration, cleaning, features, metrics, profile, rules
from txnrisk.operators.trees import TreeModel, load_tree_model
from txnrisk.plans import landing, monitoring, scoring, synth
from txnrisk.session import stored
from txnrisk.sources import requests as request_source
from txnrisk.sources.tables import read_table


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


def _homes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_homes")


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def latest_model(spark: SparkSession, root: str) -> TreeModel:
    """The most recently trained model of the registry, with its slots and trees."""
    return load_tree_model(
        read_table(spark, root, "model_registry"),
        read_table(spark, root, "model_slots"),
        read_table(spark, root, "model_nodes"),
    )


# ---- history features -------------------------------------------------------


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return features.build_feature_table(_tx(spark, root))


def frequency_last_24h(spark: SparkSession, root: str) -> DataFrame:
    return features.frequency_last_24h(_tx(spark, root))


def prior_mean_amount(spark: SparkSession, root: str) -> DataFrame:
    return features.prior_mean_amount(_tx(spark, root))


def rolling_mean_amount(spark: SparkSession, root: str) -> DataFrame:
    return features.rolling_mean_amount(_tx(spark, root))


def trailing_mean_amount(spark: SparkSession, root: str) -> DataFrame:
    return features.trailing_mean_amount(_tx(spark, root))


def user_timeline(spark: SparkSession, root: str) -> DataFrame:
    return features.user_timeline(_tx(spark, root))


def fill_median(spark: SparkSession, root: str) -> DataFrame:
    return features.fill_median(_tx(spark, root))


# ---- cleaning and profiles ----------------------------------------------------


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean and quarantined rows, written as one table each and read back."""
    kept, quarantined = cleaning.split_clean(cleaning.clean_transactions(_tx(spark, root)))
    return stored(kept, "clean_transactions", "clean").unionByName(
        stored(quarantined, "clean_transactions", "quarantine")
    )


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_summary(_tx(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_columns(_tx(spark, root))


def approx_describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_describe_columns(_tx(spark, root))


def head_sample(spark: SparkSession, root: str) -> DataFrame:
    return profile.head_sample(_tx(spark, root))


def fraud_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return profile.fraud_rate_by_segment(_tx(spark, root))


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.daily_fraud_summary(_tx(spark, root))


def user_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.user_risk_profile(_tx(spark, root), _homes(spark, root))


def account_skew_report(spark: SparkSession, root: str) -> DataFrame:
    return profile.account_skew_report(_tx(spark, root))


# ---- scenario rules and labels -------------------------------------------------


def rule_high_value(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_high_value(_tx(spark, root))


def rule_unusual_location(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_unusual_location(_tx(spark, root), _homes(spark, root))


def rule_unusual_hour(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_unusual_hour(_tx(spark, root))


def rule_rapid_small(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_rapid_small(_tx(spark, root))


def rule_high_value_global(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_high_value_global(_tx(spark, root))


def rule_merchant_velocity(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_merchant_velocity(_tx(spark, root))


def payment_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.payment_bursts(_tx(spark, root))


def scenario_score(spark: SparkSession, root: str) -> DataFrame:
    return rules.scenario_score(_tx(spark, root), _homes(spark, root))


def percentile_labels(spark: SparkSession, root: str) -> DataFrame:
    return rules.percentile_labels(_tx(spark, root), _homes(spark, root))


def percentile_labels_exact(spark: SparkSession, root: str) -> DataFrame:
    return rules.percentile_labels_exact(_tx(spark, root), _homes(spark, root))


def label_transactions(spark: SparkSession, root: str) -> DataFrame:
    return rules.label_transactions(_tx(spark, root), _homes(spark, root))


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_hit_counts(_tx(spark, root), _homes(spark, root))


# ---- model evaluation over exported scores -------------------------------------


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(metrics.usable_scores(_scores(spark, root)))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(metrics.usable_scores(_scores(spark, root)))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(metrics.usable_scores(_scores(spark, root)))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_roc_auc(metrics.usable_scores(_scores(spark, root)))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_curve(metrics.usable_scores(_scores(spark, root)))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_auc(metrics.usable_scores(_scores(spark, root)))


def f1_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.f1_by_threshold(metrics.usable_scores(_scores(spark, root)))


def optimal_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.optimal_threshold(metrics.usable_scores(_scores(spark, root)))


def threshold_grid_sweep(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_grid_sweep(metrics.usable_scores(_scores(spark, root)))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return metrics.model_comparison(metrics.usable_scores(_scores(spark, root)))


def evaluate_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of every model version, written as a table and read back."""
    return stored(metrics.evaluate_at_thresholds(metrics.usable_scores(_scores(spark, root))), "evaluate_model_versions")


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrate_scores(metrics.usable_scores(_scores(spark, root)))


def fraud_amount_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.fraud_amount_by_threshold(metrics.usable_scores(_scores(spark, root)), _tx(spark, root))


def risk_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.risk_level_counts(_scores(spark, root))


def decide_and_band(spark: SparkSession, root: str) -> DataFrame:
    return metrics.decide_and_band(_scores(spark, root))


# ---- scoring with the stored model ------------------------------------------


def parse_scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    return request_source.parse_scoring_requests(read_table(spark, root, "scoring_requests"))


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scored requests, written as a table and read back."""
    requests = read_table(spark, root, "scoring_requests")
    return stored(scoring.score_requests(requests, latest_model(spark, root)), "score_requests")


def score_requests_with_history(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_requests_with_history(
        read_table(spark, root, "scoring_requests"), _tx(spark, root), latest_model(spark, root)
    )


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    return scoring.predict_probability(_tx(spark, root), latest_model(spark, root))


def shap_contributions(spark: SparkSession, root: str) -> DataFrame:
    return scoring.shap_contributions(_tx(spark, root), latest_model(spark, root))


def top_contributions(spark: SparkSession, root: str) -> DataFrame:
    return scoring.top_contributions(_tx(spark, root), latest_model(spark, root))


def global_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.global_feature_importance(_tx(spark, root), latest_model(spark, root))


def request_drift_report(spark: SparkSession, root: str) -> DataFrame:
    fill_mean = latest_model(spark, root).fill_mean
    return monitoring.request_drift_report(read_table(spark, root, "scoring_requests"), _tx(spark, root), fill_mean)


# ---- encoding and sampling ------------------------------------------------------


def _all_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with categories and labels, written once to the checkpoint folder."""
    from txnrisk.session import materialize

    return materialize(features.build_feature_table_full(_tx(spark, root)))


def _labelled_features(spark: SparkSession, root: str, feats: DataFrame | None = None) -> DataFrame:
    from txnrisk.operators.encoding import fit_rows

    return fit_rows(feats if feats is not None else features.build_feature_table_full(_tx(spark, root)))


def _preprocessor(spark: SparkSession, root: str, feats: DataFrame | None = None):
    from txnrisk.operators.encoding import fit_preprocessor

    return fit_preprocessor(_labelled_features(spark, root, feats))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.encoding import category_vocabulary as vocab

    rows = cleaning.distinct_transactions(_tx(spark, root)).filter("timestamp IS NOT NULL AND is_fraud IS NOT NULL")
    return vocab(rows)


def scaler_statistics(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.encoding import scaler_statistics as stats

    return stats(_labelled_features(spark, root))


def feature_slot_names(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.encoding import feature_slot_names as names

    return names(_preprocessor(spark, root), spark)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.encoding import standard_scale as scale

    feats = _all_features(spark, root)
    return scale(feats, _preprocessor(spark, root, feats))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.encoding import one_hot_encode as onehot

    feats = _all_features(spark, root)
    return onehot(feats, _preprocessor(spark, root, feats))


def assembled_features(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.encoding import assemble_features

    feats = _all_features(spark, root)
    return assemble_features(feats, _preprocessor(spark, root, feats))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.sampling import stratified_split as split

    return split(_labelled_features(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.sampling import stratified_folds as folds

    return folds(_labelled_features(spark, root))


def _labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    return assembled_features(spark, root).filter("is_fraud IS NOT NULL")


def minority_neighbours(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.sampling import minority_neighbours as nbrs

    return nbrs(_labelled_vectors(spark, root))


def approx_minority_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Near neighbours from the nearest boxes only, at a cost per row that hardly grows with the table."""
    from txnrisk.operators.sampling import minority_neighbours as nbrs

    return nbrs(_labelled_vectors(spark, root), exact=False)


def smote_resample(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.operators.sampling import smote_resample as smote

    return smote(_labelled_vectors(spark, root))


# ---- CSV exchange -------------------------------------------------------------------


def ingest_transaction_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed and quarantined lines; each kind is also written as a table of its own."""
    from txnrisk.session import job_folder
    from txnrisk.sources import csv_files

    lines = stored(csv_files.ingest_transaction_csv(read_table(spark, root, "txn_csv_lines")), "ingest_transaction_csv")
    csv_files.write_ingested(lines, job_folder(spark, "ingest_transaction_csv"))
    return lines


def load_landed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """History and landed rows as one written table; bad lines go to a quarantine table."""
    lines = ingest_transaction_csv(spark, root)
    return stored(landing.add_landed(_tx(spark, root), lines), "load_landed_transactions")


def monitor_live_model(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality of the latest model on newly landed transactions."""
    model = latest_model(spark, root)
    scored = stored(landing.score_landed(load_landed_transactions(spark, root), model), "monitor_live_model")
    return landing.daily_quality(scored, model.threshold)


def export_transactions_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every transaction row as CSV under a fresh job folder and read it back."""
    from txnrisk.session import job_folder
    from txnrisk.sources.csv_files import export_transactions_csv as export

    return export(_tx(spark, root), job_folder(spark, "export_transactions_csv"))


# ---- generation and training -------------------------------------------------------


def assign_home_countries(spark: SparkSession, root: str) -> DataFrame:
    """Drawn home countries, written as a table that labelling can use as its account table."""
    return stored(synth.assign_home_countries(_tx(spark, root)), "assign_home_countries")


def generate_labelled_transactions(spark: SparkSession, root: str) -> DataFrame:
    return synth.generate_like(_tx(spark, root), _homes(spark, root))


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """One setting of the search space on SMOTE-balanced training rows; test rows scored."""
    from txnrisk.plans import training
    from txnrisk.session import job_folder

    data = training.prepare_training(_tx(spark, root), fit_on="labelled")
    model = training.gbt(training.DEFAULT_SETTING).fit(data.train)
    model.write().overwrite().save(f"{job_folder(spark, 'train_boosted_trees')}/model")
    return training.holdout_scores(model, data)


def randomized_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean F1 of 20 random settings; the best one is refitted and published with the results."""
    return randomized_search_fast(spark, root).drop("fold_f1", "scored_rows")


def randomized_search_fast(spark: SparkSession, root: str) -> DataFrame:
    """The same search with the F1 of every fold and the number of rows scored."""
    from txnrisk.plans import publishing, search, training
    from txnrisk.session import job_folder

    data = training.prepare_training(_tx(spark, root), fit_on="labelled")
    binned = search.bin_training(data.train)
    tried, best = search.randomized_search(spark, binned)
    model = search.refit(binned, best)
    fill_mean = training.history_fill(_tx(spark, root))
    tables = publishing.model_tables(spark, model, data.preprocessor, "searched", training.DEFAULT_THRESHOLD, fill_mean)
    version = publishing.publish(spark, job_folder(spark, "randomized_search"), tables | {"search": tried})
    return spark.read.parquet(f"{version}/search.parquet")


def baseline_models(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.plans import training

    return training.baseline_models(training.prepare_training(_tx(spark, root), fit_on="labelled"))


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.plans import training
    from txnrisk.session import job_folder

    return training.train_fraud_model(_tx(spark, root), job_folder(spark, "train_fraud_model"))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    from txnrisk.plans import retraining

    return retraining.walk_forward_backtest(_tx(spark, root))


def retrain_and_promote(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the better of the latest stored model and a new one under a fresh job folder."""
    from txnrisk.plans import retraining
    from txnrisk.session import job_folder

    return retraining.retrain_and_promote(_tx(spark, root), latest_model(spark, root), job_folder(spark, "promoted"))


def save_load_model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Save encoder, model and threshold together, reload them and rescore the test rows.

    Returns each test row's probability from the trained model and from the
    reloaded bundle, with the threshold decision of each.
    """
    from txnrisk.operators.encoding import assemble_features
    from txnrisk.plans import training
    from txnrisk.session import job_folder

    data = training.prepare_training(_tx(spark, root), fit_on="train")
    model = training.gbt(training.DEFAULT_SETTING).fit(data.train)
    before = training.holdout_scores(model, data)
    threshold = metrics.optimal_threshold(
        before.select(F.lit("m").alias("model_version"), "is_fraud", F.col("fraud_probability").alias("score"))
    ).first()["threshold"]
    folder = job_folder(spark, "model_bundle")
    training.save_bundle(spark, folder, data.preprocessor, model, threshold)
    bundle = training.load_bundle(spark, folder)
    feats = features.build_feature_table_full(_tx(spark, root)).join(
        data.test.select("transaction_id"), "transaction_id", "left_semi"
    )
    again = training.fraud_probability(bundle.model, training.to_vectors(assemble_features(feats, bundle.preprocessor)))
    return before.join(again.select("transaction_id", F.col("fraud_probability").alias("reloaded_probability")),
                       "transaction_id").select(
        "transaction_id",
        "is_fraud",
        "fraud_probability",
        "reloaded_probability",
        F.lit(bundle.threshold).alias("threshold"),
        (F.col("reloaded_probability") >= F.lit(bundle.threshold)).cast("int").alias("decision"),
    )
