"""Readers for the Parquet tables the jobs consume.

Each table has a declared schema; reading through it keeps column types
stable and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("device_used", T.StringType()),
        T.StructField("location_country", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

USER_HOMES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("opened_at", T.TimestampNTZType()),
    ]
)

TXN_CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("device_used", T.StringType()),
        T.StructField("location_country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("fill_mean", T.DoubleType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("n_trees", T.IntegerType()),
    ]
)

MODEL_SLOTS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

MODEL_NODES = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("split_value", T.DoubleType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
        T.StructField("tree_weight", T.DoubleType()),
    ]
)

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "user_homes": USER_HOMES,
    "txn_csv_lines": TXN_CSV_LINES,
    "scoring_requests": SCORING_REQUESTS,
    "model_scores": MODEL_SCORES,
    "model_registry": MODEL_REGISTRY,
    "model_slots": MODEL_SLOTS,
    "model_nodes": MODEL_NODES,
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under folder `root` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
