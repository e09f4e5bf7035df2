"""Continuous scoring of gateway requests with Structured Streaming.

Requests arrive as Parquet files in a landing folder.  Of each transaction the
first-received delivery counts: the earliest of the micro-batch in which it
first arrives.  The batch scoring expressions and SHAP
reasons run unchanged on each micro-batch, and a file sink with a checkpoint
gives exactly-once output: a restarted query resumes from its last committed
batch without losing or repeating rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions import norm_text, parse_event_time
from txnrisk.operators.trees import TreeModel
from txnrisk.plans.scoring import score_parsed_requests
from txnrisk.sources.tables import SCORING_REQUESTS

# Python workers receive this module's code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The delivery received first of each transaction in a partition of a micro-batch.

    Rows are thinned out whenever they have doubled, so repeated deliveries take no memory.
    """

    def thinned(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        keys = rows.select(["transaction_id", "received_at"]).to_pandas(integer_object_nulls=True)
        first = keys.sort_values("received_at", kind="mergesort").drop_duplicates("transaction_id").index
        return rows.take(pa.array(first)).to_batches()

    held, new, kept = [], 0, 0
    for batch in batches:
        held.append(batch)
        new += len(batch)
        if new > kept:
            held = thinned(held)
            new, kept = 0, sum(map(len, held))
    if held:
        yield from thinned(held)


def normalise_requests(raw: DataFrame) -> DataFrame:
    """Per-row typing of requests (no deduplication): event time, normalised text."""
    return raw.select(
        "transaction_id",
        "user_id",
        parse_event_time("timestamp").alias("event_time"),
        "transaction_amount",
        norm_text("transaction_type").alias("transaction_type"),
        norm_text("merchant_category").alias("merchant_category"),
        norm_text("device_used").alias("device_used"),
        norm_text("location_country").alias("location_country"),
        "received_at",
    )


def request_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of request files, oldest file first."""
    reader = spark.readStream.schema(SCORING_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def first_deliveries(requests: DataFrame) -> DataFrame:
    """The delivery of each transaction that was received first.

    Deliveries of one micro-batch are thinned out before and after they meet by transaction id, so
    a much repeated transaction is one row per partition by then. Spark's own state of
    known ids drops what comes in later micro-batches.
    """
    thinned = requests.mapInArrow(_earliest, SCORING_REQUESTS)
    return thinned.repartition("transaction_id").mapInArrow(_earliest, SCORING_REQUESTS).dropDuplicates(["transaction_id"])


def scored_stream(requests: DataFrame, model: TreeModel) -> DataFrame:
    """First delivery per transaction, scored and explained."""
    return score_parsed_requests(normalise_requests(first_deliveries(requests)), model)


def start_scoring_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    model: TreeModel,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring query: landing files in, Parquet results appended to `sink`."""
    out = scored_stream(request_stream(spark, landing, files_per_batch), model)
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def read_scored(spark: SparkSession, sink: str) -> DataFrame:
    """Results committed by the scoring query so far."""
    return spark.read.parquet(sink).select(
        "transaction_id", "user_id", "fraud_probability", "is_fraud", "threshold_used", "risk_level", "top_features"
    )


def run_scoring_stream(
    spark: SparkSession, landing: str, folder: str, model: TreeModel, files_per_batch: int | None = 1
) -> DataFrame:
    """Process every landed file to completion and return the committed results."""
    q = start_scoring_stream(spark, landing, f"{folder}/sink", f"{folder}/checkpoint", model, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_scored(spark, f"{folder}/sink")
