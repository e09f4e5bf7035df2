"""Session helpers: settings the jobs rely on and where durable state lives."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Jobs that cut lineage, save models or keep stream state write below it.
    Where the setting is absent in a session of one local process, a folder in
    the warehouse takes its place; on a cluster that is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "txnrisk-checkpoints")
    return root


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of `job` under the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), job, run_id)


def stored(df, job: str, table: str = "result"):
    """Write `df` as a Parquet table of a fresh run of `job`, and read it from there."""
    path = os.path.join(job_folder(df.sparkSession, job), table)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df):
    """Cut lineage: write `df` once to the session's checkpoint folder and read it back.

    Used where a job reads the same intermediate several times (statistics,
    then the rows).  A reliable checkpoint survives executor loss; the folder
    comes from `spark.checkpoint.dir`.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
