"""Corpus preparation: from raw documents to token ids, one stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import byte_bpe, decontaminate, languages, repeats, simhash
from txnrisk.session import job_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be found."""
    return languages.with_language(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has."""
    return repeats.without_repeats(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, in place of the text."""
    return byte_bpe.encode(docs, byte_bpe.default_ranks())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("repeated_passages", no_repeated_passages),
    ("benchmark", no_benchmark_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each is written to the shared folder and read by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
