"""Synthetic labelled transactions shaped like a given history.

The generator takes its size, accounts and time span from real tables: as
many rows as the history holds, accounts drawn uniformly from the account
table (with their home countries), times uniform over the history's span.
Amounts are log-normal (mu 3, sigma 1), categories uniform.  Labels come
from the scenario rules with exactly the requested fraud share, then 1%
label noise.  Every draw is a hash of (seed, tag, row), so the table is the
same at any partition count.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.config import (
    COUNTRIES,
    DEVICES,
    FRAUD_RATIO,
    HOME_COUNTRIES,
    LABEL_NOISE,
    MERCHANT_CATEGORIES,
    SEED,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
)
from txnrisk.functions import uniform
from txnrisk.operators.ranking import bucketed_rank
from txnrisk.operators.rules import gated, scenario_flags
from txnrisk.session import stored


def _pick(values, tag: str, seed: int) -> F.Column:
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.floor(uniform(tag, F.col("id"), seed) * F.lit(len(values))).cast("int") + 1
    return F.element_at(arr, idx)


def assign_home_countries(transactions: DataFrame, seed: int = SEED) -> DataFrame:
    """A home country for every account, drawn evenly and always the same for one account.

    Stands in for an account table when transactions come without one; where
    the account transacts plays no part.
    """
    place = F.floor(uniform("home", "user_id", seed) * F.lit(len(HOME_COUNTRIES))).cast("int") + 1
    countries = F.array(*[F.lit(c) for c in HOME_COUNTRIES])
    return transactions.select("user_id").distinct().select("user_id", F.element_at(countries, place).alias("home_country"))


def generate_transactions(
    user_homes: DataFrame,
    n_rows: int,
    start: str,
    span_seconds: int,
    seed: int = SEED,
    levels: int = 10,
) -> DataFrame:
    """Unlabelled synthetic rows: ids ascend with time, accounts from `user_homes`."""
    spark = user_homes.sparkSession
    accounts = user_homes.select("user_id").distinct()
    n_users = accounts.agg(F.count(F.lit(1))).scalar()
    users = accounts.withColumn("_u", uniform("account", F.col("user_id"), seed))
    users = users.withColumn("_b", F.floor(F.col("_u") * F.lit(float(1 << levels))).cast("int")).withColumn(
        "_g", F.lit(0)
    )
    users = bucketed_rank(users, ["_g"], [("_b", False)], [F.asc("_u"), F.asc("user_id")], out="_idx")
    # Ids follow time order (ties by draw id), ranked within hour buckets.  All other columns are
    # drawn from the id after the rows have moved.
    rows = spark.range(n_rows).withColumn(
        "_sec", F.floor(uniform("time", F.col("id"), seed) * F.lit(float(span_seconds))).cast("long")
    )
    rows = rows.withColumn("_h", F.floor(F.col("_sec") / 3600).cast("long")).withColumn("_g", F.lit(0))
    rows = bucketed_rank(rows, ["_g"], [("_h", False)], [F.asc("_sec"), F.asc("id")], out="transaction_id")
    place = (F.floor(uniform("user", F.col("id"), seed) * n_users) + 1).cast("long")
    rows = rows.select("id", "transaction_id", "_sec", place.alias("_idx")).join(users.select("user_id", "_idx"), "_idx")
    z = F.sqrt(F.lit(-2.0) * F.log(uniform("amount1", F.col("id"), seed))) * F.cos(
        F.lit(2 * math.pi) * uniform("amount2", F.col("id"), seed)
    )
    return rows.select(
        "transaction_id",
        "user_id",
        F.exp(F.lit(3.0) + z).alias("transaction_amount"),
        _pick(TRANSACTION_TYPES, "type", seed).alias("transaction_type"),
        _pick(MERCHANT_CATEGORIES, "merchant", seed).alias("merchant_category"),
        _pick(DEVICES, "device", seed).alias("device_used"),
        _pick(COUNTRIES, "country", seed).alias("location_country"),
        F.timestamp_add("SECOND", F.col("_sec"), F.lit(start).cast("timestamp_ntz")).alias("timestamp"),
    )


def label_generated(
    rows: DataFrame,
    user_homes: DataFrame,
    fraud_ratio: float = FRAUD_RATIO,
    noise: float = LABEL_NOISE,
    seed: int = SEED,
    levels: int = 10,
) -> DataFrame:
    """Scenario labels with exactly ceil(ratio x n) frauds before noise.

    Frauds are the rows of highest score, then lowest draw, then lowest id.  Only the last of them is
    looked up, and each row is compared with it.  `rows` are read several times, so they should be stored.
    """
    others = [c for c in TRANSACTION_COLUMNS if c in rows.columns and c != "location_country"]
    flags = scenario_flags(rows.withColumn("_country", F.col("location_country")), user_homes, keep=(*others, "_country"))
    scored = gated(flags, seed).select(*others, F.col("_country").alias("location_country"), "scenario_score")
    scored = stored(scored, "generated_transactions", "scored")
    score, draw = F.col("scenario_score"), uniform("exact", "transaction_id", seed)
    last = _last_fraud(scored.select("transaction_id", "scenario_score", draw.alias("draw")), fraud_ratio, levels)
    if last is None:
        return scored.withColumn("is_fraud", F.lit(0)).select(*TRANSACTION_COLUMNS)
    first_of_score = (draw < last["draw"]) | ((draw == last["draw"]) & (F.col("transaction_id") <= last["transaction_id"]))
    label = ((score > last["scenario_score"]) | ((score == last["scenario_score"]) & first_of_score)).cast("int")
    flip = uniform("noise", "transaction_id", seed) < F.lit(noise)
    return scored.withColumn("is_fraud", F.when(flip, 1 - label).otherwise(label)).select(*TRANSACTION_COLUMNS)


def _last_fraud(draws: DataFrame, fraud_ratio: float, levels: int) -> Row | None:
    """The row at place ceil(ratio x n), found in its bucket of (score, draw); None without rows."""
    draws = draws.withColumn("bucket", F.floor(F.col("draw") * F.lit(float(1 << levels))).cast("int"))
    sizes = draws.groupBy("scenario_score", "bucket").count().orderBy(F.desc("scenario_score"), "bucket").collect()
    left = math.ceil(Fraction(str(fraud_ratio)) * sum(s["count"] for s in sizes))
    for size in sizes if left else ():
        if left <= size["count"]:
            same = draws.filter((F.col("scenario_score") == size["scenario_score"]) & (F.col("bucket") == size["bucket"]))
            return same.orderBy("draw", "transaction_id").offset(left - 1).first()
        left -= size["count"]
    return None


def generate_like(transactions: DataFrame, user_homes: DataFrame, seed: int = SEED) -> DataFrame:
    """A labelled synthetic table with the size, accounts and span of the given history."""
    stats = transactions.agg(
        F.count_distinct("transaction_id").alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    ).first()
    span = max(1, int((stats["hi"] - stats["lo"]).total_seconds()))
    rows = generate_transactions(user_homes, int(stats["n"]), str(stats["lo"]), span, seed)
    return label_generated(stored(rows, "generated_transactions", "rows"), user_homes, seed=seed)


# Reference SQL (DuckDB dialect) over tables registered under their own names.
ASSIGN_HOME_COUNTRIES_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM transactions)
SELECT user_id, ['BR', 'US', 'UK', 'FR', 'DE'][1 + CAST(floor(
         5 * ((('0x' || substr(md5('42:home:' || user_id), 1, 8))::BIGINT + 0.5) / 4294967296)) AS INTEGER)] AS home_country
FROM u
"""
