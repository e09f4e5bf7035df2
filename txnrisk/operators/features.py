"""Per-account history and calendar features of every transaction.

All of them come from one pass of `sequence_features`: a shuffle on
(account, time bucket), windows inside each bucket, and a small per-bucket
summary that carries earlier buckets forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import MICROS_PER_DAY, RATIO_EPSILON
from txnrisk.functions import norm_text
from txnrisk.operators.history import (
    DEFAULT_BUCKET_US,
    FREQUENCY_24H,
    RangeWindow,
    gap_seconds,
    mean_of,
    sequence_features,
)
from txnrisk.operators.ranking import exact_quantiles

HISTORY_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "time_since_last_transaction_user",
    "transaction_frequency_last_24h_user",
    "user_avg_amount_history",
    "amount_deviation_from_avg",
)


def prior_mean(seq: DataFrame) -> Column:
    """Mean of the non-null amounts of earlier rows, null when there is none."""
    return F.try_divide(F.col("prior_amount_sum"), F.col("prior_amount_rows").cast("double"))


def amount_ratio(amount: Column, mean: Column) -> Column:
    """amount / (mean + 1e-6); null when either side is null."""
    return F.try_divide(amount, mean + F.lit(RATIO_EPSILON))


def overall_mean_amount(transactions: DataFrame, amount_col: str = "transaction_amount") -> Column:
    """Mean non-null amount of the distinct timed transactions, as a scalar subquery.

    Only (id, amount) of timed rows are shuffled to remove repeats, so the
    scalar never re-runs the history windows.
    """
    rows = transactions.filter(F.col("timestamp").isNotNull()).select("transaction_id", amount_col)
    return rows.dropDuplicates(["transaction_id"]).agg(F.avg(amount_col)).scalar()


def history_frame(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US, ranges=(FREQUENCY_24H,)) -> DataFrame:
    """Deduplicated rows with a time, with every per-account sequence column."""
    return sequence_features(transactions, ("user_id",), ranges=tuple(ranges), bucket_us=bucket_us)


def feature_columns(seq: DataFrame, fill_mean: Column) -> DataFrame:
    """The six model features on a `history_frame` result.

    The ratio is computed before the history mean is filled, so first rows
    get 1.0 rather than amount / fill.
    """
    amt = F.col("transaction_amount")
    pm = prior_mean(seq)
    gap = gap_seconds()
    return seq.withColumns(
        {
            "hour_of_day": F.hour("timestamp"),
            "day_of_week": F.weekday("timestamp"),
            "time_since_last_transaction_user": F.coalesce(gap, F.lit(-1.0)),
            "transaction_frequency_last_24h_user": (F.col("last24h_rows") - 1).cast("long"),
            "user_avg_amount_history": F.coalesce(pm, fill_mean),
            "amount_deviation_from_avg": F.coalesce(amount_ratio(amt, pm), F.lit(1.0)),
        }
    )


def build_feature_table(
    transactions: DataFrame,
    fill_mean: float | Column | None = None,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Add the six per-account history and calendar features to every transaction.

    One row per transaction id with a time.  Per account, rows are ordered by
    (time, id).  hour_of_day 0-23; day_of_week Monday 0 to Sunday 6; the gap
    in seconds since the previous row (-1 on the first); the count of the
    account's other rows in (t - 24 h, t]; the mean amount of earlier rows,
    filled with `fill_mean` (default: the mean amount of all rows) where there
    is none; and amount / (that mean + 1e-6), 1.0 where the mean or the amount
    is missing.
    """
    seq = history_frame(transactions, bucket_us)
    if fill_mean is None:
        fill = overall_mean_amount(transactions)
    elif isinstance(fill_mean, Column):
        fill = fill_mean
    else:
        fill = F.lit(float(fill_mean))
    feats = feature_columns(seq, fill)
    return feats.select(
        "transaction_id",
        "user_id",
        "timestamp",
        "transaction_amount",
        *HISTORY_FEATURES,
    )


def build_feature_table_full(transactions: DataFrame, fill_mean=None, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """`build_feature_table` keeping the categorical columns and the label for encoding."""
    seq = history_frame(transactions, bucket_us)
    fill = overall_mean_amount(transactions) if fill_mean is None else (
        fill_mean if isinstance(fill_mean, Column) else F.lit(float(fill_mean)))
    feats = feature_columns(seq, fill)
    return feats.select(
        "transaction_id",
        "user_id",
        "timestamp",
        "transaction_amount",
        "transaction_type",
        "merchant_category",
        "device_used",
        "location_country",
        "is_fraud",
        *HISTORY_FEATURES[:],
    )


def frequency_last_24h(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """The account's other rows in (t - 24 h, t] for every transaction."""
    seq = sequence_features(transactions, ("user_id",), ranges=(FREQUENCY_24H,), bucket_us=bucket_us)
    return seq.select(
        "transaction_id",
        "user_id",
        "timestamp",
        (F.col("last24h_rows") - 1).cast("long").alias("frequency_last_24h"),
    )


def prior_mean_amount(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Mean amount of the account's earlier rows and the ratio to it, unfilled."""
    seq = sequence_features(transactions, ("user_id",), bucket_us=bucket_us)
    pm = prior_mean(seq)
    return seq.select(
        "transaction_id",
        "user_id",
        pm.alias("prior_mean_amount"),
        amount_ratio(F.col("transaction_amount"), pm).alias("amount_ratio"),
    )


def rolling_mean_amount(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Mean of this and up to two previous amounts, and the account's overall mean."""
    seq = sequence_features(transactions, ("user_id",), bucket_us=bucket_us)
    return seq.select(
        "transaction_id",
        "user_id",
        mean_of(F.col("transaction_amount"), F.col("prev_amount_1"), F.col("prev_amount_2")).alias("rolling_mean_3"),
        F.try_divide(F.col("seq_amount_sum"), F.col("seq_amount_rows").cast("double")).alias("user_mean_amount"),
    )


def trailing_mean_amount(
    transactions: DataFrame,
    period_us: int = 7 * MICROS_PER_DAY,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Mean non-null amount of the account's rows in [t - period, t), same instant excluded."""
    rw = RangeWindow("trail", period_us, "before")
    seq = sequence_features(transactions, ("user_id",), ranges=(rw,), bucket_us=bucket_us)
    return seq.select(
        "transaction_id",
        "user_id",
        F.col("trail_amount_rows").alias("trailing_rows"),
        F.when(F.col("trail_amount_rows") > 0, F.col("trail_amount_sum") / F.col("trail_amount_rows")).alias(
            "trailing_mean_amount"
        ),
    )


def user_timeline(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Position of each row in its account's (time, id) order, and the account's row count."""
    seq = sequence_features(transactions, ("user_id",), bucket_us=bucket_us)
    return seq.select("transaction_id", "user_id", "timestamp", "seq", F.col("seq_rows").alias("user_rows"))


def fill_median(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """History mean filled with the median amount of all rows instead of the mean.

    The deviation is computed before the fill, so first rows keep 1.0.
    """
    seq = history_frame(transactions, bucket_us, ranges=())
    med = exact_quantiles(seq.select("transaction_amount"), [], "transaction_amount", [0.5]).select("q0").scalar()
    pm = prior_mean(seq)
    return seq.select(
        "transaction_id",
        F.coalesce(pm, med).alias("user_avg_amount_history"),
        F.coalesce(amount_ratio(F.col("transaction_amount"), pm), F.lit(1.0)).alias("amount_deviation_from_avg"),
    )


def merchant_sequences(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Sequence columns per (account, normalised merchant category)."""
    rows = transactions.withColumn("merchant_category", norm_text("merchant_category"))
    return sequence_features(rows.filter(F.col("merchant_category").isNotNull()),
                             ("user_id", "merchant_category"), bucket_us=bucket_us)


# Reference SQL (DuckDB dialect) over tables registered under their own names;
# tests compare each job above with it.
BUILD_FEATURE_TABLE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
f AS (
  SELECT transaction_id, user_id, "timestamp", transaction_amount,
         epoch_us("timestamp") AS us,
         lag(epoch_us("timestamp")) OVER w AS prev_us,
         avg(transaction_amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
         count(*) OVER (PARTITION BY user_id ORDER BY epoch_us("timestamp")
                        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) - 1 AS cnt
  FROM t
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
)
SELECT transaction_id, user_id, "timestamp", transaction_amount,
       CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
       coalesce((us - prev_us) / 1e6, -1.0) AS time_since_last_transaction_user,
       CAST(cnt AS BIGINT) AS transaction_frequency_last_24h_user,
       coalesce(pm, (SELECT avg(transaction_amount) FROM t)) AS user_avg_amount_history,
       coalesce(transaction_amount / (pm + 1e-6), 1.0) AS amount_deviation_from_avg
FROM f
"""

FREQUENCY_LAST_24H_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL)
SELECT transaction_id, user_id, "timestamp",
       CAST(count(*) OVER (PARTITION BY user_id ORDER BY epoch_us("timestamp")
                           RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS frequency_last_24h
FROM t
"""

PRIOR_MEAN_AMOUNT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
f AS (
  SELECT transaction_id, user_id, transaction_amount,
         avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM t
)
SELECT transaction_id, user_id, pm AS prior_mean_amount,
       transaction_amount / (pm + 1e-6) AS amount_ratio
FROM f
"""

ROLLING_MEAN_AMOUNT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL)
SELECT transaction_id, user_id,
       avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean_3,
       avg(transaction_amount) OVER (PARTITION BY user_id) AS user_mean_amount
FROM t
"""

TRAILING_MEAN_AMOUNT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
f AS (
  SELECT transaction_id, user_id,
         count(transaction_amount) OVER r AS n, sum(transaction_amount) OVER r AS s
  FROM t
  WINDOW r AS (PARTITION BY user_id ORDER BY epoch_us("timestamp")
               RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, user_id, CAST(n AS BIGINT) AS trailing_rows,
       CASE WHEN n > 0 THEN s / n END AS trailing_mean_amount
FROM f
"""

USER_TIMELINE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL)
SELECT transaction_id, user_id, "timestamp",
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id) AS BIGINT) AS seq,
       CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS user_rows
FROM t
"""

FILL_MEDIAN_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
f AS (
  SELECT transaction_id, transaction_amount,
         avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM t
)
SELECT transaction_id,
       coalesce(pm, (SELECT quantile_cont(transaction_amount, 0.5) FROM t)) AS user_avg_amount_history,
       coalesce(transaction_amount / (pm + 1e-6), 1.0) AS amount_deviation_from_avg
FROM f
"""
