"""Table profiles: size, fraud rates, column statistics and account summaries.

Every job aggregates with partial (map-side) aggregation before any shuffle,
so a hot account or a few categorical values never concentrate raw rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import CATEGORICAL_COLUMNS, MICROS_PER_HOUR
from txnrisk.functions import epoch_micros, norm_text, safe_ratio
from txnrisk.operators.cleaning import distinct_transactions
from txnrisk.operators.ranking import exact_quantiles

DESCRIBED_COLUMNS = ("transaction_id", "user_id", "transaction_amount", "is_fraud")
QUARTILES = (0.25, 0.5, 0.75)


def _label_counts() -> list:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    ]


def _fraud_rate() -> F.Column:
    return safe_ratio(F.col("fraud_count"), F.col("labelled")).alias("fraud_rate")


def dataset_summary(transactions: DataFrame) -> DataFrame:
    """Stored rows, distinct transactions, labelled and fraud counts, fraud rate, accounts."""
    raw_rows = transactions.agg(F.count(F.lit(1))).scalar()
    d = distinct_transactions(transactions)
    s = d.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.count_distinct("user_id").alias("users"),
    )
    return s.select(
        raw_rows.cast("long").alias("raw_rows"),
        F.col("transactions").cast("long"),
        F.col("labelled").cast("long"),
        F.col("fraud_count").cast("long"),
        _fraud_rate(),
        F.col("users").cast("long"),
    )


def _long_values(transactions: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    d = distinct_transactions(transactions)
    stacked = d.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("x")
    )
    return stacked.select("x.column_name", "x.v")


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count("v").cast("long").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def describe_columns(transactions: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column."""
    long = _long_values(transactions, columns)
    q = exact_quantiles(long, ["column_name"], "v", QUARTILES).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    return _moments(long).join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_describe_columns(transactions: DataFrame, columns=DESCRIBED_COLUMNS, accuracy: int = 100000) -> DataFrame:
    """As describe_columns, with quartiles from a mergeable sketch (rank error <= count / accuracy)."""
    long = _long_values(transactions, columns)
    m = long.groupBy("column_name").agg(
        F.count("v").cast("long").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q"),
    )
    return m.select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def head_sample(transactions: DataFrame, n: int = 5) -> DataFrame:
    """The n transactions with the smallest ids, columns as stored, ranked 1..n."""
    # One narrow scan finds the next id above the last, so repeats of an id cost nothing
    # and at most n ids reach the driver.
    ids, found = transactions.select("transaction_id"), []
    while len(found) < n:
        above = ids.filter(F.col("transaction_id") > found[-1]) if found else ids
        least = above.agg(F.min("transaction_id")).first()[0]
        if least is None:
            break
        found.append(least)
    first_ids = transactions.sparkSession.createDataFrame([(i,) for i in found], "transaction_id long")
    rows = distinct_transactions(transactions.join(F.broadcast(first_ids), "transaction_id", "left_semi"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy("transaction_id")).cast("int"))
    return ranked.select("rank", *transactions.columns)


def fraud_rate_by_segment(transactions: DataFrame) -> DataFrame:
    """Rows, labelled rows, fraud count and rate per value of five dimensions."""
    d = distinct_transactions(transactions)
    dims = [F.struct(F.lit(c).alias("dimension"), norm_text(c).alias("value")) for c in CATEGORICAL_COLUMNS]
    dims.append(F.struct(F.lit("hour_of_day").alias("dimension"), F.hour("timestamp").cast("string").alias("value")))
    stacked = d.select(F.explode(F.array(*dims)).alias("d"), "is_fraud").select("d.dimension", "d.value", "is_fraud")
    g = stacked.groupBy("dimension", "value").agg(*_label_counts())
    return g.select(
        "dimension",
        "value",
        F.col("rows").cast("long"),
        F.col("labelled").cast("long"),
        F.col("fraud_count").cast("long"),
        _fraud_rate(),
    )


def daily_fraud_summary(transactions: DataFrame) -> DataFrame:
    """Daily rows, active accounts, amount, labelled rows and fraud rate."""
    d = distinct_transactions(transactions).filter(F.col("timestamp").isNotNull())
    g = d.groupBy(F.to_date("timestamp").alias("day")).agg(
        *_label_counts(),
        F.count_distinct("user_id").alias("users"),
        F.sum("transaction_amount").alias("total_amount"),
    )
    return g.select(
        "day",
        F.col("rows").cast("long"),
        F.col("users").cast("long"),
        "total_amount",
        F.col("labelled").cast("long"),
        F.col("fraud_count").cast("long"),
        _fraud_rate(),
    )


def user_risk_profile(transactions: DataFrame, user_homes: DataFrame) -> DataFrame:
    """Per-account activity, labels, spend, countries and share of rows away from home.

    Rows are aggregated per account and per (account, country) before the
    home country joins in, so the join sees one row per account or per
    account-country pair, never the raw rows.
    """
    d = distinct_transactions(transactions).withColumn("_country", norm_text("location_country"))
    per_user = d.groupBy("user_id").agg(
        *_label_counts(),
        F.sum("transaction_amount").alias("total_amount"),
        F.max("transaction_amount").alias("max_amount"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    per_country = d.groupBy("user_id", "_country").agg(F.count(F.lit(1)).alias("_n"))
    homes = user_homes.select("user_id", norm_text("home_country").alias("home_country"))
    countries = (
        per_country.join(homes, "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("_country").alias("countries"),
            F.sum(F.when(F.col("_country") == F.col("home_country"), F.col("_n")).otherwise(0)).alias("_home_rows"),
            F.first("home_country", ignorenulls=True).alias("home_country"),
        )
    )
    out = per_user.join(countries, "user_id", "left")
    return out.select(
        "user_id",
        "home_country",
        F.col("rows").cast("long").alias("txn_count"),
        F.col("labelled").cast("long"),
        F.col("fraud_count").cast("long"),
        _fraud_rate(),
        "total_amount",
        "max_amount",
        F.col("countries").cast("long"),
        ((F.col("rows") - F.col("_home_rows")) / F.col("rows")).alias("away_share"),
        "first_seen",
        "last_seen",
    )


def account_skew_report(transactions: DataFrame) -> DataFrame:
    """Rows, share of all rows and busiest clock hour of every account, the largest one marked.

    Counts the rows that history features use: distinct transactions with a
    time.  They are counted per account and hour before the account shuffle.
    """
    rows = distinct_transactions(transactions.filter(F.col("timestamp").isNotNull()))
    hours = rows.groupBy("user_id", F.floor(epoch_micros("timestamp") / MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    accounts = hours.groupBy("user_id").agg(F.sum("n").alias("txn_count"), F.max("n").alias("busiest_hour_rows"))
    size_then_id = F.struct("txn_count", -F.col("user_id"))
    whole = accounts.agg(F.sum("txn_count").alias("all_rows"), F.max_by("user_id", size_then_id).alias("largest"))
    return accounts.crossJoin(F.broadcast(whole)).select(
        "user_id",
        "txn_count",
        (F.col("txn_count") / F.col("all_rows")).alias("share"),
        "busiest_hour_rows",
        (F.col("user_id") == F.col("largest")).alias("is_largest"),
    )


# Reference SQL (DuckDB dialect) over tables registered under their own names.
DATASET_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT (SELECT count(*) FROM transactions) AS raw_rows, count(*) AS transactions,
       count(is_fraud) AS labelled, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate,
       count(DISTINCT user_id) AS users
FROM t
"""

DESCRIBE_COLUMNS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
l AS (
  SELECT 'transaction_id' AS column_name, CAST(transaction_id AS DOUBLE) AS v FROM t
  UNION ALL SELECT 'user_id', CAST(user_id AS DOUBLE) FROM t
  UNION ALL SELECT 'transaction_amount', transaction_amount FROM t
  UNION ALL SELECT 'is_fraud', CAST(is_fraud AS DOUBLE) FROM t
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name
"""

HEAD_SAMPLE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT CAST(row_number() OVER (ORDER BY transaction_id) AS INTEGER) AS rank, *
FROM t ORDER BY transaction_id LIMIT 5
"""

FRAUD_RATE_BY_SEGMENT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
l AS (
  SELECT 'transaction_type' AS dimension, upper(trim(transaction_type)) AS value, is_fraud FROM t
  UNION ALL SELECT 'merchant_category', upper(trim(merchant_category)), is_fraud FROM t
  UNION ALL SELECT 'device_used', upper(trim(device_used)), is_fraud FROM t
  UNION ALL SELECT 'location_country', upper(trim(location_country)), is_fraud FROM t
  UNION ALL SELECT 'hour_of_day', CAST(hour("timestamp") AS VARCHAR), is_fraud FROM t
)
SELECT dimension, value, count(*) AS rows, count(is_fraud) AS labelled, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate
FROM l GROUP BY dimension, value
"""

DAILY_FRAUD_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL)
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS rows, count(DISTINCT user_id) AS users,
       sum(transaction_amount) AS total_amount, count(is_fraud) AS labelled,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate
FROM t GROUP BY 1
"""

USER_RISK_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
h AS (SELECT user_id, upper(trim(home_country)) AS home_country FROM user_homes)
SELECT t.user_id, any_value(h.home_country) AS home_country, count(*) AS txn_count,
       count(is_fraud) AS labelled, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate,
       sum(transaction_amount) AS total_amount, max(transaction_amount) AS max_amount,
       count(DISTINCT upper(trim(location_country))) AS countries,
       avg(CASE WHEN coalesce(upper(trim(location_country)) = h.home_country, false) THEN 0.0 ELSE 1.0 END) AS away_share,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM t LEFT JOIN h ON t.user_id = h.user_id
GROUP BY t.user_id
"""

CLEAN_TRANSACTIONS_SQL = """
WITH t AS (
  SELECT DISTINCT transaction_id, user_id, transaction_amount,
         upper(trim(transaction_type)) AS transaction_type, upper(trim(merchant_category)) AS merchant_category,
         upper(trim(device_used)) AS device_used, upper(trim(location_country)) AS location_country,
         "timestamp", is_fraud
  FROM transactions
),
r AS (
  SELECT t.*, CASE
    WHEN "timestamp" IS NULL THEN 'timestamp'
    WHEN transaction_amount IS NULL OR transaction_amount < 0 THEN 'amount'
    WHEN (transaction_type IS NOT NULL AND transaction_type NOT IN ('PURCHASE', 'TRANSFER', 'WITHDRAWAL', 'PAYMENT'))
      OR (merchant_category IS NOT NULL AND merchant_category NOT IN ('RETAIL', 'TRAVEL', 'ENTERTAINMENT', 'GROCERY', 'ELECTRONICS'))
      OR (device_used IS NOT NULL AND device_used NOT IN ('MOBILE', 'WEB', 'ATM', 'POS')) THEN 'category'
  END AS reason
  FROM t
)
SELECT transaction_id, user_id, transaction_amount, transaction_type, merchant_category, device_used,
       location_country, "timestamp", is_fraud,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason
FROM r
"""

ACCOUNT_SKEW_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
h AS (SELECT user_id, date_trunc('hour', "timestamp") AS hour, count(*) AS n FROM t GROUP BY 1, 2),
a AS (SELECT user_id, CAST(sum(n) AS BIGINT) AS txn_count, max(n) AS busiest_hour_rows FROM h GROUP BY 1)
SELECT user_id, txn_count, txn_count / sum(txn_count) OVER () AS share, busiest_hour_rows,
       row_number() OVER (ORDER BY txn_count DESC, user_id) = 1 AS is_largest
FROM a
"""
