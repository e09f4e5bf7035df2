"""Fraud scenario rules, random gates, scenario scores and percentile labels.

Four scenarios flag a transaction: an amount far above the account's mean,
a country other than the account's home, a small-hours time, and a small
payment moments after the previous one.  Each flag is kept by a repeatable
random gate, the kept flags are averaged into a score, and rows scoring at
or above the 97th percentile are labelled fraud, with a little label noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import (
    FRAUD_RATIO,
    GATE_PROBABILITIES,
    HIGH_VALUE_FACTOR,
    LABEL_NOISE,
    RAPID_AMOUNT_SHARE,
    RAPID_GAP_SECONDS,
    RULE_TAGS,
    SEED,
    UNUSUAL_HOURS,
)
from txnrisk.functions import norm_text, uniform
from txnrisk.operators.cleaning import distinct_transactions
from txnrisk.operators.features import merchant_sequences
from txnrisk.operators.history import DEFAULT_BUCKET_US, gap_seconds, mean_of, sequence_features
from txnrisk.operators.ranking import bucket_levels, bucketed_rank, exact_quantiles
from txnrisk.session import materialize


def with_home_country(rows: DataFrame, user_homes: DataFrame) -> DataFrame:
    """Left-join each row to its account's normalised home country.

    user_homes holds one row per account, so the join never adds rows.  The
    planner broadcasts the dimension when its measured size allows, and
    adaptive execution splits a hot account's partition otherwise.
    """
    homes = user_homes.select("user_id", norm_text("home_country").alias("home_country"))
    return rows.join(homes, "user_id", "left")


def unusual_hour(ts_col: str = "timestamp") -> F.Column:
    lo, hi = UNUSUAL_HOURS
    return F.coalesce(F.hour(ts_col).between(lo, hi), F.lit(False))


FLAGGED_COLUMNS = ("transaction_id", "user_id", "transaction_amount", "timestamp", "location_country")


def scenario_flags(
    transactions: DataFrame,
    user_homes: DataFrame,
    bucket_us: int = DEFAULT_BUCKET_US,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Ungated scenario flags for every deduplicated transaction with a time.

    high: amount > 5 x the account's mean amount over all its rows.
    location: normalised country differs from the home country, true when
    either is missing.  hour: hour 1 to 4.  rapid: under 300 s since the
    previous row and amount under half the mean of this and up to two
    previous rows; false on a first row or a missing value.  Other columns named
    in `keep` stay beside them.
    """
    seq = sequence_features(transactions, ("user_id",), bucket_us=bucket_us)
    amt = F.col("transaction_amount")
    user_mean = F.try_divide(F.col("seq_amount_sum"), F.col("seq_amount_rows").cast("double"))
    mean3 = mean_of(amt, F.col("prev_amount_1"), F.col("prev_amount_2"))
    gap = gap_seconds()
    flagged = seq.select(
        "transaction_id",
        "user_id",
        "transaction_amount",
        "timestamp",
        norm_text("location_country").alias("location_country"),
        user_mean.alias("user_mean_amount"),
        gap.alias("gap_seconds"),
        mean3.alias("mean_last_3"),
        *[c for c in keep if c not in FLAGGED_COLUMNS],
    )
    flagged = with_home_country(flagged, user_homes)
    return flagged.withColumns(
        {
            "high": F.coalesce(amt > F.lit(HIGH_VALUE_FACTOR) * F.col("user_mean_amount"), F.lit(False)),
            "location": F.coalesce(F.col("location_country") != F.col("home_country"), F.lit(True)),
            "hour": unusual_hour(),
            "rapid": F.coalesce(
                (F.col("gap_seconds") < F.lit(RAPID_GAP_SECONDS))
                & (amt < F.lit(RAPID_AMOUNT_SHARE) * F.col("mean_last_3")),
                F.lit(False),
            ),
        }
    )


def gated(flags: DataFrame, seed: int = SEED, probabilities=GATE_PROBABILITIES) -> DataFrame:
    """Keep each flag when its repeatable draw u(tag) is below the tag's probability."""
    cols = {
        f"{tag}_gated": F.col(tag) & (uniform(tag, "transaction_id", seed) < F.lit(probabilities[tag]))
        for tag in RULE_TAGS
    }
    out = flags.withColumns(cols)
    score = sum(F.col(f"{tag}_gated").cast("double") for tag in RULE_TAGS) / F.lit(float(len(RULE_TAGS)))
    return out.withColumn("scenario_score", score)


def score_cutoff(scored: DataFrame, fraud_ratio: float = FRAUD_RATIO) -> F.Column:
    """Interpolated (1 - fraud_ratio) quantile of the scenario score, as a scalar."""
    q = exact_quantiles(scored.select("scenario_score"), [], "scenario_score", [1.0 - fraud_ratio])
    return q.select("q0").scalar()


# ---- jobs -----------------------------------------------------------------


def rule_high_value(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Amount more than five times the account's mean amount over all its rows."""
    seq = sequence_features(transactions, ("user_id",), bucket_us=bucket_us)
    user_mean = F.try_divide(F.col("seq_amount_sum"), F.col("seq_amount_rows").cast("double"))
    return seq.select(
        "transaction_id",
        "user_id",
        "transaction_amount",
        user_mean.alias("user_mean_amount"),
        F.coalesce(F.col("transaction_amount") > F.lit(HIGH_VALUE_FACTOR) * user_mean, F.lit(False)).alias(
            "rule_high_value"
        ),
    )


def rule_unusual_location(transactions: DataFrame, user_homes: DataFrame) -> DataFrame:
    """Country differs from the account's home country; true when either is unknown."""
    rows = distinct_transactions(transactions).filter(F.col("timestamp").isNotNull())
    rows = rows.select("transaction_id", "user_id", norm_text("location_country").alias("location_country"))
    rows = with_home_country(rows, user_homes)
    return rows.select(
        "transaction_id",
        "user_id",
        "location_country",
        "home_country",
        F.coalesce(F.col("location_country") != F.col("home_country"), F.lit(True)).alias("rule_unusual_location"),
    )


def rule_unusual_hour(transactions: DataFrame) -> DataFrame:
    """Wall-clock hour 1 to 4 inclusive; rows without a time are kept and not flagged."""
    rows = distinct_transactions(transactions)
    return rows.select(
        "transaction_id",
        "timestamp",
        F.hour("timestamp").alias("hour_of_day"),
        unusual_hour().alias("rule_unusual_hour"),
    )


def rule_rapid_small(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Under 300 s after the account's previous row and under half the 3-row mean."""
    seq = sequence_features(transactions, ("user_id",), bucket_us=bucket_us)
    amt = F.col("transaction_amount")
    mean3 = mean_of(amt, F.col("prev_amount_1"), F.col("prev_amount_2"))
    gap = gap_seconds()
    return seq.select(
        "transaction_id",
        "user_id",
        gap.alias("gap_seconds"),
        mean3.alias("mean_last_3"),
        F.coalesce((gap < F.lit(RAPID_GAP_SECONDS)) & (amt < F.lit(RAPID_AMOUNT_SHARE) * mean3), F.lit(False)).alias(
            "rule_rapid_small"
        ),
    )


def rule_high_value_global(transactions: DataFrame) -> DataFrame:
    """Amount more than five times the mean amount of the whole table."""
    rows = distinct_transactions(transactions).filter(F.col("timestamp").isNotNull())
    mean = rows.agg(F.avg("transaction_amount")).scalar()
    return rows.select(
        "transaction_id",
        "transaction_amount",
        mean.alias("global_mean_amount"),
        F.coalesce(F.col("transaction_amount") > F.lit(HIGH_VALUE_FACTOR) * mean, F.lit(False)).alias(
            "rule_high_value_global"
        ),
    )


def rule_merchant_velocity(transactions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Rapid small payments within the same account and merchant category."""
    seq = merchant_sequences(transactions, bucket_us)
    amt = F.col("transaction_amount")
    mean3 = mean_of(amt, F.col("prev_amount_1"), F.col("prev_amount_2"))
    gap = gap_seconds()
    flagged = seq.select(
        "transaction_id",
        "user_id",
        "merchant_category",
        gap.alias("gap_seconds"),
        mean3.alias("mean_last_3"),
        F.coalesce((gap < F.lit(RAPID_GAP_SECONDS)) & (amt < F.lit(RAPID_AMOUNT_SHARE) * mean3), F.lit(False)).alias(
            "rule_merchant_velocity"
        ),
    )
    no_category = (
        distinct_transactions(transactions.filter(norm_text("merchant_category").isNull()))
        .filter(F.col("timestamp").isNotNull())
        .select(
            "transaction_id",
            "user_id",
            F.lit(None).cast("string").alias("merchant_category"),
            F.lit(None).cast("double").alias("gap_seconds"),
            F.lit(None).cast("double").alias("mean_last_3"),
            F.lit(False).alias("rule_merchant_velocity"),
        )
    )
    return flagged.unionByName(no_category)


def scenario_score(transactions: DataFrame, user_homes: DataFrame, seed: int = SEED) -> DataFrame:
    """Gated flags and their mean, per transaction."""
    g = gated(scenario_flags(transactions, user_homes), seed)
    return g.select(
        "transaction_id",
        "high_gated",
        "location_gated",
        "hour_gated",
        "rapid_gated",
        "scenario_score",
    )


def percentile_labels(transactions: DataFrame, user_homes: DataFrame, fraud_ratio: float = FRAUD_RATIO) -> DataFrame:
    """Label every row whose score reaches the (1 - ratio) quantile, ties included."""
    # The scores are read twice (cutoff, then labels): write the narrow table once.
    g = materialize(gated(scenario_flags(transactions, user_homes)).select("transaction_id", "scenario_score"))
    cutoff = score_cutoff(g, fraud_ratio)
    return g.select(
        "transaction_id",
        "scenario_score",
        cutoff.alias("cutoff"),
        (F.col("scenario_score") >= cutoff).cast("int").alias("label"),
    )


def percentile_labels_exact(
    transactions: DataFrame,
    user_homes: DataFrame,
    fraud_ratio: float = FRAUD_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Label exactly ceil(ratio x n) rows: highest score first, then u('exact'), then id.

    The rank is computed in (score, hashed-draw bucket) partitions, so the
    result never depends on one task holding all rows.
    """
    g = materialize(gated(scenario_flags(transactions, user_homes), seed).select("transaction_id", "scenario_score"))
    g = g.withColumn("_u", uniform("exact", "transaction_id", seed))
    g = g.withColumn("_ub", F.floor(F.col("_u") * F.lit(float(1 << bucket_levels(g)))).cast("int"))
    g = g.withColumn("_grp", F.lit(0))
    ranked = bucketed_rank(
        g,
        ["_grp"],
        [("scenario_score", True), ("_ub", False)],
        [F.desc("scenario_score"), F.asc("_u"), F.asc("transaction_id")],
    )
    n = g.agg(F.count(F.lit(1))).scalar()
    quota = F.ceil(F.lit(str(fraud_ratio)).cast("decimal(20,10)") * n)
    return ranked.select(
        "transaction_id",
        "scenario_score",
        "rank",
        (F.col("rank") <= quota).cast("int").alias("label"),
    )


def label_transactions(
    transactions: DataFrame,
    user_homes: DataFrame,
    fraud_ratio: float = FRAUD_RATIO,
    noise: float = LABEL_NOISE,
    seed: int = SEED,
) -> DataFrame:
    """Ungated flags, scenario score and the noisy percentile label per transaction."""
    g = materialize(
        gated(scenario_flags(transactions, user_homes), seed).select(
            "transaction_id", "high", "location", "hour", "rapid", "scenario_score"
        )
    )
    cutoff = score_cutoff(g, fraud_ratio)
    label = (F.col("scenario_score") >= cutoff).cast("int")
    flip = uniform("noise", "transaction_id", seed) < F.lit(noise)
    return g.select(
        "transaction_id",
        "high",
        "location",
        "hour",
        "rapid",
        "scenario_score",
        F.when(flip, F.lit(1) - label).otherwise(label).alias("is_fraud_label"),
    ).withColumnRenamed("scenario_score", "score")


def rule_hit_counts(transactions: DataFrame, user_homes: DataFrame, seed: int = SEED) -> DataFrame:
    """Rows each scenario flags before and after its gate, one row per rule."""
    g = gated(scenario_flags(transactions, user_homes), seed)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for tag in RULE_TAGS:
        aggs.append(F.count_if(F.col(tag)).alias(f"{tag}_u"))
        aggs.append(F.count_if(F.col(f"{tag}_gated")).alias(f"{tag}_g"))
    totals = g.agg(*aggs)
    per_rule = totals.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(tag).alias("rule"), F.col(f"{tag}_u").alias("u"), F.col(f"{tag}_g").alias("g"))
                    for tag in RULE_TAGS
                ]
            )
        ).alias("r"),
    )
    return per_rule.select(
        F.col("r.rule").alias("rule"),
        F.col("rows").cast("long").alias("rows"),
        F.col("r.u").cast("long").alias("ungated_hits"),
        F.col("r.g").cast("long").alias("gated_hits"),
        F.try_divide(F.col("r.u").cast("double"), F.col("rows").cast("double")).alias("share_ungated"),
    )


# Reference SQL (DuckDB dialect) over tables registered under their own names.
_FLAGS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
s AS (
  SELECT t.*,
         avg(transaction_amount) OVER (PARTITION BY user_id) AS user_mean,
         (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w) / 1e6 AS gap,
         avg(transaction_amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean3
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
),
f AS (
  SELECT s.transaction_id, s.user_id,
         coalesce(s.transaction_amount > 5 * s.user_mean, false) AS high,
         coalesce(upper(trim(s.location_country)) <> upper(trim(h.home_country)), true) AS location,
         coalesce(hour(s."timestamp") BETWEEN 1 AND 4, false) AS hour,
         coalesce(s.gap < 300 AND s.transaction_amount < 0.5 * s.mean3, false) AS rapid
  FROM s LEFT JOIN user_homes h ON s.user_id = h.user_id
),
u AS (
  SELECT f.*,
    high AND ((('0x' || substr(md5('42:high:' || transaction_id), 1, 8))::BIGINT + 0.5) / 4294967296) < 0.7 AS high_gated,
    location AND ((('0x' || substr(md5('42:location:' || transaction_id), 1, 8))::BIGINT + 0.5) / 4294967296) < 0.4 AS location_gated,
    hour AND ((('0x' || substr(md5('42:hour:' || transaction_id), 1, 8))::BIGINT + 0.5) / 4294967296) < 0.3 AS hour_gated,
    rapid AND ((('0x' || substr(md5('42:rapid:' || transaction_id), 1, 8))::BIGINT + 0.5) / 4294967296) < 0.5 AS rapid_gated
  FROM f
),
g AS (
  SELECT u.*, (high_gated::INT + location_gated::INT + hour_gated::INT + rapid_gated::INT) / 4.0 AS scenario_score
  FROM u
)
"""

SCENARIO_SCORE_SQL = _FLAGS_SQL + """
SELECT transaction_id, high_gated, location_gated, hour_gated, rapid_gated, scenario_score FROM g
"""

PERCENTILE_LABELS_SQL = _FLAGS_SQL + """
SELECT transaction_id, scenario_score, (SELECT quantile_cont(scenario_score, 0.97) FROM g) AS cutoff,
       CAST(scenario_score >= (SELECT quantile_cont(scenario_score, 0.97) FROM g) AS INTEGER) AS label
FROM g
"""

PERCENTILE_LABELS_EXACT_SQL = _FLAGS_SQL + """
, r AS (
  SELECT transaction_id, scenario_score,
         row_number() OVER (ORDER BY scenario_score DESC,
             ((('0x' || substr(md5('42:exact:' || transaction_id), 1, 8))::BIGINT + 0.5) / 4294967296),
             transaction_id) AS rnk
  FROM g
)
SELECT transaction_id, scenario_score, CAST(rnk AS BIGINT) AS rank,
       CAST(rnk <= ceil(0.03 * (SELECT count(*) FROM g)) AS INTEGER) AS label
FROM r
"""

LABEL_TRANSACTIONS_SQL = _FLAGS_SQL + """
, c AS (SELECT quantile_cont(scenario_score, 0.97) AS cutoff FROM g)
SELECT transaction_id, high, location, hour, rapid, scenario_score AS score,
       CASE WHEN ((('0x' || substr(md5('42:noise:' || transaction_id), 1, 8))::BIGINT + 0.5) / 4294967296) < 0.01
            THEN 1 - CAST(scenario_score >= c.cutoff AS INTEGER)
            ELSE CAST(scenario_score >= c.cutoff AS INTEGER) END AS is_fraud_label
FROM g, c
"""

RULE_HIT_COUNTS_SQL = _FLAGS_SQL + """
SELECT rule, CAST(rows AS BIGINT) AS rows, CAST(ungated_hits AS BIGINT) AS ungated_hits,
       CAST(gated_hits AS BIGINT) AS gated_hits, ungated_hits / rows AS share_ungated
FROM (
  SELECT 'high' AS rule, count(*) AS rows, count_if(high) AS ungated_hits, count_if(high_gated) AS gated_hits FROM g
  UNION ALL SELECT 'location', count(*), count_if(location), count_if(location_gated) FROM g
  UNION ALL SELECT 'hour', count(*), count_if(hour), count_if(hour_gated) FROM g
  UNION ALL SELECT 'rapid', count(*), count_if(rapid), count_if(rapid_gated) FROM g
)
"""

RULE_HIGH_VALUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL)
SELECT transaction_id, user_id, transaction_amount,
       avg(transaction_amount) OVER (PARTITION BY user_id) AS user_mean_amount,
       coalesce(transaction_amount > 5 * avg(transaction_amount) OVER (PARTITION BY user_id), false) AS rule_high_value
FROM t
"""

RULE_UNUSUAL_LOCATION_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL)
SELECT t.transaction_id, t.user_id, upper(trim(t.location_country)) AS location_country,
       upper(trim(h.home_country)) AS home_country,
       coalesce(upper(trim(t.location_country)) <> upper(trim(h.home_country)), true) AS rule_unusual_location
FROM t LEFT JOIN user_homes h ON t.user_id = h.user_id
"""

RULE_UNUSUAL_HOUR_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT transaction_id, "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       coalesce(hour("timestamp") BETWEEN 1 AND 4, false) AS rule_unusual_hour
FROM t
"""

RULE_RAPID_SMALL_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL),
s AS (
  SELECT transaction_id, user_id, transaction_amount,
         (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w) / 1e6 AS gap_seconds,
         avg(transaction_amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean_last_3
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
)
SELECT transaction_id, user_id, gap_seconds, mean_last_3,
       coalesce(gap_seconds < 300 AND transaction_amount < 0.5 * mean_last_3, false) AS rule_rapid_small
FROM s
"""

RULE_HIGH_VALUE_GLOBAL_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL)
SELECT transaction_id, transaction_amount, (SELECT avg(transaction_amount) FROM t) AS global_mean_amount,
       coalesce(transaction_amount > 5 * (SELECT avg(transaction_amount) FROM t), false) AS rule_high_value_global
FROM t
"""

RULE_MERCHANT_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, user_id, transaction_amount, "timestamp",
                  upper(trim(merchant_category)) AS merchant_category
           FROM transactions WHERE "timestamp" IS NOT NULL),
s AS (
  SELECT transaction_id, user_id, merchant_category, transaction_amount,
         CASE WHEN merchant_category IS NOT NULL THEN
           (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w) / 1e6 END AS gap_seconds,
         CASE WHEN merchant_category IS NOT NULL THEN
           avg(transaction_amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS mean_last_3
  FROM t WINDOW w AS (PARTITION BY user_id, merchant_category ORDER BY "timestamp", transaction_id)
)
SELECT transaction_id, user_id, merchant_category, gap_seconds, mean_last_3,
       coalesce(gap_seconds < 300 AND transaction_amount < 0.5 * mean_last_3, false) AS rule_merchant_velocity
FROM s
"""
