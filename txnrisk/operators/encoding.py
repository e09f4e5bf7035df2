"""Model-input encoding: standardised numerics followed by one-hot categories.

A `Preprocessor` is fitted on labelled rows only.  Its state is small and
bounded by the model, not the data: seven means and scales and the category
vocabulary.  Fitting collects that state once; applying it is pure column
arithmetic, so encoding runs inside whole-stage code generation.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import CATEGORICAL_COLUMNS, NUMERIC_FEATURES
from txnrisk.functions import norm_text


@dataclass
class Preprocessor:
    """Fitted scaling statistics and category vocabulary."""

    means: list[float]
    scales: list[float]
    vocabulary: dict[str, list[str]]
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS

    @property
    def slot_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}_{v}" for v in self.vocabulary.get(c, [])]
        return names

    @property
    def width(self) -> int:
        return len(self.slot_names)

    def to_json(self) -> str:
        d = asdict(self)
        d["numeric"] = list(self.numeric)
        d["categorical"] = list(self.categorical)
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> Preprocessor:
        d = json.loads(text)
        return Preprocessor(d["means"], d["scales"], d["vocabulary"], tuple(d["numeric"]), tuple(d["categorical"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as a one-row JSON table (readable from any executor's storage)."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Preprocessor:
        return Preprocessor.from_json(spark.read.json(path).first()["state"])


def fit_rows(features: DataFrame) -> DataFrame:
    """Rows the encoder learns from: those with a reviewed label."""
    return features.filter(F.col("is_fraud").isNotNull())


def category_vocabulary(fit: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Distinct normalised values per column, positioned in code-point order, with row counts."""
    stacked = fit.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), norm_text(c).alias("value")) for c in columns])).alias(
            "x"
        )
    ).select("x.*")
    counts = stacked.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    # One row per distinct category value: a small table ordered per column.
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("position"), "rows")


def scaler_statistics(fit: DataFrame, numeric=NUMERIC_FEATURES) -> DataFrame:
    """Count, mean and population deviation per numeric feature; scale is 1.0 for a constant."""
    aggs = []
    for c in numeric:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = fit.agg(*aggs)
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("slot"),
                        F.lit(c).alias("feature"),
                        F.col(f"n_{c}").cast("long").alias("count"),
                        F.col(f"m_{c}").alias("mean"),
                        F.col(f"s_{c}").alias("std"),
                    )
                    for i, c in enumerate(numeric)
                ]
            )
        ).alias("x")
    ).select("x.*")
    return stacked.withColumn(
        "scale", F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0)).otherwise(F.col("std"))
    )


def fit_preprocessor(fit: DataFrame) -> Preprocessor:
    """Collect the bounded encoder state: 7 statistics rows and the vocabulary."""
    stats = {r["feature"]: r for r in scaler_statistics(fit).collect()}
    vocab_rows = category_vocabulary(fit).select("column_name", "value", "position").collect()
    vocab: dict[str, list[str]] = {c: [] for c in CATEGORICAL_COLUMNS}
    for r in sorted(vocab_rows, key=lambda r: (r["column_name"], r["position"])):
        vocab[r["column_name"]].append(r["value"])
    means = [float(stats[c]["mean"]) if stats[c]["mean"] is not None else 0.0 for c in NUMERIC_FEATURES]
    scales = [float(stats[c]["scale"]) for c in NUMERIC_FEATURES]
    return Preprocessor(means, scales, vocab)


def feature_slot_names(pre: Preprocessor, spark: SparkSession) -> DataFrame:
    """One row per input slot: numeric features, then one slot per category value."""
    rows = [(i, c, c, None) for i, c in enumerate(pre.numeric)]
    slot = len(rows)
    for c in pre.categorical:
        for v in pre.vocabulary.get(c, []):
            rows.append((slot, f"{c}_{v}", c, v))
            slot += 1
    return spark.createDataFrame(rows, "slot int, feature string, source_column string, category string")


def scaled_array(pre: Preprocessor) -> F.Column:
    """(value - mean) / scale per numeric feature, in slot order; null stays null."""
    return F.array(
        *[
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
            for c, m, s in zip(pre.numeric, pre.means, pre.scales, strict=True)
        ]
    )


def onehot_array(pre: Preprocessor) -> F.Column:
    """1.0 where the normalised value equals the slot's category; null or unseen give zeros.

    A value is looked up in its column's vocabulary once, so the expression stays small however many
    categories there are.
    """
    parts = [F.array().cast("array<double>")]
    for c in pre.categorical:
        values = pre.vocabulary.get(c, [])
        if values:
            place = F.coalesce(F.array_position(F.lit(values), norm_text(c)), F.lit(0)).cast("int")
            hit = F.concat(_zeros(place - 1), F.array(F.lit(1.0)), _zeros(F.lit(len(values)) - place))
            parts.append(F.when(place > 0, hit).otherwise(_zeros(F.lit(len(values)))))
    return F.concat(*parts)


def _zeros(count: F.Column) -> F.Column:
    return F.array_repeat(F.lit(0.0), count)


def standard_scale(rows: DataFrame, pre: Preprocessor) -> DataFrame:
    return rows.select("transaction_id", scaled_array(pre).alias("scaled"))


def one_hot_encode(rows: DataFrame, pre: Preprocessor) -> DataFrame:
    return rows.select("transaction_id", onehot_array(pre).alias("onehot"))


def assemble_features(rows: DataFrame, pre: Preprocessor) -> DataFrame:
    """transaction_id, the full input vector (scaled numerics then one-hot slots) and the label."""
    return rows.select(
        "transaction_id", F.concat(scaled_array(pre), onehot_array(pre)).alias("features"), "is_fraud"
    )


# Reference SQL (DuckDB dialect) over tables registered under their own names.
CATEGORY_VOCABULARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE "timestamp" IS NOT NULL AND is_fraud IS NOT NULL),
l AS (
  SELECT 'transaction_type' AS column_name, upper(trim(transaction_type)) AS value FROM t
  UNION ALL SELECT 'merchant_category', upper(trim(merchant_category)) FROM t
  UNION ALL SELECT 'device_used', upper(trim(device_used)) FROM t
  UNION ALL SELECT 'location_country', upper(trim(location_country)) FROM t
),
c AS (SELECT column_name, value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS position,
       CAST(rows AS BIGINT) AS rows
FROM c
"""

_FEATURES_WITH_LABEL = """
(SELECT f.*, l.is_fraud FROM ({features}) f
 JOIN (SELECT DISTINCT transaction_id, is_fraud FROM transactions) l USING (transaction_id))
"""


def _labelled_features_sql() -> str:
    from txnrisk.operators.features import BUILD_FEATURE_TABLE_SQL

    return (
        "SELECT b.*, l.is_fraud FROM (" + BUILD_FEATURE_TABLE_SQL + ") b "
        "JOIN (SELECT DISTINCT transaction_id, is_fraud FROM transactions) l USING (transaction_id) "
        "WHERE l.is_fraud IS NOT NULL"
    )


def _scaler_sql() -> str:
    parts = []
    for i, c in enumerate(NUMERIC_FEATURES):
        parts.append(
            f"SELECT {i} AS slot, '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, "
            f"stddev_pop({c}) AS std, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 "
            f"ELSE stddev_pop({c}) END AS scale FROM f"
        )
    return "WITH f AS (" + _labelled_features_sql() + ")\n" + "\nUNION ALL ".join(parts)


SCALER_STATISTICS_SQL = _scaler_sql()

FEATURE_SLOT_NAMES_SQL = """
WITH v AS (""" + CATEGORY_VOCABULARY_SQL + """),
o AS (SELECT * FROM (VALUES ('transaction_type', 0), ('merchant_category', 1), ('device_used', 2),
                             ('location_country', 3)) o(column_name, col_order)),
c AS (SELECT v.column_name, v.value, v.position, o.col_order FROM v JOIN o USING (column_name)),
n AS (SELECT * FROM (VALUES (0, 'transaction_amount'), (1, 'hour_of_day'), (2, 'day_of_week'),
                             (3, 'time_since_last_transaction_user'), (4, 'transaction_frequency_last_24h_user'),
                             (5, 'user_avg_amount_history'), (6, 'amount_deviation_from_avg')) n(slot, feature))
SELECT CAST(slot AS INTEGER) AS slot, feature, feature AS source_column, CAST(NULL AS VARCHAR) AS category FROM n
UNION ALL
SELECT CAST(7 + row_number() OVER (ORDER BY col_order, position) - 1 AS INTEGER) AS slot,
       column_name || '_' || value AS feature, column_name AS source_column, value AS category
FROM c
"""
