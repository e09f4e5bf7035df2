"""Row hygiene for the transaction history: exact repeats and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEVICES, MERCHANT_CATEGORIES, TRANSACTION_TYPES
from txnrisk.functions import norm_text

TEXT_COLUMNS = ("transaction_type", "merchant_category", "device_used", "location_country")


def distinct_transactions(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """One row per transaction id.

    Rows that share an id are exact copies, so keeping any one is exact.
    The partial aggregation runs map-side before the shuffle on the id,
    which spreads evenly whatever the account skew.
    """
    return df.dropDuplicates([id_col])


def normalise_text(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Trim and upper-case the categorical text columns; nulls stay null."""
    return df.withColumns({c: norm_text(c) for c in columns})


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Validate and normalise raw history into one row per transaction.

    status is 'quarantined' with reason 'timestamp' when the time is missing,
    else 'amount' when the amount is missing or negative, else 'category' when
    a present type, merchant or device is outside its vocabulary; otherwise
    status is 'ok'.  Null categories are allowed and the country is free text.
    Running the job again on its own 'ok' rows changes nothing.
    """
    df = normalise_text(distinct_transactions(transactions))

    def outside(col: str, values) -> F.Column:
        return F.col(col).isNotNull() & ~F.col(col).isin(*values)

    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(F.col("transaction_amount").isNull() | (F.col("transaction_amount") < 0), F.lit("amount"))
        .when(
            outside("transaction_type", TRANSACTION_TYPES)
            | outside("merchant_category", MERCHANT_CATEGORIES)
            | outside("device_used", DEVICES),
            F.lit("category"),
        )
    )
    return df.withColumn("reason", reason).select(
        "transaction_id",
        "user_id",
        "transaction_amount",
        "transaction_type",
        "merchant_category",
        "device_used",
        "location_country",
        "timestamp",
        "is_fraud",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        "reason",
    )


def split_clean(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable rows and the quarantine of a `clean_transactions` result."""
    ok = cleaned.filter(F.col("status") == "ok")
    bad = cleaned.filter(F.col("status") != "ok")
    return ok, bad
