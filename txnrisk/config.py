"""Domain constants shared by every job."""

from __future__ import annotations

# Categorical vocabularies of the transaction table, in the order the
# original generator draws them.
TRANSACTION_TYPES = ("PURCHASE", "TRANSFER", "WITHDRAWAL", "PAYMENT")
MERCHANT_CATEGORIES = ("RETAIL", "TRAVEL", "ENTERTAINMENT", "GROCERY", "ELECTRONICS")
DEVICES = ("MOBILE", "WEB", "ATM", "POS")
COUNTRIES = ("BR", "US", "UK", "FR", "DE", "JP", "AU")
HOME_COUNTRIES = ("BR", "US", "UK", "FR", "DE")

CATEGORICAL_COLUMNS = ("transaction_type", "merchant_category", "device_used", "location_country")

# The seven numeric model inputs, in slot order.
NUMERIC_FEATURES = (
    "transaction_amount",
    "hour_of_day",
    "day_of_week",
    "time_since_last_transaction_user",
    "transaction_frequency_last_24h_user",
    "user_avg_amount_history",
    "amount_deviation_from_avg",
)

# Column order of the transaction table and of its CSV export.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "user_id",
    "transaction_amount",
    "transaction_type",
    "merchant_category",
    "device_used",
    "location_country",
    "timestamp",
    "is_fraud",
)

# Scenario rules: random gate keep-probabilities per rule tag.
GATE_PROBABILITIES = {"high": 0.7, "location": 0.4, "hour": 0.3, "rapid": 0.5}
RULE_TAGS = ("high", "location", "hour", "rapid")
HIGH_VALUE_FACTOR = 5.0
RAPID_GAP_SECONDS = 300.0
RAPID_AMOUNT_SHARE = 0.5
UNUSUAL_HOURS = (1, 4)
FRAUD_RATIO = 0.03
LABEL_NOISE = 0.01
SEED = 42

# Ratio guard added to the history mean before dividing.
RATIO_EPSILON = 1e-6

# Risk bands: LOW below the first bound, MEDIUM below the second, else HIGH.
RISK_BANDS = (0.3, 0.7)
DEFAULT_THRESHOLD = 0.5

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
