"""Column expressions: hashing, text normalisation, time and decision helpers."""

from txnrisk.functions.columns import (
    epoch_micros,
    norm_text,
    parse_event_time,
    ratio_or_zero,
    risk_level,
    safe_ratio,
    uniform,
)

__all__ = [
    "epoch_micros",
    "norm_text",
    "parse_event_time",
    "ratio_or_zero",
    "risk_level",
    "safe_ratio",
    "uniform",
]
