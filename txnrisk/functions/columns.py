"""Built-in column expressions used across jobs.

Everything here is a plain Catalyst expression, so it stays inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import RISK_BANDS, SEED

# Time text accepted by scoring gateways and CSV exports:
# yyyy-MM-dd, a space or T, HH:mm:ss and an optional 1-6 digit fraction.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    Uses timestampdiff on TIMESTAMP_NTZ so the session time zone never
    shifts the wall clock.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def uniform(tag: str, row_id: str | Column, seed: int = SEED) -> Column:
    """Repeatable uniform draw in (0, 1) hashed from seed, tag and row id.

    The first 32 bits of md5('<seed>:<tag>:<id>') plus one half, over 2^32.
    It depends only on the row, never on partitioning or order.
    """
    text = F.concat(F.lit(f"{seed}:{tag}:"), _col(row_id).cast("string"))
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (top.cast("double") + F.lit(0.5)) / F.lit(4294967296.0)


def norm_text(c: str | Column) -> Column:
    """Trim surrounding spaces and upper-case; null stays null."""
    return F.upper(F.trim(_col(c)))


def parse_event_time(text: str | Column) -> Column:
    """Parse gateway or CSV time text into TIMESTAMP_NTZ; anything else is null.

    The shape is checked with a pattern first, then the cast rejects
    impossible calendar times such as February 30th.
    """
    t = _col(text)
    ok = t.rlike(EVENT_TIME_PATTERN)
    return F.when(ok, F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the denominator is zero (a 0/0 metric is 0)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def risk_level(p: str | Column, bands: tuple[float, float] = RISK_BANDS) -> Column:
    """LOW below the first bound, MEDIUM below the second, else HIGH; null stays null."""
    p = _col(p)
    low, high = bands
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < low, F.lit("LOW"))
        .when(p < high, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )
