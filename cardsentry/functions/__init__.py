"""Reusable column expressions; every one stays JVM-side."""

from cardsentry.functions.columns import (
    STRICT_DATE_PATTERN,
    STRICT_TIME_PATTERN,
    flag,
    ratio_or_null,
    ratio_or_zero,
    risk_level,
    strict_date,
    strict_timestamp_ntz,
)

__all__ = [
    "STRICT_DATE_PATTERN",
    "STRICT_TIME_PATTERN",
    "flag",
    "ratio_or_null",
    "ratio_or_zero",
    "risk_level",
    "strict_date",
    "strict_timestamp_ntz",
]
