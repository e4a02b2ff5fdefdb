"""Column expressions shared by the rule, feature and report stages.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times must be exactly ``yyyy-MM-dd HH:mm:ss``: no leading blanks,
# no ``T`` separator, no missing seconds.  ``\z`` (not ``$``) so that a
# trailing line break does not slip through.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp_ntz(text: Column | str) -> Column:
    """Parse event-time text into a zone-less timestamp.

    The text must match ``yyyy-MM-dd HH:mm:ss`` exactly and be a real
    calendar time; anything else (2025-02-30, hour 24, other layouts) is
    NULL.  ``try_cast`` to ``timestamp_ntz`` never consults the session
    time zone, so 2025-03-09 02:30:00 keeps hour 2 everywhere.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; NULL when not a real date."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DATE_PATTERN), t.try_cast("date"))


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the divisor is 0."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
        F.lit(0.0),
    )


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# Probability thresholds of the three risk levels.
HIGH_RISK_FROM = 0.7
MEDIUM_RISK_FROM = 0.3


def risk_level(probability: Column | str) -> Column:
    """High from 0.7, Medium from 0.3, otherwise Low (also NULL and NaN)."""
    p = _col(probability)
    return (
        F.when(F.isnan(p), F.lit("Low"))
        .when(p >= HIGH_RISK_FROM, F.lit("High"))
        .when(p >= MEDIUM_RISK_FROM, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
