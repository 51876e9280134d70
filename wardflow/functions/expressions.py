"""Scalar column expressions shared by the operators.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow import presets


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` at whole-second precision."""
    return seconds_between(start, end).cast("double") / F.lit(86400.0)


def age_at_entry(dob: str | Column, intime: str | Column) -> Column:
    """Whole elapsed days from birth to entry divided by 365.

    A missing birth date, a negative result or one above the plausible maximum
    (de-identified elderly, born about 300 years earlier) gives the preset age.
    """
    whole_days = F.floor(seconds_between(dob, intime).cast("double") / F.lit(86400.0))
    age = whole_days.cast("double") / F.lit(365.0)
    return (
        F.when(col_of(dob).isNull() | (age < 0) | (age > presets.MAX_PLAUSIBLE_AGE), F.lit(presets.ELDERLY_AGE))
        .otherwise(age)
        .cast("double")
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, and 0.0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1_score(precision: Column, recall: Column) -> Column:
    return safe_ratio(F.lit(2.0) * precision * recall, precision + recall)


def seeded_uniform(seed: int | str, *keys: str | Column) -> Column:
    """A repeatable draw in [0, 1) from ``md5('<seed>:<key>...')``.

    Unlike ``rand`` it does not depend on partitioning, so a rerun on another
    cluster gives the same value for the same row.  The first 13 hex digits are
    52 bits, which a double holds exactly.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(F.coalesce(col_of(k).cast("string"), F.lit("")))
    digest = F.md5(F.concat(*parts))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return bits / F.lit(float(2**52))


def bround_half_even(c: Column) -> Column:
    """Round to the nearest integer, halves to even."""
    return F.bround(c, 0)
