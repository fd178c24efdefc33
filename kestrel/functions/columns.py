"""Column expressions shared by several plans. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback values given to an order whose user is unknown.
UNKNOWN_NAME = "UNKNOWN"
UNKNOWN_AGE = 0
UNKNOWN_EMAIL = "NOT_AVAILABLE"


def week_from_text(text: Column) -> Column:
    """Date from the first 10 characters as yyyy-MM-dd; null when they do not parse."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def release_year(title: Column, default: int = 9999) -> Column:
    """Year between the last '(' and the last ')' of a title, else ``default``.

    The text between them must be exactly four ASCII digits and the ')' must come
    after the '('; any other shape gives the default.
    """
    last_open = F.length(title) - F.locate("(", F.reverse(title)) + 1
    last_close = F.length(title) - F.locate(")", F.reverse(title)) + 1
    has_both = (F.locate("(", F.reverse(title)) > 0) & (F.locate(")", F.reverse(title)) > 0)
    inner = F.substring(title, last_open + 1, F.greatest(last_close - last_open - 1, F.lit(0)))
    ok = has_both & (last_close > last_open) & inner.rlike(r"^[0-9]{4}\z")
    return F.when(ok, inner.cast("int")).otherwise(F.lit(default))


def epoch_seconds_year(seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds value (the session runs in UTC)."""
    return F.year(F.timestamp_seconds(seconds))


def hour_parts(epoch_ms: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour text of an epoch-milliseconds value."""
    ts = F.timestamp_millis(epoch_ms)
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
        "hour": F.date_format(ts, "HH"),
    }


def parity_cohort(key: Column) -> Column:
    """'even' when divisible by 2, else 'odd' (negative keys follow the same rule)."""
    return F.when(key % 2 == 0, F.lit("even")).when(key.isNotNull(), F.lit("odd"))
