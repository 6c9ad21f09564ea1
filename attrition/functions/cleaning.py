"""Cleaning expressions for exported text columns and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent: '12', '-3.5', '.5', '1e3'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A plain decimal: optional sign, digits, optional point and digits -- no exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove surrounding space characters (only ' ', as exported)."""
    return F.trim(_as_col(c))


def to_number(c) -> Column:
    """Exported text to double; blanks, separators and junk give null, 'NaN' gives NaN.

    Never fails: the text is matched against a number pattern before the
    cast, so Spark-only spellings such as '1.5d' or 'Infinity' stay null too.
    """
    t = strip_spaces(c)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def is_plain_decimal(c) -> Column:
    """True when the trimmed text is a plain decimal number (no exponent, NaN or separator)."""
    return strip_spaces(c).rlike(PLAIN_DECIMAL_PATTERN)


def is_blank(c) -> Column:
    """True for non-null text that is empty or only space characters."""
    return _as_col(c).isNotNull() & (F.trim(_as_col(c)) == F.lit(""))


def binary_label(c, positive: str = "Yes") -> Column:
    """1 when the text equals ``positive`` exactly, else 0 -- null gives 0, never null."""
    return F.when(_as_col(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_missing_number(c) -> Column:
    """Null or NaN."""
    x = _as_col(c)
    return x.isNull() | F.isnan(x)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later, earlier) -> Column:
    """Exact difference of two timestamps in hours, as double."""
    return (F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))).cast("double") / F.lit(3.6e9)
