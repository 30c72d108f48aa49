"""Column expressions shared by the jobs. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = _c(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def parse_decimal(s) -> Column:
    """Decimal text to double; '.', '' and anything else give NULL, also what a cast would take, such as 12d or NaN."""
    text = F.trim(_c(s))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_grouped_number(s) -> Column:
    """Text with thousands separators ('6,827.41') to double; NULL if unparsable."""
    return parse_decimal(F.regexp_replace(_c(s), ",", ""))


def parse_grouped_long(s) -> Column:
    """Integer text with thousands separators to long; '-' and junk give NULL."""
    return F.regexp_replace(F.trim(_c(s)), ",", "").try_cast("long")


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL (never an error or infinity)."""
    return F.try_divide(_c(a), _c(b))


def safe_log(c) -> Column:
    """Natural log, NULL for values <= 0 or NULL."""
    c = _c(c)
    return F.when(c > 0, F.log(c))


def iso_week(d) -> Column:
    """ISO 8601 week of year (1 to 53)."""
    return F.weekofyear(_c(d))
