"""Column expressions and small numeric helpers."""

from panelspark.functions.columns import (
    iso_week, month_start, nan_to_null, parse_decimal, parse_grouped_number,
    parse_grouped_long, safe_div, safe_log, utc_date,
)
