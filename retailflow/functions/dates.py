"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than `month_label`."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as 'YYYY-MM'."""
    return date_format(date_col, "yyyy-MM")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
