"""Default dates for date-dependent jobs."""

from datetime import date, datetime, time, timezone

# End of the accounting period: balances and recency are reported as of this date.
DEFAULT_AS_OF_DATE = date(2025, 9, 30)
DEFAULT_AS_OF_TIMESTAMP = datetime.combine(DEFAULT_AS_OF_DATE, time(), timezone.utc)


def resolve_timestamp(timestamp: datetime | None) -> datetime:
    """Return the timestamp to set on new rows, defaulting to the current UTC time."""
    return timestamp or datetime.now(timezone.utc)
