"""UTC date and month helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({timestamp})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp column's UTC month. Cheaper to group by than a formatted string."""
    return F.trunc(utc_date(timestamp), "month")


def format_month(month: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.date_format(month, "yyyy-MM")


def timestamp_literal(value: datetime) -> str:
    """Format `value` as a SQL timestamp literal. Naive datetimes are treated as UTC."""
    return f"TIMESTAMP '{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"
