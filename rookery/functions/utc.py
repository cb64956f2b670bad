"""UTC day and week expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday


def utc_day(timestamp: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_week_start(timestamp: str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))
