"""Timestamp and date range helpers. Timestamps are naive, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit

from policylake.schemas import TIMESTAMP


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default clock for all jobs."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a timestamp literal without the local time zone shift that ``F.lit`` would apply."""
    return lit(timestamp and timestamp.isoformat()).cast(TIMESTAMP)


def within_days_after(
    event_date: Column | str, start_date: Column | str, days: int
) -> Column:
    """Check whether ``event_date`` is 1 to ``days`` days after ``start_date``, excluding day 0."""
    return datediff(event_date, start_date).between(1, days)
