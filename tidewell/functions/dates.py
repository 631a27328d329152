"""Calendar helpers for the campaign jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_date(col: str | Column, days: int) -> Column:
    """Add (or, when negative, subtract) calendar days from a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(c, days) if days >= 0 else F.date_sub(c, -days)


def day_number(col: str | Column) -> Column:
    """Days since 1970-01-01; the ordering key of the rolling frames.

    Ordering by day number rather than by local-midnight seconds keeps
    frames exact across daylight-saving changes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c.cast("date"))


def day_epoch_seconds(col: str | Column) -> Column:
    """Seconds from the epoch to 00:00 UTC of the date; independent of session zone."""
    return day_number(col).cast("bigint") * F.lit(86400)


def recent_period(as_of: dt.date | None = None, lookback: int = 90, settle: int = 2) -> tuple[dt.date, dt.date]:
    """Default run period of the scheduled jobs: ``as_of - lookback`` to ``as_of - settle``.

    With the defaults, a run covers 89 dates ending two days before the
    run date, so that the activity of every labelled day has arrived.
    """
    as_of = as_of or dt.date.today()
    return as_of - dt.timedelta(days=lookback), as_of - dt.timedelta(days=settle)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
