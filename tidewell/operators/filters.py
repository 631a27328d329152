"""Row filters. All are plain predicates, so Catalyst pushes them to the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import as_date, recent_period

# Profiles of users last active before this day are not eligible for labelling.
DEFAULT_ELIGIBLE_SINCE = dt.date(2022, 1, 1)


def filter_date_range(
    df: DataFrame,
    col: str,
    start: dt.date | str,
    end: dt.date | str,
    start_offset: int = 0,
    end_offset: int = 0,
) -> DataFrame:
    """Rows with ``col`` in ``[start + start_offset, end + end_offset]``, both ends included.

    Offsets widen a run's period, e.g. ``(-9, +5)`` so the rolling frames
    of the period's first and last days see their neighbours.
    """
    lo = as_date(start) + dt.timedelta(days=start_offset)
    hi = as_date(end) + dt.timedelta(days=end_offset)
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def filter_like(df: DataFrame, col: str, substring: str) -> DataFrame:
    """Rows whose ``col`` contains ``substring``; case-sensitive, nulls excluded.

    ``contains`` treats ``%`` and ``_`` literally and reaches the Parquet
    scan as a ``StringContains`` pushed filter.
    """
    return df.where(F.col(col).contains(substring))


def filter_eligible(
    df: DataFrame,
    id_col: str = "user_id",
    date_col: str = "last_active_date",
    since: dt.date | str = DEFAULT_ELIGIBLE_SINCE,
) -> DataFrame:
    """Profiles of identified users (non-null id) last active on or after ``since``."""
    return df.where(F.col(id_col).isNotNull() & (F.col(date_col) >= F.lit(as_date(since))))


def filter_equal(df: DataFrame, col: str, other: object) -> DataFrame:
    """Rows where ``col`` equals a value or another column."""
    rhs = other if isinstance(other, Column) else F.lit(other)
    return df.where(F.col(col) == rhs)


def filter_recent(
    df: DataFrame,
    col: str,
    as_of: dt.date | str | None = None,
    lookback: int = 90,
    settle: int = 2,
) -> DataFrame:
    """Rows in the default run period ``[as_of - lookback, as_of - settle]``.

    ``as_of`` defaults to today. It is resolved once on the driver, so the
    bound is a literal that reaches the scan and partition pruning.
    """
    start, end = recent_period(as_date(as_of) if as_of else None, lookback, settle)
    return filter_date_range(df, col, start, end)
