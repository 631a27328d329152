"""0/1 indicator columns; never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_positive(count: str | Column) -> Column:
    """1 if the count is above zero; null and negative counts give 0."""
    return F.when(_col(count) > 0, F.lit(1)).otherwise(F.lit(0))


def flag_matched(col: str | Column) -> Column:
    """1 if an outer join found a row (the column is not null), else 0."""
    return F.when(_col(col).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def flag_matched_and_positive(match: str | Column, count: str | Column) -> Column:
    """1 if both matched and the count is above zero, else 0."""
    return F.when(_col(match).isNotNull() & (_col(count) > 0), F.lit(1)).otherwise(F.lit(0))
