"""Deduplication before joins, so that repeated rows never multiply a join.

Each is a ``distinct`` over a narrow projection. Spark plans it as a
partial hash aggregate before the shuffle and a final one after, so only
already-reduced rows cross the network. Nulls are kept as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_active_days(activity: DataFrame, key: str = "user_id", date: str = "active_date") -> DataFrame:
    """One row per user and day of activity."""
    return activity.select(key, date).distinct()


def distinct_identity_pairs(snapshots: DataFrame, id_col: str = "user_id", contact_col: str = "contact_key") -> DataFrame:
    """One row per user and handset seen together; may stay many-to-many."""
    return snapshots.select(id_col, contact_col).distinct()


def distinct_matches(pairs: DataFrame, key: str = "user_id", fact_date: str = "send_date") -> DataFrame:
    """Collapse range-join pairs to one row per user and send date."""
    return pairs.select(key, fact_date).distinct()
