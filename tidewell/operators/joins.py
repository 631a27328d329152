"""Joins of the campaign jobs.

All are equi-joins, so Spark plans them as sort-merge or (when AQE sees a
small side at runtime) broadcast hash joins; no side is forced to be
broadcast, since profiles and activity grow with users times days.

The forward range join ("activity from the send day to N days after")
is turned into an equi-join: each activity day is expanded into the N+1
send dates it can label, then joined on (handset, send date). That keeps
the work linear in the inputs, with no nested loop and no pairing of all
rows within a hot handset.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.functions.flags import flag_matched

# Partitions over which rows with a null left key are spread in left joins.
NULL_KEY_SPREAD = 512


def _stand_in(key: Column, key_type: T.DataType, bucket: Column) -> Column:
    """A value of the key's type, chosen by ``bucket``, to partition a null-keyed row by."""
    if isinstance(key_type, T.DateType):
        return F.date_add(F.lit(dt.date(1970, 1, 1)), bucket.cast("int"))
    if isinstance(key_type, T.ByteType):
        return (bucket % 128).cast(key_type)
    if isinstance(key_type, (T.StringType, T.NumericType)):
        return bucket.cast(key_type)
    return key


def left_join_spreading_nulls(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[Column],
    right_keys: list[str],
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Left equi-join ``left_keys[i] == right_keys[i]``, with null-keyed left rows spread out.

    A null key never matches, yet a plain join hashes every such row of a
    day to the same partition; in the campaign data sends without an
    eligible profile are a large share of all rows. Here a null left key
    is replaced, for partitioning only, by a stand-in value picked by a
    hash of the whole row (repeatable, so a retried task partitions the
    same way) out of ``NULL_KEY_SPREAD``, and the condition also requires
    the original keys to be non-null, so a stand-in never matches. The
    right side is joined on its own keys as they are, so a partitioning
    it already has (e.g. from a ``distinct``) is reused without a shuffle.
    ``spread_by`` names the columns hashed to pick the stand-in (default:
    all); a row id such as ``message_id`` is enough and cheaper.
    """
    hashed = spread_by or left.columns
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in hashed]), F.lit(NULL_KEY_SPREAD))
    types = left.select(*left_keys).schema.fields
    names = [f"_lkey{i}" for i in range(len(left_keys))]
    spread = left.select(
        "*", *[F.coalesce(k, _stand_in(k, f.dataType, bucket)).alias(n) for k, f, n in zip(left_keys, types, names)]
    )
    equal = [F.col(n) == F.col(rk) for n, rk in zip(names, right_keys)]
    present = [k.isNotNull() for k in left_keys]
    joined = spread.join(right, reduce(lambda a, b: a & b, equal + present), "left")
    return joined.drop(*names)


def join_lagged_snapshot(
    facts: DataFrame,
    snapshots: DataFrame,
    key: str = "contact_key",
    fact_date: str = "send_date",
    snapshot_date: str = "snapshot_date",
    lag_days: int = 2,
    columns: list[str] | None = None,
    renamed: dict[str, str] | None = None,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Attach the snapshots of the same key dated exactly ``lag_days`` before the fact.

    Not an as-of join: a missing snapshot gives null columns, and no
    nearer day is used. Null keys never match. Repeated snapshot rows and
    keys shared by several users each give a row, as in SQL.
    ``columns`` chooses the snapshot columns to attach (default: all but
    the key), ``renamed`` renames some of them.
    """
    renamed = renamed or {}
    columns = columns if columns is not None else [c for c in snapshots.columns if c != key]
    right = snapshots.select(
        F.col(key).alias("_sk"),
        F.col(snapshot_date).alias("_sd"),
        *[F.col(c).alias(renamed.get(c, c)) for c in columns],
    )
    left = facts.withColumn("_fd", F.date_sub(F.col(fact_date), lag_days))
    joined = left_join_spreading_nulls(left, right, [F.col(key), F.col("_fd")], ["_sk", "_sd"], spread_by)
    return joined.drop("_sk", "_sd", "_fd")


def join_same_day(
    facts: DataFrame,
    active_days: DataFrame,
    fact_key: str = "user_id",
    fact_date: str = "send_date",
    key: str = "user_id",
    active_date: str = "active_date",
    key_as: str = "active_user_id",
    date_as: str = "active_date",
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Attach activity by user and fact date.

    ``active_days`` must hold distinct (user, day) pairs, see
    :func:`tidewell.operators.dedup.distinct_active_days`, so that the
    left join never adds rows. The attached columns are null when there
    was no activity that day.
    """
    right = active_days.select(F.col(key).alias("_au"), F.col(active_date).alias("_ad"))
    joined = left_join_spreading_nulls(facts, right, [F.col(fact_key), F.col(fact_date)], ["_au", "_ad"], spread_by)
    return joined.withColumnRenamed("_au", key_as).withColumnRenamed("_ad", date_as)


def join_identity_bridge(
    active_days: DataFrame,
    pairs: DataFrame,
    id_col: str = "user_id",
    contact_col: str = "contact_key",
) -> DataFrame:
    """Map each user's active days to handsets through (user, handset) pairs.

    ``pairs`` should be distinct, e.g. of one snapshot day. Users are
    matched on a non-null id; a day with no pair keeps one row with a null
    handset. Many-to-many stays many-to-many.
    """
    right = pairs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_bid"), F.col(contact_col).alias(contact_col)
    )
    joined = active_days.join(right, F.col(id_col) == F.col("_bid"), "left")
    return joined.drop("_bid")


def forward_candidates(
    bridged: DataFrame,
    days: int = 3,
    active_date: str = "active_date",
    fact_date: str = "send_date",
) -> DataFrame:
    """Expand each activity day into the fact dates it answers: ``active_date - k`` for k in 0..days."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(days)))
    return bridged.withColumn("_k", offsets).withColumn(
        fact_date, F.date_sub(F.col(active_date), F.col("_k"))
    ).drop("_k")


def join_forward_range(
    facts: DataFrame,
    bridged: DataFrame,
    key: str = "contact_key",
    fact_date: str = "send_date",
    active_date: str = "active_date",
    user_col: str = "user_id",
    days: int = 3,
) -> DataFrame:
    """Pair each fact with the activity on its key dated from the fact day to ``days`` after.

    An inner join: facts without activity in range do not appear. Null
    keys never match. Returns the fact columns plus ``user_col`` and
    ``active_date`` of the activity.
    """
    cand = forward_candidates(bridged.where(F.col(key).isNotNull()), days, active_date, "_cd").select(
        F.col(key).alias("_ck"), F.col("_cd"), F.col(user_col).alias("_cu"), F.col(active_date).alias("_ca")
    )
    joined = facts.join(cand, (F.col(key) == F.col("_ck")) & (F.col(fact_date) == F.col("_cd")), "inner")
    out = joined.drop("_ck", "_cd")
    return out.withColumnRenamed("_cu", user_col).withColumnRenamed("_ca", active_date)


def forward_hits(
    bridged: DataFrame,
    key: str = "contact_key",
    active_date: str = "active_date",
    fact_date: str = "send_date",
    days: int = 3,
    extra: list[str] | None = None,
) -> DataFrame:
    """Distinct (key, fact date[, extra]) that have activity within ``days`` after the fact date."""
    extra = extra or []
    cand = forward_candidates(bridged.where(F.col(key).isNotNull()), days, active_date, fact_date)
    return cand.select(key, fact_date, *extra).distinct()


def label_within_days(
    facts: DataFrame,
    bridged: DataFrame,
    key: str = "contact_key",
    fact_date: str = "send_date",
    active_date: str = "active_date",
    days: int = 3,
    flag: str = "is_active_within",
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Keep each fact once and flag whether its key saw activity within ``days`` after it."""
    hits = forward_hits(bridged, key, active_date, "_hd", days).select(
        F.col(key).alias("_hk"), "_hd", F.lit(1).alias("_hit")
    )
    joined = left_join_spreading_nulls(facts, hits, [F.col(key), F.col(fact_date)], ["_hk", "_hd"], spread_by)
    return joined.withColumn(flag, flag_matched("_hit")).drop("_hk", "_hd", "_hit")
