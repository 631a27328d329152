"""Joins and labels on hand-built rows: two toy tables and the join edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import activity_df, jan, messages_df, snapshots_df
from tidewell.operators import dedup, joins
from tidewell.plans import campaign as cp


def d21(day: int) -> dt.date:
    return jan(day, 2021)


# Toy tables in January 2021: (user, message day) and (user, active day).
TOY_MESSAGES = [(1, 1), (2, 2), (3, 3), (1, 14), (2, 5), (3, 6)]
TOY_ACTIVITY = [(1, 1), (3, 2), (1, 3), (3, 7)]


def _toy(spark):
    facts = spark.createDataFrame(
        [(u, str(u), d21(d)) for u, d in TOY_MESSAGES], "user_id bigint, contact_key string, send_date date"
    )
    active = spark.createDataFrame([(u, d21(d)) for u, d in TOY_ACTIVITY], "user_id bigint, active_date date")
    return facts, active


def test_join_same_day_on_toy_rows(spark):
    facts, active = _toy(spark)
    out = joins.join_same_day(facts, dedup.distinct_active_days(active))
    got = sorted((r.user_id, r.send_date.day, r.active_date.day if r.active_date else None) for r in out.collect())
    assert got == [(1, 1, 1), (1, 14, None), (2, 2, None), (2, 5, None), (3, 3, None), (3, 6, None)]


def test_join_forward_range_is_inner(spark):
    facts, active = _toy(spark)
    bridged = active.withColumn("contact_key", F.col("user_id").cast("string"))
    out = joins.join_forward_range(facts.drop("user_id"), bridged)
    got = sorted((r.user_id, r.send_date.day, r.active_date.day) for r in out.collect())
    # (3, 3) sits between activity one day before and one day after the range.
    assert got == [(1, 1, 1), (1, 1, 3), (3, 6, 7)]


def test_label_within_days_keeps_every_fact(spark):
    facts, active = _toy(spark)
    bridged = active.withColumn("contact_key", F.col("user_id").cast("string"))
    out = joins.label_within_days(facts, bridged)
    got = sorted((r.user_id, r.send_date.day, r.is_active_within) for r in out.collect())
    assert got == [(1, 1, 1), (1, 14, 0), (2, 2, 0), (2, 5, 0), (3, 3, 0), (3, 6, 1)]


def test_lagged_snapshot_is_exact_day_not_as_of(spark):
    facts = spark.createDataFrame([(1, "a", jan(10)), (2, None, jan(10))], "message_id bigint, contact_key string, send_date date")
    snaps = snapshots_df(spark, [(1, "a", jan(7), jan(1)), (1, "a", jan(9), jan(1)), (9, None, jan(8), jan(1))])
    out = joins.join_lagged_snapshot(facts, snaps, columns=["user_id"]).collect()
    assert sorted((r.message_id, r.user_id) for r in out) == [(1, None), (2, None)]


FRESH = dt.date(2022, 1, 1)
STALE = dt.date(2021, 12, 31)

# One send per case: (message_id, contact, day).
EDGE_SENDS = [(1, "a", 10), (2, "b", 10), (3, "c", 10), (4, "d", 10), (5, "e", 10), (6, "f", 20), (7, None, 10)]
EDGE_PROFILES = [
    (1, "a", 8, FRESH), (1, "a", 20, FRESH),
    (2, "b", 7, FRESH), (2, "b", 9, FRESH), (2, "b", 20, FRESH),
    (None, "c", 8, FRESH), (3, "c", 8, STALE), (3, "c", 20, FRESH),
    (4, "d", 8, FRESH), (5, "d", 8, FRESH), (4, "d", 20, FRESH), (5, "d", 20, FRESH),
    (6, "e", 8, FRESH), (6, "z", 20, FRESH),
    (7, "f", 18, FRESH), (7, "f", 20, FRESH),
    (8, None, 8, FRESH), (8, None, 20, FRESH),
]
EDGE_ACTIVITY = [(1, 10), (1, 10), (1, 13), (2, 10), (3, 10), (4, 13), (5, 14), (6, 10), (7, 21), (8, 10)]

# message_id -> {profile user: label}; a send without eligible profile has user None.
SAME_DAY = {1: {1: 1}, 2: {None: 0}, 3: {None: 0}, 4: {4: 0, 5: 0}, 5: {6: 1}, 6: {7: 0}, 7: {None: 0}}
FORWARD = {1: {1: 1}, 2: {None: 0}, 3: {None: 0}, 4: {4: 1, 5: 0}, 5: {6: 0}, 6: {7: 0}, 7: {None: 0}}


def _edge_inputs(spark):
    sends = messages_df(spark, [(m, c, jan(d), 0) for m, c, d in EDGE_SENDS])
    snaps = snapshots_df(spark, [(u, c, jan(d), la) for u, c, d, la in EDGE_PROFILES])
    active = activity_df(spark, [(u, jan(d)) for u, d in EDGE_ACTIVITY])
    return sends, snaps, active


def _labels(df, flag):
    out: dict = {}
    for r in df.collect():
        out.setdefault(r.message_id, {})[r.profile_user_id] = r[flag]
    return out


RUN = cp.CampaignRun(start=jan(10), end=jan(20), pattern="winback")


def test_same_day_edges(spark):
    labelled = cp.same_day_labels(*_edge_inputs(spark), RUN)
    assert labelled.count() == 8
    assert _labels(labelled, "is_active") == SAME_DAY


def test_forward_edges(spark):
    labelled = cp.forward_labels(*_edge_inputs(spark), RUN)
    assert labelled.count() == 8
    assert _labels(labelled, "is_active_within") == FORWARD


def test_forward_with_extended_activity(spark):
    run = cp.replace(RUN, activity_end=jan(23))
    got = _labels(cp.forward_labels(*_edge_inputs(spark), run), "is_active_within")
    assert got == {**FORWARD, 6: {7: 1}}


def test_response_columns_and_order(spark):
    out = cp.same_day_response(*_edge_inputs(spark), RUN)
    assert out.columns == cp.SAME_DAY_COLUMNS
    keys = [r.rand_index for r in out.collect()]
    assert keys == sorted(keys) and len(keys) == 8
    fwd = cp.forward_response(*_edge_inputs(spark), RUN)
    assert fwd.columns == cp.FORWARD_COLUMNS


def test_left_join_spreading_nulls_matches_plain_join(spark):
    left = spark.createDataFrame(
        [(i, k, jan(1 + i % 3), n) for i, (k, n) in enumerate(
            [("a", 1), (None, 2), ("b", None), (None, None), ("a", 1), ("c", 3)] * 20
        )],
        "id bigint, k string, d date, n bigint",
    )
    right = spark.createDataFrame(
        [("a", jan(1), 1, "x"), ("a", jan(2), 1, "y"), ("b", jan(1), 2, "z"), ("c", jan(3), 3, "w"),
         (None, jan(1), None, "never")],
        "rk string, rd date, rn bigint, v string",
    )
    got = joins.left_join_spreading_nulls(left, right, [F.col("k"), F.col("d"), F.col("n")], ["rk", "rd", "rn"])
    plain = left.join(right, (F.col("k") == F.col("rk")) & (F.col("d") == F.col("rd")) & (F.col("n") == F.col("rn")), "left")
    assert got.columns == plain.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_null_keys_spread_over_partitions(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        left = spark.createDataFrame([(i, None, jan(1)) for i in range(2000)], "id bigint, k bigint, d date")
        right = spark.createDataFrame([(1, jan(1))], "rk bigint, rd date")

        def partitions(df):
            return df.select(F.spark_partition_id().alias("p")).distinct().count()

        out = joins.left_join_spreading_nulls(left, right, [F.col("k"), F.col("d")], ["rk", "rd"])
        plain = left.join(right, (F.col("k") == F.col("rk")) & (F.col("d") == F.col("rd")), "left")
        assert out.count() == 2000
        assert partitions(plain) == 1 and partitions(out) > 16
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_chosen_attributes_pass_through(spark):
    run = cp.replace(RUN, attributes=("os_type", "age"))
    out = cp.same_day_response(*_edge_inputs(spark), run)
    assert out.columns == cp.same_day_columns(("os_type", "age")) and out.count() == 8
    fwd = cp.forward_response(*_edge_inputs(spark), run)
    assert fwd.columns == cp.forward_columns(("os_type", "age")) and fwd.count() == 8
