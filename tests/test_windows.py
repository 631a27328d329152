"""Rolling send and click counts: hand-derived edges and a brute-force comparison."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import jan, messages_df
from tidewell.functions.flags import flag_positive
from tidewell.operators import windows
from tidewell.plans import campaign as cp

# (id, contact, day, click_count) -> (trailing_sends, trailing_clicks, surrounding_sends, surrounding_clicks)
EDGES = [
    (1, "a", 1, 1, (0, None, 2, 1)),
    (2, "a", 2, 0, (0, None, 2, 1)),
    (3, "a", 8, 2, (2, 1, 7, 4)),
    (4, "a", 9, None, (2, 1, 7, 4)),
    (5, "a", 10, 1, (3, 2, 8, 5)),
    (6, "a", 10, 0, (3, 2, 8, 5)),
    (7, "a", 11, 1, (3, 1, 8, 4)),
    (8, "a", 15, 1, (5, 3, 7, 4)),
    (9, "a", 16, 0, (5, 3, 7, 4)),
    (10, "b", 10, 0, (0, None, 1, 0)),
]
COUNTS = ["trailing_sends", "trailing_clicks", "surrounding_sends", "surrounding_clicks"]


def _edge_sends(spark):
    rows = [(i, c, jan(d), k) for i, c, d, k, _ in EDGES]
    return messages_df(spark, rows)


def test_frame_edges(spark):
    sends = _edge_sends(spark).withColumn("clicked", flag_positive("click_count"))
    got = {r.message_id: tuple(r[c] for c in COUNTS) for r in windows.rolling_counts(sends).collect()}
    assert got == {i: exp for i, _, _, _, exp in EDGES}


def test_single_operators_match_combined(spark):
    sends = _edge_sends(spark).withColumn("clicked", flag_positive("click_count"))
    expected = {i: exp for i, _, _, _, exp in EDGES}
    for fn, pos in [
        (windows.trailing_count, 0),
        (windows.trailing_sum, 1),
        (windows.surrounding_count, 2),
        (windows.surrounding_sum, 3),
    ]:
        out = fn(sends)
        col = COUNTS[pos]
        assert out.columns == sends.columns + [col]
        assert {r.message_id: r[col] for r in out.collect()} == {i: e[pos] for i, e in expected.items()}


def test_period_padding_keeps_edge_values(spark):
    run = cp.CampaignRun(start=jan(10), end=jan(10), pattern="winback")
    got = cp.campaign_send_features(_edge_sends(spark), run).collect()
    assert sorted(r.message_id for r in got) == [5, 6, 10]
    expected = {i: exp for i, _, _, _, exp in EDGES}
    for r in got:
        assert tuple(r[c] for c in COUNTS) == expected[r.message_id]
        assert r.previous_date == jan(9) and r.feature_date == jan(8)


def _brute_force(rows):
    out = {}
    for mid, key, day, clicks in rows:
        def frame(lo, hi):
            peers = [r for r in rows if r[1] == key and lo <= (r[2] - day).days <= hi]
            flags = [1 if (r[3] is not None and r[3] > 0) else 0 for r in peers]
            return len(peers), (sum(flags) if peers else None)
        tn, tc = frame(-9, -2)
        sn, sc = frame(-9, 5)
        out[mid] = (tn, tc, sn, sc)
    return out


send_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "+999999999999", None]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.integers(min_value=-1, max_value=3)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(send_rows)
def test_matches_brute_force(spark, rows):
    base = dt.date(2024, 2, 20)  # spans the leap day
    keyed = [(i, k, base + dt.timedelta(days=d), c) for i, (k, d, c) in enumerate(rows)]
    sends = messages_df(spark, keyed).withColumn("clicked", flag_positive("click_count"))
    got = {r.message_id: tuple(r[c] for c in COUNTS) for r in windows.rolling_counts(sends).collect()}
    assert got == _brute_force(keyed)


def test_trailing_never_exceeds_surrounding(spark, oracle_dir):
    from tidewell.sources.tables import SMS_SENDS, read_table

    sends = read_table(spark, oracle_dir, SMS_SENDS).withColumn("clicked", flag_positive("click_count"))
    framed = windows.rolling_counts(sends)
    bad = framed.where(
        (F.col("trailing_sends") >= F.col("surrounding_sends"))
        | (F.coalesce("trailing_clicks", F.lit(0)) > F.col("surrounding_clicks"))
    )
    assert bad.count() == 0
    assert framed.count() == sends.count()
