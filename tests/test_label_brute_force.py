"""Both label pipelines against a plain-Python reading of their definitions, on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import activity_df, jan, messages_df, snapshots_df
from tidewell.plans import campaign as cp

START, END = 5, 15
SINCE = dt.date(2022, 1, 1)
CONTACTS = st.sampled_from(["a", "b", "c", None])
USERS = st.sampled_from([1, 2, 3, None])
DAYS = st.integers(min_value=1, max_value=20)

sends_st = st.lists(st.tuples(CONTACTS, DAYS), min_size=1, max_size=12)
profiles_st = st.lists(
    st.tuples(USERS, CONTACTS, DAYS, st.sampled_from([dt.date(2021, 12, 31), dt.date(2022, 1, 1), None])),
    max_size=25,
)
activity_st = st.lists(st.tuples(USERS, DAYS), max_size=20)


def _lagged(sends, profiles):
    rows = []
    for mid, contact, day in sends:
        if not START <= day <= END:
            continue
        found = [
            u for u, c, d, last in profiles
            if c is not None and c == contact and d == day - 2 and u is not None and last is not None and last >= SINCE
        ]
        rows += [(mid, u) for u in found] or [(mid, None)]
    return rows


def _same_day(sends, profiles, activity):
    active = {(u, d) for u, d in activity if u is not None and START <= d <= END}
    day_of = {m: d for m, _, d in sends}
    return sorted(((m, u, int(u is not None and (u, day_of[m]) in active)) for m, u in _lagged(sends, profiles)),
                  key=repr)


def _forward(sends, profiles, activity, label_end=END):
    pairs = {(u, c) for u, c, d, _ in profiles if d == END and u is not None}
    days = {(u, d) for u, d in activity if u is not None and START <= d <= label_end}
    send_keys = {(c, d) for _, c, d in sends if c is not None and START <= d <= END}
    matches = {
        (u, sd) for (u, d) in days for (pu, c) in pairs if pu == u
        for sd in range(d - 3, d + 1) if (c, sd) in send_keys
    }
    day_of = {m: d for m, _, d in sends}
    return sorted(((m, u, int(u is not None and (u, day_of[m]) in matches)) for m, u in _lagged(sends, profiles)),
                  key=repr)


def _inputs(spark, sends, profiles, activity):
    msgs = messages_df(spark, [(m, c, jan(d), 0) for m, c, d in sends])
    snaps = snapshots_df(spark, [(u, c, jan(d), last) for u, c, d, last in profiles])
    act = activity_df(spark, [(u, jan(d)) for u, d in activity])
    return msgs, snaps, act


RUN = cp.CampaignRun(start=jan(START), end=jan(END), pattern="winback")


@settings(max_examples=10, deadline=None)
@given(sends_st, profiles_st, activity_st)
def test_labels_match_definitions(spark, raw_sends, profiles, activity):
    sends = [(i, c, d) for i, (c, d) in enumerate(raw_sends)]
    inputs = _inputs(spark, sends, profiles, activity)
    same = cp.same_day_labels(*inputs, RUN).select("message_id", "profile_user_id", "is_active")
    assert sorted(map(tuple, same.collect()), key=repr) == _same_day(sends, profiles, activity)
    fwd = cp.forward_labels(*inputs, RUN).select("message_id", "profile_user_id", "is_active_within")
    assert sorted(map(tuple, fwd.collect()), key=repr) == _forward(sends, profiles, activity)


@settings(max_examples=6, deadline=None)
@given(sends_st, profiles_st, activity_st)
def test_extended_forward_labels_match_definition(spark, raw_sends, profiles, activity):
    sends = [(i, c, d) for i, (c, d) in enumerate(raw_sends)]
    run = cp.replace(RUN, activity_end=jan(END + 3))
    fwd = cp.forward_labels(*_inputs(spark, sends, profiles, activity), run)
    got = sorted(map(tuple, fwd.select("message_id", "profile_user_id", "is_active_within").collect()), key=repr)
    assert got == _forward(sends, profiles, activity, label_end=END + 3)
