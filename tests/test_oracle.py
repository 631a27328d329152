"""Campaign jobs against their reference SQL, run by DuckDB over the same stored tables.

Each job is compared as a multiset of rows with its column names, over
the sf0.01 sample tables and over the small tables with nulls, repeats
and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tidewell.plans import campaign_jobs as cj
from tidewell.plans import campaign_sql as cs
from tidewell.plans import contacts, contacts_sql, file_reports
from tidewell.plans import file_sql as fq

TABLES = ["sms_sends", "user_snapshots", "user_activity", "file_objects"]

PAIRS = {
    "campaign_send_features": (cj.run_campaign_send_features, cs.CAMPAIGN_SEND_FEATURES),
    "eligible_lagged_profiles": (cj.run_eligible_lagged_profiles, cs.ELIGIBLE_LAGGED_PROFILES),
    "same_day_response": (cj.run_same_day_response, cs.SAME_DAY_RESPONSE),
    "forward_response": (cj.run_forward_response, cs.FORWARD_RESPONSE),
    "forward_response_extended": (cj.run_forward_response_extended, cs.FORWARD_RESPONSE_EXTENDED),
    "recent_same_day_response": (cj.replay_recent_same_day_response, cs.RECENT_SAME_DAY_RESPONSE),
    "recent_forward_response": (cj.replay_recent_forward_response, cs.RECENT_FORWARD_RESPONSE),
    "same_day_labels": (cj.run_same_day_labels, cs.SAME_DAY_LABELS),
    "daily_response_summary": (cj.run_daily_response_summary, cs.DAILY_RESPONSE_SUMMARY),
    "segment_response_rates": (cj.run_segment_response_rates, cs.SEGMENT_RESPONSE_RATES),
    "forward_labels": (cj.run_forward_labels, cs.FORWARD_LABELS),
    "refresh_response_table": (cj.run_refresh_response_table, cs.REFRESH_RESPONSE_TABLE),
    "stale_output_dates": (cj.run_stale_output_dates, cs.STALE_OUTPUT_DATES),
    "join_lagged_snapshot": (cj.run_join_lagged_snapshot, cs.JOIN_LAGGED_SNAPSHOT),
    "join_same_day": (cj.run_join_same_day, cs.JOIN_SAME_DAY),
    "join_identity_bridge": (cj.run_join_identity_bridge, cs.JOIN_IDENTITY_BRIDGE),
    "join_forward_range": (cj.run_join_forward_range, cs.JOIN_FORWARD_RANGE),
    "distinct_matches": (cj.run_distinct_matches, cs.DISTINCT_MATCHES),
    "label_within_days": (cj.run_label_within_days, cs.LABEL_WITHIN_DAYS),
    "distinct_active_days": (cj.run_distinct_active_days, cs.DISTINCT_ACTIVE_DAYS),
    "distinct_identity_pairs": (cj.run_distinct_identity_pairs, cs.DISTINCT_IDENTITY_PAIRS),
    "active_days_in_period": (cj.run_active_days_in_period, cs.ACTIVE_DAYS_IN_PERIOD),
    "eligible_profiles_in_period": (cj.run_eligible_profiles_in_period, cs.ELIGIBLE_PROFILES_IN_PERIOD),
    "campaign_sends_padded": (cj.run_campaign_sends_padded, cs.CAMPAIGN_SENDS_PADDED),
    "scan_table": (cj.run_scan_table, cs.SCAN_TABLE),
    "project_message_columns": (cj.run_project_message_columns, cs.PROJECT_MESSAGE_COLUMNS),
    "filter_date_range": (cj.run_filter_date_range, cs.FILTER_DATE_RANGE),
    "filter_like": (cj.run_filter_like, cs.FILTER_LIKE),
    "filter_eligible": (cj.run_filter_eligible, cs.FILTER_ELIGIBLE),
    "filter_equal": (cj.run_filter_equal, cs.FILTER_EQUAL),
    "filter_recent": (cj.run_filter_recent, cs.FILTER_RECENT),
    "flag_positive": (cj.run_flag_positive, cs.FLAG_POSITIVE),
    "flag_matched": (cj.run_flag_matched, cs.FLAG_MATCHED),
    "flag_matched_and_positive": (cj.run_flag_matched_and_positive, cs.FLAG_MATCHED_AND_POSITIVE),
    "shift_date": (cj.run_shift_date, cs.SHIFT_DATE),
    "day_epoch_seconds": (cj.run_day_epoch_seconds, cs.DAY_EPOCH_SECONDS),
    "trailing_count": (cj.run_trailing_count, cs.TRAILING_COUNT),
    "trailing_sum": (cj.run_trailing_sum, cs.TRAILING_SUM),
    "surrounding_count": (cj.run_surrounding_count, cs.SURROUNDING_COUNT),
    "surrounding_sum": (cj.run_surrounding_sum, cs.SURROUNDING_SUM),
    "random_key": (cj.run_random_key, cs.RANDOM_KEY),
    "shuffle_rows": (cj.run_shuffle_rows, cs.SHUFFLE_ROWS),
    "path_columns": (cj.run_path_columns, fq.PATH_COLUMNS),
    "user_contact_history": (contacts.run_user_contact_history, contacts_sql.USER_CONTACT_HISTORY),
    "deduplicated_sends": (contacts.run_deduplicated_sends, contacts_sql.DEDUPLICATED_SENDS),
    "campaign_uplift": (contacts.run_campaign_uplift, contacts_sql.CAMPAIGN_UPLIFT),
    "folder_sizes": (file_reports.run_folder_sizes, fq.FOLDER_SIZES),
}


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (2, bytes(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None))
    return (4, v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = PAIRS[name]
    got = job(spark, folder)
    expected = con.sql(sql)
    assert got.columns == expected.columns
    assert _rows(got.collect()) == _rows(expected.fetchall())
