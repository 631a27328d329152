"""Reference SQL for the campaign jobs, for DuckDB over the stored tables.

Each constant states, by brute force, what one job returns for the sample
period: frames are correlated subqueries and labels are ``EXISTS``
tests, so the SQL shares no plan with the Spark jobs it checks. Tables are
expected as views named ``sms_sends``, ``user_snapshots`` and
``user_activity``. Ordering is not stated; the tests check it separately.
"""

from __future__ import annotations

import datetime as dt

from tidewell.sources.tables import PROFILE_ATTRIBUTES

START = dt.date(2024, 3, 10)
END = dt.date(2024, 4, 25)
RECENT_START = dt.date(2024, 2, 2)
RECENT_END = dt.date(2024, 4, 30)

_ATTRS = ", ".join(f"l.{a}" for a in PROFILE_ATTRIBUTES)
_P_ATTRS = ", ".join(f"p.{a}" for a in PROFILE_ATTRIBUTES)
_FEATURES = (
    "l.message_id, l.contact_key, l.send_date, l.sent_at, l.click_count, l.previous_date, l.clicked, "
    "l.feature_date, l.trailing_sends, l.trailing_clicks, l.surrounding_sends, l.surrounding_clicks"
)
_RAND_INDEX = (
    "CAST(('0x' || substr(md5('42:' || CAST({t}.message_id AS VARCHAR)), 1, 13)) AS BIGINT)::DOUBLE"
    " / 4503599627370496.0"
)


def _frame(agg: str, lo: int, hi: int) -> str:
    op = "+" if hi >= 0 else "-"
    return (
        f"(SELECT {agg} FROM camp o WHERE o.contact_key IS NOT DISTINCT FROM s.contact_key "
        f"AND o.send_date BETWEEN s.send_date - {-lo} AND s.send_date {op} {abs(hi)})::BIGINT"
    )


def lagged_ctes(start: dt.date, end: dt.date) -> str:
    """CTEs ``camp``, ``features``, ``profiles`` and ``lagged`` for one period."""
    return f"""
camp AS (
    SELECT message_id, contact_key, send_date, sent_at, click_count,
           CASE WHEN click_count > 0 THEN 1 ELSE 0 END AS clicked
    FROM sms_sends
    WHERE template_id LIKE '%winback%'
),
features AS (
    SELECT s.message_id, s.contact_key, s.send_date, s.sent_at, s.click_count,
           s.send_date - 1 AS previous_date, s.clicked, s.send_date - 2 AS feature_date,
           {_frame('count(*)', -9, -2)} AS trailing_sends,
           {_frame('sum(o.clicked)', -9, -2)} AS trailing_clicks,
           {_frame('count(*)', -9, 5)} AS surrounding_sends,
           {_frame('sum(o.clicked)', -9, 5)} AS surrounding_clicks
    FROM camp s
    WHERE s.send_date BETWEEN DATE '{start}' AND DATE '{end}'
),
profiles AS (
    SELECT * FROM user_snapshots
    WHERE snapshot_date BETWEEN DATE '{start}' - 2 AND DATE '{end}' - 2
      AND user_id IS NOT NULL AND last_active_date >= DATE '2022-01-01'
),
lagged AS (
    SELECT f.*, p.user_id AS profile_user_id, {_P_ATTRS}, p.snapshot_date
    FROM features f
    LEFT JOIN profiles p ON p.contact_key = f.contact_key AND p.snapshot_date = f.feature_date
)"""


def _same_day_flag(start: dt.date, end: dt.date) -> str:
    return f"""(l.profile_user_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM user_activity a
        WHERE a.user_id = l.profile_user_id AND a.active_date = l.send_date
          AND a.active_date BETWEEN DATE '{start}' AND DATE '{end}'))"""


def _forward_flag(start: dt.date, end: dt.date, activity_end: dt.date, days: int = 3) -> str:
    return f"""CASE WHEN l.profile_user_id IS NOT NULL AND EXISTS (
        SELECT 1
        FROM camp s
        JOIN user_snapshots b
          ON b.snapshot_date = DATE '{end}' AND b.contact_key = s.contact_key AND b.user_id = l.profile_user_id
        JOIN user_activity a
          ON a.user_id = l.profile_user_id
         AND a.active_date BETWEEN s.send_date AND s.send_date + {days}
         AND a.active_date BETWEEN DATE '{start}' AND DATE '{activity_end}'
        WHERE s.send_date = l.send_date AND s.send_date BETWEEN DATE '{start}' AND DATE '{end}'
    ) THEN 1 ELSE 0 END"""


def same_day_response_sql(start: dt.date, end: dt.date) -> str:
    flag = _same_day_flag(start, end)
    return f"""WITH {lagged_ctes(start, end)}
SELECT {_FEATURES},
       CASE WHEN {flag} THEN l.profile_user_id END AS active_user_id,
       CASE WHEN {flag} THEN l.send_date END AS active_date,
       CASE WHEN {flag} THEN 1 ELSE 0 END AS is_active,
       CASE WHEN {flag} AND l.click_count > 0 THEN 1 ELSE 0 END AS is_clicked_and_active,
       {_ATTRS}, l.snapshot_date, {_RAND_INDEX.format(t='l')} AS rand_index
FROM lagged l"""


def forward_response_sql(start: dt.date, end: dt.date, activity_end: dt.date) -> str:
    return f"""WITH {lagged_ctes(start, end)}
SELECT {_FEATURES},
       {_forward_flag(start, end, activity_end)} AS is_active_within,
       {_ATTRS}, l.snapshot_date, {_RAND_INDEX.format(t='l')} AS rand_index
FROM lagged l"""


def _bridge_ctes(start: dt.date, end: dt.date) -> str:
    return f"""
camp AS (
    SELECT message_id, contact_key, send_date FROM sms_sends
    WHERE template_id LIKE '%winback%' AND send_date BETWEEN DATE '{start}' AND DATE '{end}'
),
active AS (
    SELECT DISTINCT user_id, active_date FROM user_activity
    WHERE active_date BETWEEN DATE '{start}' AND DATE '{end}'
),
pairs AS (
    SELECT DISTINCT user_id, contact_key FROM user_snapshots
    WHERE snapshot_date = DATE '{end}' AND user_id IS NOT NULL
),
bridge AS (
    SELECT a.user_id, a.active_date, p.contact_key
    FROM active a LEFT JOIN pairs p ON p.user_id = a.user_id
),
pairs_in_range AS (
    SELECT s.message_id, s.contact_key, s.send_date, b.user_id, b.active_date
    FROM camp s JOIN bridge b
      ON b.contact_key = s.contact_key AND b.active_date BETWEEN s.send_date AND s.send_date + 3
)"""


CAMPAIGN_SEND_FEATURES = f"WITH {lagged_ctes(START, END)}\nSELECT * FROM features"

ELIGIBLE_LAGGED_PROFILES = f"WITH {lagged_ctes(START, END)}\nSELECT * FROM lagged"

SAME_DAY_RESPONSE = same_day_response_sql(START, END)

FORWARD_RESPONSE = forward_response_sql(START, END, END)

FORWARD_RESPONSE_EXTENDED = forward_response_sql(START, END, END + dt.timedelta(days=3))

RECENT_SAME_DAY_RESPONSE = same_day_response_sql(RECENT_START, RECENT_END)

RECENT_FORWARD_RESPONSE = forward_response_sql(RECENT_START, RECENT_END, RECENT_END)

DAILY_RESPONSE_SUMMARY = f"""WITH r AS ({SAME_DAY_RESPONSE})
SELECT send_date, count(*)::BIGINT AS sends, sum(clicked)::BIGINT AS clicked_sends,
       count(snapshot_date)::BIGINT AS profiled_sends, sum(is_active)::BIGINT AS active_sends,
       sum(is_clicked_and_active)::BIGINT AS clicked_active_sends,
       CASE WHEN count(snapshot_date) > 0 THEN sum(is_active)::DOUBLE / count(snapshot_date) END AS active_rate
FROM r GROUP BY send_date"""

SEGMENT_RESPONSE_RATES = f"""WITH r AS ({SAME_DAY_RESPONSE})
SELECT CAST(date_trunc('week', send_date) AS DATE) AS week_start, lower(trim(os_type)) AS os_type,
       active_cycle, phone_province, count(*)::BIGINT AS profiled_sends,
       sum(clicked)::BIGINT AS clicked_sends, sum(is_active)::BIGINT AS active_sends,
       sum(is_active)::DOUBLE / count(*) AS active_rate
FROM r WHERE snapshot_date IS NOT NULL
GROUP BY 1, 2, 3, 4"""

SAME_DAY_LABELS = f"""WITH {lagged_ctes(START, END)}
SELECT l.message_id, l.contact_key, l.send_date, l.profile_user_id,
       CASE WHEN {_same_day_flag(START, END)} THEN 1 ELSE 0 END AS is_active
FROM lagged l"""

FORWARD_LABELS = f"""WITH {lagged_ctes(START, END)}
SELECT l.message_id, l.contact_key, l.send_date, l.profile_user_id,
       {_forward_flag(START, END, END)} AS is_active_within
FROM lagged l"""

# Two overlapping runs rewritten date by date leave exactly the rows of one run
# over the union of the periods.
REFRESH_RESPONSE_TABLE = same_day_response_sql(START, END)

STALE_OUTPUT_DATES = f"""WITH late AS (
    SELECT send_date FROM sms_sends
    WHERE template_id LIKE '%winback%' AND loaded_at >= TIMESTAMP '2024-04-26 00:00:00'
),
days AS (
    SELECT CAST(d AS DATE) AS send_date
    FROM generate_series(TIMESTAMP '{START}', TIMESTAMP '{END}', INTERVAL 1 DAY) t(d)
)
SELECT days.send_date, count(*)::BIGINT AS late_rows
FROM days JOIN late ON late.send_date BETWEEN days.send_date - 9 AND days.send_date + 5
GROUP BY days.send_date"""

JOIN_LAGGED_SNAPSHOT = """SELECT s.message_id, s.contact_key, s.send_date, p.user_id, p.snapshot_date, p.last_active_date
FROM sms_sends s
LEFT JOIN user_snapshots p ON p.contact_key = s.contact_key AND p.snapshot_date = s.send_date - 2"""

JOIN_SAME_DAY = f"""WITH j AS ({JOIN_LAGGED_SNAPSHOT})
SELECT j.message_id, j.contact_key, j.send_date, j.user_id,
       CASE WHEN j.user_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM user_activity a WHERE a.user_id = j.user_id AND a.active_date = j.send_date
       ) THEN j.send_date END AS active_date
FROM j"""

JOIN_IDENTITY_BRIDGE = f"WITH {_bridge_ctes(START, END)}\nSELECT user_id, active_date, contact_key FROM bridge"

JOIN_FORWARD_RANGE = f"WITH {_bridge_ctes(START, END)}\nSELECT * FROM pairs_in_range"

DISTINCT_MATCHES = f"WITH {_bridge_ctes(START, END)}\nSELECT DISTINCT user_id, send_date FROM pairs_in_range"

LABEL_WITHIN_DAYS = f"""WITH {_bridge_ctes(START, END)}
SELECT s.message_id, s.contact_key, s.send_date,
       CASE WHEN EXISTS (
           SELECT 1 FROM pairs_in_range r WHERE r.contact_key = s.contact_key AND r.send_date = s.send_date
       ) THEN 1 ELSE 0 END AS is_active_within
FROM camp s"""

DISTINCT_ACTIVE_DAYS = "SELECT DISTINCT user_id, active_date FROM user_activity"

DISTINCT_IDENTITY_PAIRS = "SELECT DISTINCT user_id, contact_key FROM user_snapshots"

ACTIVE_DAYS_IN_PERIOD = f"""SELECT DISTINCT user_id, active_date FROM user_activity
WHERE active_date BETWEEN DATE '{START}' AND DATE '{END}'"""

ELIGIBLE_PROFILES_IN_PERIOD = f"""SELECT * FROM user_snapshots
WHERE snapshot_date BETWEEN DATE '{START}' - 2 AND DATE '{END}' - 2
  AND user_id IS NOT NULL AND last_active_date >= DATE '2022-01-01'"""

CAMPAIGN_SENDS_PADDED = f"""SELECT message_id, contact_key, send_date, sent_at, click_count,
       CASE WHEN click_count > 0 THEN 1 ELSE 0 END AS clicked,
       send_date - 1 AS previous_date, send_date - 2 AS feature_date,
       CAST(date_diff('day', DATE '1970-01-01', send_date) AS BIGINT) * 86400 AS send_day_seconds
FROM sms_sends
WHERE template_id LIKE '%winback%' AND send_date BETWEEN DATE '{START}' - 9 AND DATE '{END}' + 5"""

SCAN_TABLE = "SELECT * FROM sms_sends"

PROJECT_MESSAGE_COLUMNS = "SELECT message_id, contact_key AS recipient, send_date, sent_at, click_count FROM sms_sends"

FILTER_DATE_RANGE = "SELECT * FROM sms_sends WHERE send_date BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'"

FILTER_LIKE = "SELECT * FROM sms_sends WHERE template_id LIKE '%winback%'"

FILTER_ELIGIBLE = "SELECT * FROM user_snapshots WHERE user_id IS NOT NULL AND last_active_date >= DATE '2022-01-01'"

FILTER_EQUAL = "SELECT * FROM user_snapshots WHERE snapshot_date = DATE '2024-04-25'"

FILTER_RECENT = "SELECT * FROM sms_sends WHERE send_date BETWEEN DATE '2024-03-21' AND DATE '2024-04-18'"

FLAG_POSITIVE = "SELECT message_id, click_count, CASE WHEN click_count > 0 THEN 1 ELSE 0 END AS clicked FROM sms_sends"

_HAS_PROFILE = """CASE WHEN EXISTS (
    SELECT 1 FROM user_snapshots p WHERE p.contact_key = s.contact_key AND p.snapshot_date = s.send_date - 2
) THEN 1 ELSE 0 END"""

FLAG_MATCHED = f"SELECT s.message_id, s.contact_key, s.send_date, {_HAS_PROFILE} AS has_profile FROM sms_sends s"

FLAG_MATCHED_AND_POSITIVE = f"""SELECT s.message_id,
       CASE WHEN {_HAS_PROFILE} = 1 AND s.click_count > 0 THEN 1 ELSE 0 END AS clicked_with_profile
FROM sms_sends s"""

SHIFT_DATE = """SELECT message_id, send_date, send_date - 1 AS previous_date, send_date - 2 AS feature_date,
       send_date - 9 AS frame_start, send_date + 5 AS frame_end
FROM sms_sends"""

DAY_EPOCH_SECONDS = """SELECT message_id, send_date,
       CAST(date_diff('day', DATE '1970-01-01', send_date) AS BIGINT) * 86400 AS send_day_seconds
FROM sms_sends"""


def _all_sends_frame(agg: str, lo: int, hi: int, name: str) -> str:
    op = "+" if hi >= 0 else "-"
    return f"""WITH s0 AS (
    SELECT message_id, contact_key, send_date, CASE WHEN click_count > 0 THEN 1 ELSE 0 END AS clicked
    FROM sms_sends
)
SELECT s.message_id, s.contact_key, s.send_date,
       (SELECT {agg} FROM s0 o WHERE o.contact_key IS NOT DISTINCT FROM s.contact_key
          AND o.send_date BETWEEN s.send_date - {-lo} AND s.send_date {op} {abs(hi)})::BIGINT AS {name}
FROM s0 s"""


TRAILING_COUNT = _all_sends_frame("count(*)", -9, -2, "trailing_sends")
TRAILING_SUM = _all_sends_frame("sum(o.clicked)", -9, -2, "trailing_clicks")
SURROUNDING_COUNT = _all_sends_frame("count(*)", -9, 5, "surrounding_sends")
SURROUNDING_SUM = _all_sends_frame("sum(o.clicked)", -9, 5, "surrounding_clicks")

RANDOM_KEY = f"SELECT s.message_id, {_RAND_INDEX.format(t='s')} AS rand_index FROM sms_sends s"

SHUFFLE_ROWS = f"SELECT s.*, {_RAND_INDEX.format(t='s')} AS rand_index FROM sms_sends s"

CREATE_AND_APPEND = "SELECT user_id, active_date FROM user_activity"

STREAM_DISTINCT_ACTIVE_DAYS = DISTINCT_ACTIVE_DAYS
