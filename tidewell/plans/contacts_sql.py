"""Reference SQL (DuckDB) for the contact jobs, stated without the windows and joins the jobs use."""

from __future__ import annotations

# A run begins on a day whose preceding day of the user lacks the handset, and ends before the next such day.
USER_CONTACT_HISTORY = """
WITH held AS (SELECT DISTINCT user_id, contact_key, snapshot_date AS d FROM user_snapshots
              WHERE user_id IS NOT NULL AND contact_key IS NOT NULL),
days AS (SELECT DISTINCT user_id, d FROM held),
follow AS (SELECT h.*, (SELECT max(x.d) FROM days x WHERE x.user_id = h.user_id AND x.d < h.d) AS before FROM held h),
starts AS (SELECT f.user_id, f.contact_key, f.d FROM follow f
           WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.user_id = f.user_id AND o.contact_key = f.contact_key AND o.d = f.before)),
runs AS (SELECT h.*, (SELECT max(s.d) FROM starts s WHERE s.user_id = h.user_id AND s.contact_key = h.contact_key AND s.d <= h.d) AS valid_from
         FROM held h)
SELECT user_id, contact_key, valid_from, max(d) AS valid_to, count(*) AS snapshot_days,
       max(d) = (SELECT max(x.d) FROM days x WHERE x.user_id = runs.user_id) AS is_current
FROM runs GROUP BY user_id, contact_key, valid_from
"""

DEDUPLICATED_SENDS = r"""
WITH bare AS (SELECT *, trim(contact_key, E' \t\n\r') AS c FROM sms_sends)
SELECT DISTINCT message_id, CASE WHEN regexp_full_match(c, '[0-9]+') THEN '+' || c ELSE c END AS contact_key,
       send_date, sent_at, template_id, click_count, message_text, loaded_at FROM bare
"""

CAMPAIGN_UPLIFT = """
WITH p AS (SELECT snapshot_date + 2 AS send_date, user_id, contact_key, active_cycle FROM user_snapshots
           WHERE user_id IS NOT NULL AND last_active_date >= DATE '2022-01-01'
             AND snapshot_date + 2 BETWEEN DATE '2024-03-10' AND DATE '2024-04-25'),
c AS (SELECT DISTINCT send_date, user_id, active_cycle FROM p),
u AS (SELECT c.*, EXISTS (SELECT 1 FROM p JOIN sms_sends s ON s.contact_key = p.contact_key AND s.send_date = p.send_date
                          WHERE p.user_id = c.user_id AND p.send_date = c.send_date AND contains(s.template_id, 'winback')) AS m,
             EXISTS (SELECT 1 FROM user_activity a WHERE a.user_id = c.user_id AND a.active_date = c.send_date) AS a FROM c)
SELECT send_date, active_cycle, count(*) FILTER (m) AS messaged_users, count(*) FILTER (m AND a) AS messaged_active,
       count(*) FILTER (m AND a)::DOUBLE / nullif(count(*) FILTER (m), 0) AS messaged_rate,
       count(*) FILTER (NOT m) AS other_users, count(*) FILTER (NOT m AND a) AS other_active,
       count(*) FILTER (NOT m AND a)::DOUBLE / nullif(count(*) FILTER (NOT m), 0) AS other_rate
FROM u GROUP BY send_date, active_cycle
"""
