"""Target ranking: its counts against SQL, its order, its quality and what it may not look at."""

from __future__ import annotations

import datetime as dt
import os
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewell.operators.ordering import rank_rows
from tidewell.plans import campaign_jobs as cj
from tidewell.plans import targets

COUNTS = """
WITH c AS (SELECT DISTINCT user_id, contact_key FROM user_snapshots
           WHERE snapshot_date = DATE '2024-04-25' AND user_id IS NOT NULL AND contact_key IS NOT NULL
             AND last_active_date >= DATE '2022-01-01'),
s AS (SELECT * FROM sms_sends WHERE contains(template_id, 'winback') AND send_date BETWEEN DATE '2024-04-18' AND DATE '2024-04-25')
SELECT user_id, contact_key, (SELECT count(*) FROM s WHERE s.contact_key = c.contact_key),
       (SELECT sum(CASE WHEN click_count > 0 THEN 1 ELSE 0 END)::BIGINT FROM s WHERE s.contact_key = c.contact_key)
FROM c
"""


def area_under_curve(rows: list[tuple[float, bool]]) -> float:
    """The share of (active, inactive) pairs in which the active one scores higher; ties count half."""
    wins = inactive = 0
    for _, tied in groupby(sorted(rows), key=lambda r: r[0]):
        flags = [active for _, active in tied]
        wins += sum(flags) * (inactive + flags.count(False) / 2)
        inactive += flags.count(False)
    return wins / (inactive * (len(rows) - inactive))


def test_ranked_targets(spark, oracle_dir):
    got = targets.run_rank_campaign_targets(spark, oracle_dir).collect()
    con = duckdb.connect()
    for t in ("sms_sends", "user_snapshots"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(oracle_dir, t)}.parquet')")
    assert sorted(tuple(r)[:4] for r in got) == sorted(con.sql(COUNTS).fetchall())
    ordered = sorted(got, key=lambda r: (-r.score, r.user_id, r.contact_key.encode()))
    assert [r.target_rank for r in ordered] == list(range(1, len(got) + 1))
    active = {r.user_id for r in cj._inputs(spark, oracle_dir)[2].where(F.col("active_date") == targets.NEXT_DAY).collect()}
    assert area_under_curve([(r.score, r.user_id in active) for r in got]) >= 0.65


def test_a_run_past_the_planning_day_is_refused(spark, oracle_dir):
    with pytest.raises(ValueError, match="looks past"):
        targets.run_rank_campaign_targets(spark, oracle_dir, send_date=dt.date(2024, 4, 26))


def test_ranks_run_over_all_partitions(spark):
    rows = spark.range(1000, numPartitions=7).select((F.col("id") * 37 % 1000).alias("v"))
    assert {r.v + 1 == r.rank for r in rank_rows(rows, [F.asc("v")], "rank").collect()} == {True}
    assert rank_rows(rows.limit(0), [F.asc("v")], "rank").count() == 0
