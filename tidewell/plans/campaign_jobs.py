"""Campaign jobs: each reads the stored tables from a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)`` plus keyword parameters. The
default period, 2024-03-10 to 2024-04-25 for the ``winback`` campaign,
is the evaluation period of the bundled sample tables; scheduled runs use
the ``recent_*`` jobs, whose period follows the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.dates import day_epoch_seconds, recent_period, shift_date
from tidewell.functions.flags import flag_matched, flag_positive
from tidewell.functions.keys import random_key
from tidewell.operators import dedup, filters, joins, ordering, windows
from tidewell.plans import campaign as cp
from tidewell.session import shared_root, work_path
from tidewell.sources import files as fs
from tidewell.sources import tables as tb

DEFAULT_START = dt.date(2024, 3, 10)
DEFAULT_END = dt.date(2024, 4, 25)
DEFAULT_RUN = cp.CampaignRun(start=DEFAULT_START, end=DEFAULT_END)


def _inputs(spark: SparkSession, data_dir: str):
    return (
        tb.read_table(spark, data_dir, tb.SMS_SENDS),
        tb.read_table(spark, data_dir, tb.USER_SNAPSHOTS),
        tb.read_table(spark, data_dir, tb.USER_ACTIVITY),
    )


# ---------------------------------------------------------------- pipelines

def run_campaign_send_features(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Rolling send and click counts for each campaign send of the period."""
    return cp.campaign_send_features(tb.read_table(spark, data_dir, tb.SMS_SENDS), run)


def run_eligible_lagged_profiles(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Campaign features with the eligible profile from two days before each send."""
    sends, snaps, _ = _inputs(spark, data_dir)
    return cp.eligible_lagged_profiles(sends, snaps, run)


def run_same_day_response(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """The flagship labelled dataset with same-day activity labels, shuffled."""
    return cp.same_day_response(*_inputs(spark, data_dir), run)


def run_forward_response(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Labelled dataset with the within-three-days activity label, shuffled."""
    return cp.forward_response(*_inputs(spark, data_dir), run)


def run_forward_response_extended(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """forward_response with activity read ``days`` past the end, completing the last labels."""
    extended = cp.replace(run, activity_end=run.end + dt.timedelta(days=run.days))
    return cp.forward_response(*_inputs(spark, data_dir), extended)


def run_recent_same_day_response(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback: int = 90, settle: int = 2,
    run: cp.CampaignRun = DEFAULT_RUN,
) -> DataFrame:
    """Scheduled daily run: same_day_response over ``[as_of - 90, as_of - 2]``; as_of defaults to today."""
    start, end = recent_period(as_of, lookback, settle)
    return cp.same_day_response(*_inputs(spark, data_dir), run.with_period(start, end))


def run_recent_forward_response(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback: int = 90, settle: int = 2,
    run: cp.CampaignRun = DEFAULT_RUN,
) -> DataFrame:
    """Scheduled daily run: forward_response over ``[as_of - 90, as_of - 2]``; as_of defaults to today."""
    start, end = recent_period(as_of, lookback, settle)
    return cp.forward_response(*_inputs(spark, data_dir), run.with_period(start, end))


# Run date of the last scheduled run over the sample tables (they end 2024-04-30).
SAMPLE_RUN_DATE = dt.date(2024, 5, 2)


def replay_recent_same_day_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled same-day run as it ran on the sample tables' last run date."""
    return run_recent_same_day_response(spark, data_dir, as_of=SAMPLE_RUN_DATE)


def replay_recent_forward_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled forward run as it ran on the sample tables' last run date."""
    return run_recent_forward_response(spark, data_dir, as_of=SAMPLE_RUN_DATE)


def run_daily_response_summary(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Per send date: sends, clicked, profiled, active and clicked-and-active counts and the active rate."""
    return cp.daily_response_summary(*_inputs(spark, data_dir), run)


def run_segment_response_rates(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Weekly same-day response counts and rates by profile segment."""
    return cp.segment_response_rates(*_inputs(spark, data_dir), run)


def run_same_day_labels(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Which campaign messages were followed by same-day activity of the profile user."""
    labelled = cp.same_day_labels(*_inputs(spark, data_dir), run)
    return labelled.select("message_id", "contact_key", "send_date", "profile_user_id", "is_active")


def run_forward_labels(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Which campaign messages were followed by activity within three days."""
    labelled = cp.forward_labels(*_inputs(spark, data_dir), run)
    return labelled.select("message_id", "contact_key", "send_date", "profile_user_id", "is_active_within")


def run_stale_output_dates(
    spark: SparkSession,
    data_dir: str,
    run: cp.CampaignRun = DEFAULT_RUN,
    loaded_since: dt.datetime = dt.datetime(2024, 4, 26),
) -> DataFrame:
    """Dates whose output would change once sends loaded at or after ``loaded_since`` count."""
    return cp.stale_output_dates(tb.read_table(spark, data_dir, tb.SMS_SENDS), run, loaded_since)


def write_send_dates(df: DataFrame, table_path: str) -> None:
    """Write rows into a table partitioned by ``send_date``, replacing only the dates present.

    Dynamic partition overwrite rewrites exactly the send dates found in
    ``df`` and leaves every other date alone, so rerunning a period, or
    running overlapping periods, converges to one row set per date.

    Rows are clustered by date with the ``rebalance`` hint rather than a
    plain repartition: a plain one would give each date a single write
    task however large the date is, while rebalancing lets AQE split a
    large date into partitions of the advisory size (and merge small
    ones), so files stay evenly sized.
    """
    (
        df.hint("rebalance", "send_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("send_date")
        .parquet(table_path)
    )


def refresh_same_day_response(spark: SparkSession, data_dir: str, table_path: str, run: cp.CampaignRun) -> None:
    """Recompute one period of same_day_response and replace all its send dates in the table.

    A stored date that has no sends any more is overwritten with one row without a message,
    which :func:`read_response_table` leaves out.
    """
    sends, snaps, activity = _inputs(spark, data_dir)
    rows = cp.same_day_response(sends, snaps, activity, run, ordered=False)
    try:
        table = spark.read.parquet(table_path)
    except AnalysisException:  # the first run makes the table
        table = None
    if table is not None:
        current = cp.campaign_sends(sends, run).select("send_date")
        stored = filters.filter_date_range(table.select("send_date").distinct(), "send_date", run.start, run.end)
        # At most one row per day of the period.
        emptied = stored.join(current, "send_date", "left_anti").collect()
        if emptied:
            rows = rows.unionByName(spark.createDataFrame(emptied, "send_date date"), allowMissingColumns=True)
    write_send_dates(rows, table_path)


def backfill_late_sends(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    run: cp.CampaignRun,
    loaded_since: dt.datetime,
) -> DataFrame:
    """Replace, in a response table, only the send dates that sends loaded since a cutoff change.

    The stale dates come from :func:`tidewell.plans.campaign.stale_output_dates`;
    same_day_response is recomputed over the span from the first to the
    last of them (frames padded as usual) and only those dates are
    written, by dynamic partition overwrite. The stale dates are at most
    one row per date of the period, so they are broadcast to the
    semi-join. Returns the stale dates with their late row counts.
    """
    sends, snaps, activity = _inputs(spark, data_dir)
    shared_root(spark)
    stale = cp.stale_output_dates(sends, run, loaded_since).checkpoint()
    first, last = stale.agg(F.min("send_date"), F.max("send_date")).first()
    if first is None:
        return stale
    rows = cp.same_day_response(sends, snaps, activity, run.with_period(first, last), ordered=False)
    write_send_dates(rows.join(F.broadcast(stale.select("send_date")), "send_date", "left_semi"), table_path)
    return stale


def read_response_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The partitioned response table, columns in their usual order."""
    return spark.read.parquet(table_path).where("message_id IS NOT NULL").select(*cp.SAME_DAY_COLUMNS)


def run_refresh_response_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Keep a response table current with two overlapping runs; returns the table.

    The runs cover 2024-03-10..2024-04-05 and then 2024-03-25..2024-04-25;
    the second replaces the overlapping dates, which recompute to the
    same rows because a row depends only on its own date's neighbourhood.
    """
    table_path = table_path or work_path(spark, "response-table")
    refresh_same_day_response(spark, data_dir, table_path, DEFAULT_RUN.with_period(DEFAULT_START, dt.date(2024, 4, 5)))
    refresh_same_day_response(spark, data_dir, table_path, DEFAULT_RUN.with_period(dt.date(2024, 3, 25), DEFAULT_END))
    return read_response_table(spark, table_path)


def run_path_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory paths of the stored tree split into parent, name and depth."""
    return fs.path_columns(tb.read_table(spark, data_dir, tb.FILE_OBJECTS))


# ---------------------------------------------------------------- joins and labels

def run_join_lagged_snapshot(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Every send with the snapshots of its handset from exactly two days earlier."""
    sends, snaps, _ = _inputs(spark, data_dir)
    joined = joins.join_lagged_snapshot(
        sends.select("message_id", "contact_key", "send_date"),
        snaps,
        lag_days=lag_days,
        columns=["user_id", "snapshot_date", "last_active_date"],
    )
    return joined


def run_join_same_day(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Send-profile rows with the profile user's activity on the send day."""
    sends, snaps, activity = _inputs(spark, data_dir)
    lagged = joins.join_lagged_snapshot(
        sends.select("message_id", "contact_key", "send_date"), snaps, lag_days=lag_days, columns=["user_id"]
    )
    days = dedup.distinct_active_days(activity)
    joined = joins.join_same_day(lagged, days, fact_key="user_id", key_as="_active_user")
    return joined.select("message_id", "contact_key", "send_date", "user_id", "active_date")


def run_join_identity_bridge(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Active days of the period mapped to handsets through the end-date snapshot."""
    _, snaps, activity = _inputs(spark, data_dir)
    return cp.bridged_activity(snaps, activity, run.start, run.end).select("user_id", "active_date", "contact_key")


def _period_sends(sends: DataFrame, run: cp.CampaignRun) -> DataFrame:
    """Campaign sends dated in the period itself; no frames are needed for labels."""
    picked = filters.filter_like(sends, "template_id", run.pattern)
    return filters.filter_date_range(picked, "send_date", run.start, run.end).select(
        "message_id", "contact_key", "send_date"
    )


def run_join_forward_range(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Campaign sends paired with bridged activity on their handset within three days after."""
    sends, snaps, activity = _inputs(spark, data_dir)
    features = _period_sends(sends, run)
    bridged = cp.bridged_activity(snaps, activity, run.start, run.end)
    return joins.join_forward_range(features, bridged, days=run.days).select(
        "message_id", "contact_key", "send_date", "user_id", "active_date"
    )


def run_distinct_matches(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Distinct (user, send date) of the forward-range pairs."""
    return cp.forward_matches(*_inputs(spark, data_dir), run)


def run_label_within_days(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Each campaign send once, flagged when its handset saw bridged activity within three days."""
    sends, snaps, activity = _inputs(spark, data_dir)
    features = _period_sends(sends, run)
    bridged = cp.bridged_activity(snaps, activity, run.start, run.end)
    return joins.label_within_days(features, bridged, days=run.days, spread_by=cp.ROW_ID)


def run_distinct_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, day) over all activity records."""
    return dedup.distinct_active_days(tb.read_table(spark, data_dir, tb.USER_ACTIVITY))


def run_distinct_identity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, handset) pairs over all profile snapshots."""
    return dedup.distinct_identity_pairs(tb.read_table(spark, data_dir, tb.USER_SNAPSHOTS))


def run_active_days_in_period(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Distinct user-days of activity within the run period."""
    return cp.active_days_in_period(tb.read_table(spark, data_dir, tb.USER_ACTIVITY), run.start, run.end)


def run_eligible_profiles_in_period(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Eligible profile snapshots on the feature dates of the period."""
    return cp.eligible_profiles(tb.read_table(spark, data_dir, tb.USER_SNAPSHOTS), run)


def run_campaign_sends_padded(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """One campaign's sends over the padded period, with click flag, derived dates and day seconds."""
    return cp.campaign_sends(tb.read_table(spark, data_dir, tb.SMS_SENDS), run).select(
        *tb.MESSAGE_COLUMNS, "clicked", "previous_date", "feature_date", "send_day_seconds"
    )


# ---------------------------------------------------------------- scans, filters, scalar columns

def run_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SMS send log as stored."""
    return tb.scan_table(spark, tb.table_path(data_dir, tb.SMS_SENDS), alias="msg")


def run_project_message_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message columns the campaign jobs use, with the handset renamed ``recipient``."""
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS)
    return tb.project(sends, "message_id", F.col("contact_key").alias("recipient"), "send_date", "sent_at", "click_count")


def run_filter_date_range(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Sends of the period padded by the frames' reach (-9, +5 days)."""
    lo, hi = windows.SURROUNDING
    return filters.filter_date_range(tb.read_table(spark, data_dir, tb.SMS_SENDS), "send_date", run.start, run.end, lo, hi)


def run_filter_like(spark: SparkSession, data_dir: str, pattern: str = "winback") -> DataFrame:
    """Sends of one campaign, picked by a case-sensitive template substring."""
    return filters.filter_like(tb.read_table(spark, data_dir, tb.SMS_SENDS), "template_id", pattern)


def run_filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile snapshots of identified users active since the cutoff."""
    return filters.filter_eligible(tb.read_table(spark, data_dir, tb.USER_SNAPSHOTS))


def run_filter_equal(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_END) -> DataFrame:
    """One snapshot day of the profile table."""
    return filters.filter_equal(tb.read_table(spark, data_dir, tb.USER_SNAPSHOTS), "snapshot_date", day)


def run_filter_recent(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = dt.date(2024, 4, 20), lookback: int = 30, settle: int = 2
) -> DataFrame:
    """Sends in ``[as_of - lookback, as_of - settle]``."""
    return filters.filter_recent(tb.read_table(spark, data_dir, tb.SMS_SENDS), "send_date", as_of, lookback, settle)


def run_flag_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each send flagged clicked when its click count is above zero."""
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS)
    return sends.select("message_id", "click_count", flag_positive("click_count").alias("clicked"))


def _profile_days(snaps: DataFrame) -> DataFrame:
    """Distinct (handset, snapshot day) pairs, so a flag join never multiplies sends."""
    return snaps.where(F.col("contact_key").isNotNull()).select(
        F.col("contact_key").alias("_pk"), F.col("snapshot_date").alias("_pd")
    ).distinct()


def _with_profile_flag(sends: DataFrame, snaps: DataFrame, lag_days: int = 2) -> DataFrame:
    days = _profile_days(snaps).withColumn("_hit", F.lit(1))
    joined = joins.left_join_spreading_nulls(
        sends, days, [F.col("contact_key"), F.date_sub(F.col("send_date"), lag_days)], ["_pk", "_pd"], cp.ROW_ID
    )
    return joined.withColumn("has_profile", flag_matched("_hit")).drop("_pk", "_pd", "_hit")


def run_flag_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each send flagged when its handset has a snapshot from two days before."""
    sends, snaps, _ = _inputs(spark, data_dir)
    flagged = _with_profile_flag(sends.select("message_id", "contact_key", "send_date"), snaps)
    return flagged.select("message_id", "contact_key", "send_date", "has_profile")


def run_flag_matched_and_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each send flagged when clicked and its handset has a snapshot from two days before."""
    sends, snaps, _ = _inputs(spark, data_dir)
    flagged = _with_profile_flag(sends.select("message_id", "contact_key", "send_date", "click_count"), snaps)
    both = F.when((F.col("has_profile") == 1) & (F.col("click_count") > 0), F.lit(1)).otherwise(F.lit(0))
    return flagged.select("message_id", both.alias("clicked_with_profile"))


def run_shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dates each send is compared with."""
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS)
    lo, hi = windows.SURROUNDING
    return sends.select(
        "message_id",
        "send_date",
        shift_date("send_date", -1).alias("previous_date"),
        shift_date("send_date", -2).alias("feature_date"),
        shift_date("send_date", lo).alias("frame_start"),
        shift_date("send_date", hi).alias("frame_end"),
    )


def run_day_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each send date as the epoch seconds of its UTC midnight."""
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS)
    return sends.select("message_id", "send_date", day_epoch_seconds("send_date").alias("send_day_seconds"))


def _all_sends_clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS)
    return sends.select("message_id", "contact_key", "send_date", flag_positive("click_count").alias("clicked"))


def run_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends to the same handset nine to two days before each send."""
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS).select("message_id", "contact_key", "send_date")
    return windows.trailing_count(sends)


def run_trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked sends to the same handset nine to two days before; null when none."""
    return windows.trailing_sum(_all_sends_clicked(spark, data_dir)).drop("clicked")


def run_surrounding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends to the same handset from nine days before to five after, itself included."""
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS).select("message_id", "contact_key", "send_date")
    return windows.surrounding_count(sends)


def run_surrounding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked sends to the same handset from nine days before to five after."""
    return windows.surrounding_sum(_all_sends_clicked(spark, data_dir)).drop("clicked")


def run_random_key(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable key in [0, 1) per send, from its id."""
    sends = tb.read_table(spark, data_dir, tb.SMS_SENDS)
    return sends.select("message_id", random_key(seed, ["message_id"]).alias("rand_index"))


def run_shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All sends in a repeatable random order, the key kept."""
    return ordering.shuffle_rows(tb.read_table(spark, data_dir, tb.SMS_SENDS), seed, ["message_id"])


def run_shuffle_rows_unseeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sends in a fresh random order with an unseeded uniform key."""
    return ordering.shuffle_rows(tb.read_table(spark, data_dir, tb.SMS_SENDS))
