"""Jobs about who was reached: handset histories, the cleaned send log and the campaign's uplift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewell.functions.dates import shift_date
from tidewell.operators.filters import filter_date_range, filter_like
from tidewell.plans import campaign as cp
from tidewell.plans.campaign_jobs import DEFAULT_RUN, _inputs
from tidewell.sources import tables as tb


def user_contact_history(snapshots: DataFrame) -> DataFrame:
    """One row per unbroken run of days on which a user had the same handset.

    Columns ``user_id, contact_key, valid_from, valid_to, snapshot_days, is_current``. Only the
    user's own snapshot days count: a day without a snapshot doesn't end a run, a day with only
    other handsets does. Two handsets on one day give overlapping runs, and a return to an old
    handset starts a new one. Snapshots without a user or handset are left out.
    """
    held = snapshots.where("user_id IS NOT NULL AND contact_key IS NOT NULL").select(
        "user_id", "contact_key", "snapshot_date").distinct()
    # Both windows see at most a row per user, handset and day. Counting the user's days and those
    # with the handset, the difference stays the same as long as no day is missed.
    user_day = F.dense_rank().over(Window.partitionBy("user_id").orderBy("snapshot_date"))
    held_day = F.row_number().over(Window.partitionBy("user_id", "contact_key").orderBy("snapshot_date"))
    last_day = F.max("snapshot_date").over(Window.partitionBy("user_id"))
    return (
        held.select("*", user_day.alias("user_day"), last_day.alias("last_day"))
        .withColumn("run", F.col("user_day") - held_day)
        .groupBy("user_id", "contact_key", "run")
        .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
             F.count("*").alias("snapshot_days"), (F.max("snapshot_date") == F.max("last_day")).alias("is_current"))
        .drop("run")
    )


def normalized_contact(contact: Column) -> Column:
    """A handset in one form: no white space around it, and ``+`` before plain digits."""
    bare = F.btrim(contact, F.lit(" \t\n\r"))
    return F.when(bare.rlike(r"\A[0-9]+\z"), F.concat(F.lit("+"), bare)).otherwise(bare)


def deduplicated_sends(sends: DataFrame) -> DataFrame:
    """The send log with handsets in one form and rows that are then equal in every column as one.

    Rows that share a message id but differ in any column all stay. The campaign features keep
    counting the log as stored, repeats included.
    """
    return sends.withColumn("contact_key", normalized_contact(F.col("contact_key"))).distinct()


def campaign_uplift(sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: cp.CampaignRun) -> DataFrame:
    """Same-day activity of messaged users beside that of users who got no message.

    One row per send date and activity cycle of the profiles from ``lag_days`` before. A user is
    messaged if any of their profiles of that day has the handset of a campaign send, and counts
    once in every cycle where they have a profile. Rates are null without users.
    """
    profiles = cp.eligible_profiles(snapshots, run).select(
        shift_date("snapshot_date", run.lag_days).alias("send_date"), "user_id", "contact_key", "active_cycle").distinct()
    reached = filter_date_range(filter_like(sends, "template_id", run.pattern), "send_date", run.start, run.end).select(
        "send_date", "contact_key", F.lit(1).alias("reached")).distinct()
    active = cp.active_days_in_period(activity, run.start, run.end).select(
        "user_id", F.col("active_date").alias("send_date"), F.lit(1).alias("active"))
    users = (
        profiles.join(reached, ["send_date", "contact_key"], "left").groupBy("send_date", "user_id")
        .agg(F.max(F.coalesce("reached", F.lit(0))).alias("messaged"), F.collect_set(F.struct("active_cycle")).alias("cycles"))
        .join(active, ["user_id", "send_date"], "left")
        .select("send_date", "messaged", F.coalesce("active", F.lit(0)).alias("active"), F.explode("cycles").alias("cycle"))
    )
    counted = users.groupBy("send_date", F.col("cycle.active_cycle").alias("active_cycle")).agg(
        F.sum("messaged").alias("messaged_users"), F.sum(F.col("messaged") * F.col("active")).alias("messaged_active"),
        F.sum(1 - F.col("messaged")).alias("other_users"), F.sum((1 - F.col("messaged")) * F.col("active")).alias("other_active"))

    def rate(kind: str) -> Column:
        return F.try_divide(F.col(f"{kind}_active").cast("double"), F.col(f"{kind}_users").cast("double")).alias(f"{kind}_rate")

    return counted.select(
        "send_date", "active_cycle", "messaged_users", "messaged_active", rate("messaged"),
        "other_users", "other_active", rate("other"))


def run_user_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handset histories of all users."""
    return user_contact_history(tb.read_table(spark, data_dir, tb.USER_SNAPSHOTS))


def run_deduplicated_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole send log without repeats."""
    return deduplicated_sends(tb.read_table(spark, data_dir, tb.SMS_SENDS))


def run_campaign_uplift(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Uplift of the campaign per send date and activity cycle."""
    return campaign_uplift(*_inputs(spark, data_dir), run)
