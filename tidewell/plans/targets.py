"""Choosing whom to message next: candidates ranked by their chance of being active that day.

The model learns from the labelled sends of past runs, as in :mod:`tidewell.plans.models`, and
scores users who have had no message yet. For the day it plans, only profiles, sends and activity
from ``lag_days`` before or earlier are looked at, which is what is known when the day is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.flags import flag_positive
from tidewell.operators.filters import filter_date_range, filter_eligible, filter_like
from tidewell.operators.ordering import rank_rows
from tidewell.operators.windows import TRAILING
from tidewell.plans import campaign as cp
from tidewell.plans.campaign_jobs import DEFAULT_RUN, _inputs
from tidewell.plans.models import encode_text_values, fit_response_model, model_frame
from tidewell.session import shared_root

# The first campaign day that the sample period doesn't label yet.
NEXT_DAY = dt.date(2024, 4, 27)


def candidates(sends: DataFrame, snapshots: DataFrame, run: cp.CampaignRun, send_date: dt.date) -> DataFrame:
    """Each user and handset among the day's eligible profiles, with the features of a send to it.

    Where a pair has several profiles, one with the smallest attributes stands for it. The rolling
    counts are those that a send dated ``send_date`` would get.
    """
    seen = send_date - dt.timedelta(days=run.lag_days)
    dated = filter_eligible(filter_date_range(snapshots, "snapshot_date", seen, seen), since=run.since)
    pairs = dated.where("contact_key IS NOT NULL").groupBy("user_id", "contact_key").agg(
        F.min(F.struct(*run.attributes)).alias("profile"))
    counts = filter_date_range(
        filter_like(sends, "template_id", run.pattern), "send_date", send_date, send_date, *TRAILING).groupBy("contact_key").agg(
        F.count("*").alias("trailing_sends"), F.sum(flag_positive("click_count")).cast("long").alias("trailing_clicks"))
    return pairs.join(counts, "contact_key", "left").select(
        "user_id", "contact_key", F.lit(send_date).alias("send_date"), "profile.*",
        F.coalesce("trailing_sends", F.lit(0)).cast("long").alias("trailing_sends"), "trailing_clicks")


def rank_campaign_targets(
    sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: cp.CampaignRun, send_date: dt.date
) -> DataFrame:
    """``user_id, contact_key, trailing_sends, trailing_clicks, score, target_rank`` of every candidate.

    ``score`` is the estimated chance of activity on ``send_date``; rank 1 has the highest, and
    ties go by user, then handset. The run must end ``lag_days`` before that day at the latest.
    """
    if run.end > send_date - dt.timedelta(days=run.lag_days):
        raise ValueError(f"a run that ends {run.end} looks past what is known when {send_date} is planned")
    shared_root(sends.sparkSession)
    known = sends.where(F.col("send_date") <= F.lit(run.end))
    labelled = cp.same_day_response(known, snapshots, activity, run, ordered=False).where("snapshot_date IS NOT NULL")
    model, train = fit_response_model(model_frame(labelled), "is_active")
    wanted = model_frame(candidates(sends, snapshots, run, send_date)).checkpoint()
    scored = model.transform(encode_text_values(wanted, train, "is_active")).select(
        "user_id", "contact_key", "trailing_sends", "trailing_clicks", vector_to_array("probability")[1].alias("score"))
    return rank_rows(scored, [F.desc("score"), F.asc("user_id"), F.asc("contact_key")], "target_rank")


def run_rank_campaign_targets(
    spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN, send_date: dt.date = NEXT_DAY
) -> DataFrame:
    """Targets of the first campaign day after the sample period, learned from that period."""
    return rank_campaign_targets(*_inputs(spark, data_dir), run, send_date)
