"""The campaign-response pipelines, as functions of DataFrames.

For every SMS of one campaign sent in a run period these compute rolling
send and click counts per handset, attach the recipient's eligible
profile snapshot from exactly two days before (the latest profile
visible when the send was planned), label whether the user was active
on the send day (``same_day_response``) or within three days after
(``forward_response``), and order the rows by a repeatable random key.

Plan shape at scale:

* sends are filtered by campaign and by the period padded by the frames'
  reach, so the scan reads only the needed row groups and the frames at
  the period's edges see their neighbours;
* rolling counts run on per-handset daily totals (see
  :mod:`tidewell.operators.windows`), immune to hot handsets;
* profiles and activity are filtered to the dates the period can use
  before any join; activity is deduplicated (map-side partial
  aggregation) so joins never multiply sends;
* the final sort is a range-partitioned global sort.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import day_epoch_seconds, shift_date
from tidewell.functions.flags import flag_matched, flag_matched_and_positive, flag_positive
from tidewell.functions.keys import random_key
from tidewell.operators.dedup import distinct_active_days, distinct_identity_pairs, distinct_matches
from tidewell.operators.filters import (
    DEFAULT_ELIGIBLE_SINCE,
    filter_date_range,
    filter_eligible,
    filter_equal,
    filter_like,
)
from tidewell.operators.joins import (
    forward_hits,
    join_identity_bridge,
    join_lagged_snapshot,
    join_same_day,
    left_join_spreading_nulls,
)
from tidewell.operators.windows import SURROUNDING, rolling_counts
from tidewell.sources.tables import MESSAGE_COLUMNS, PROFILE_ATTRIBUTES

# Hashed to spread sends with a null join key over partitions (see left_join_spreading_nulls).
ROW_ID = ["message_id"]

FEATURE_COLUMNS = MESSAGE_COLUMNS + [
    "previous_date", "clicked", "feature_date",
    "trailing_sends", "trailing_clicks", "surrounding_sends", "surrounding_clicks",
]


def profile_columns(attributes: list[str] | tuple[str, ...] = tuple(PROFILE_ATTRIBUTES)) -> list[str]:
    return ["profile_user_id", *attributes, "snapshot_date"]


def same_day_columns(attributes: list[str] | tuple[str, ...] = tuple(PROFILE_ATTRIBUTES)) -> list[str]:
    labels = ["active_user_id", "active_date", "is_active", "is_clicked_and_active"]
    return FEATURE_COLUMNS + labels + [*attributes, "snapshot_date", "rand_index"]


def forward_columns(attributes: list[str] | tuple[str, ...] = tuple(PROFILE_ATTRIBUTES)) -> list[str]:
    return FEATURE_COLUMNS + ["is_active_within", *attributes, "snapshot_date", "rand_index"]


# Output columns with the default attributes (every stored profile attribute).
PROFILE_COLUMNS = profile_columns()
SAME_DAY_COLUMNS = same_day_columns()
FORWARD_COLUMNS = forward_columns()


@dataclass(frozen=True)
class CampaignRun:
    """Parameters of one run.

    ``pattern`` picks the campaign by a case-sensitive substring of the
    template id. ``lag_days`` is the profile lag, ``days`` the forward
    label's reach. ``activity_end`` (default ``end``) bounds the activity
    read for forward labels; extend it past ``end`` to complete the labels
    of the last days. ``seed`` and ``shuffle_keys`` make the shuffle key
    repeatable; with no keys it is a fresh ``rand()``. ``attributes`` are
    the profile columns carried through to the output, in order;
    ``last_active_date`` is always read for eligibility.
    """

    start: dt.date
    end: dt.date
    pattern: str = "winback"
    since: dt.date = DEFAULT_ELIGIBLE_SINCE
    lag_days: int = 2
    days: int = 3
    activity_end: dt.date | None = None
    seed: int | None = 42
    shuffle_keys: tuple[str, ...] | None = ("message_id",)
    attributes: tuple[str, ...] = tuple(PROFILE_ATTRIBUTES)

    @property
    def label_end(self) -> dt.date:
        return self.activity_end or self.end

    def with_period(self, start: dt.date, end: dt.date) -> "CampaignRun":
        return replace(self, start=start, end=end)


def campaign_sends(sends: DataFrame, run: CampaignRun) -> DataFrame:
    """One campaign's sends over the run period padded by the frames' reach.

    Adds ``clicked``, ``previous_date``, ``feature_date`` and
    ``send_day_seconds``. The padding, not Catalyst, guarantees that a
    frame at the period's edge sees its neighbours.
    """
    lo, hi = SURROUNDING
    picked = filter_like(sends, "template_id", run.pattern)
    picked = filter_date_range(picked, "send_date", run.start, run.end, lo, hi)
    return picked.select(
        *MESSAGE_COLUMNS,
        flag_positive("click_count").alias("clicked"),
        shift_date("send_date", -1).alias("previous_date"),
        shift_date("send_date", -run.lag_days).alias("feature_date"),
        day_epoch_seconds("send_date").alias("send_day_seconds"),
    )


def period_sends(sends: DataFrame, run: CampaignRun) -> DataFrame:
    """The campaign's sends dated in the period itself, for jobs that need no rolling counts."""
    return filter_date_range(campaign_sends(sends, run), "send_date", run.start, run.end).drop("send_day_seconds")


def campaign_send_features(sends: DataFrame, run: CampaignRun) -> DataFrame:
    """Per campaign send in ``[start, end]``: the message columns and rolling counts."""
    padded = campaign_sends(sends, run).drop("send_day_seconds")
    framed = rolling_counts(padded)
    trimmed = filter_date_range(framed, "send_date", run.start, run.end)
    return trimmed.select(*FEATURE_COLUMNS)


def eligible_profiles(snapshots: DataFrame, run: CampaignRun) -> DataFrame:
    """Eligible snapshots dated on the feature dates of the period."""
    dated = filter_date_range(snapshots, "snapshot_date", run.start, run.end, -run.lag_days, -run.lag_days)
    return filter_eligible(dated, since=run.since)


def eligible_lagged_profiles(sends: DataFrame, snapshots: DataFrame, run: CampaignRun) -> DataFrame:
    """Features with the eligible profile of the handset ``lag_days`` before the send."""
    return with_lagged_profiles(campaign_send_features(sends, run), snapshots, run)


def with_lagged_profiles(campaign: DataFrame, snapshots: DataFrame, run: CampaignRun) -> DataFrame:
    """Campaign sends left-joined to the eligible profile from ``lag_days`` before.

    Eligibility is applied before the join, so a send whose recipient has
    no eligible profile keeps one row with null profile columns.
    """
    profiles = eligible_profiles(snapshots, run)
    lagged = join_lagged_snapshot(
        campaign,
        profiles,
        lag_days=run.lag_days,
        columns=["user_id", *run.attributes],
        renamed={"user_id": "profile_user_id"},
        spread_by=ROW_ID,
    )
    # The snapshot date is kept from the join's own key column.
    lagged = lagged.withColumn(
        "snapshot_date",
        F.when(F.col("profile_user_id").isNotNull(), F.col("feature_date")).cast("date"),
    )
    return lagged.select(*campaign.columns, *profile_columns(run.attributes))


def active_days_in_period(activity: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct (user, day) of activity with the day in ``[start, end]``."""
    return distinct_active_days(filter_date_range(activity, "active_date", start, end))


def same_day_labels(
    sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: CampaignRun
) -> DataFrame:
    """The period's campaign sends with their lagged profile and same-day activity, without rolling counts."""
    return label_same_day(with_lagged_profiles(period_sends(sends, run), snapshots, run), activity, run)


def label_same_day(lagged: DataFrame, activity: DataFrame, run: CampaignRun) -> DataFrame:
    """Lagged-profile rows with the profile user's same-day activity attached.

    Activity is matched through the profile's user id, never through the
    handset, so a send without an eligible profile is inactive.
    """
    days = active_days_in_period(activity, run.start, run.end)
    joined = join_same_day(lagged, days, fact_key="profile_user_id", spread_by=ROW_ID)
    return joined.withColumn("is_active", flag_matched("active_date")).withColumn(
        "is_clicked_and_active", flag_matched_and_positive("active_date", "click_count")
    )


def _shuffled(df: DataFrame, run: CampaignRun, columns: list[str]) -> DataFrame:
    keyed = df.withColumn(
        "rand_index", random_key(run.seed, list(run.shuffle_keys) if run.shuffle_keys else None)
    )
    return keyed.select(*columns).orderBy("rand_index")


def same_day_response(
    sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: CampaignRun, ordered: bool = True
) -> DataFrame:
    """The flagship dataset: features, lagged profile, same-day labels and a shuffle key."""
    labelled = label_same_day(eligible_lagged_profiles(sends, snapshots, run), activity, run)
    if not ordered:
        return labelled.withColumn(
            "rand_index", random_key(run.seed, list(run.shuffle_keys) if run.shuffle_keys else None)
        ).select(*same_day_columns(run.attributes))
    return _shuffled(labelled, run, same_day_columns(run.attributes))


def bridged_activity(snapshots: DataFrame, activity: DataFrame, start: dt.date, end: dt.date,
                     activity_end: dt.date | None = None) -> DataFrame:
    """Users' active days mapped to handsets through the pairs of the ``end`` snapshot.

    Activity is read for ``[start, activity_end or end]``; the bridging
    snapshot has no eligibility test.
    """
    days = active_days_in_period(activity, start, activity_end or end)
    pairs = distinct_identity_pairs(filter_equal(snapshots, "snapshot_date", end))
    return join_identity_bridge(days, pairs)


def forward_matches(sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: CampaignRun) -> DataFrame:
    """Distinct (user, send date) where the user's bridged handset received a campaign
    send that day and the user was active from that day to ``days`` after.

    Only the distinct (handset, day) keys of campaign sends take part, so a
    handset with many sends costs no more than one with a single send.
    """
    bridged = bridged_activity(snapshots, activity, run.start, run.end, run.label_end)
    hits = forward_hits(bridged, days=run.days, extra=["user_id"])
    send_keys = (
        period_sends(sends, run)
        .where(F.col("contact_key").isNotNull())
        .select("contact_key", "send_date")
        .distinct()
    )
    return distinct_matches(hits.join(send_keys, ["contact_key", "send_date"], "inner"))


def forward_labels(
    sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: CampaignRun
) -> DataFrame:
    """The period's campaign sends with their lagged profile and ``is_active_within``, without rolling counts."""
    lagged = with_lagged_profiles(period_sends(sends, run), snapshots, run)
    return label_forward(lagged, forward_matches(sends, snapshots, activity, run))


def label_forward(lagged: DataFrame, matches: DataFrame) -> DataFrame:
    """Lagged-profile rows flagged ``is_active_within`` where :func:`forward_matches` has their user and date."""
    matches = matches.select(
        F.col("user_id").alias("_mu"), F.col("send_date").alias("_md"), F.lit(1).alias("_hit")
    )
    joined = left_join_spreading_nulls(
        lagged, matches, [F.col("profile_user_id"), F.col("send_date")], ["_mu", "_md"], ROW_ID
    )
    return joined.withColumn("is_active_within", flag_matched("_hit")).drop("_mu", "_md", "_hit")


def forward_response(
    sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: CampaignRun, ordered: bool = True
) -> DataFrame:
    """Features, lagged profile and the within-``days`` activity label, shuffled."""
    lagged = eligible_lagged_profiles(sends, snapshots, run)
    labelled = label_forward(lagged, forward_matches(sends, snapshots, activity, run))
    if not ordered:
        return labelled.withColumn(
            "rand_index", random_key(run.seed, list(run.shuffle_keys) if run.shuffle_keys else None)
        ).select(*forward_columns(run.attributes))
    return _shuffled(labelled, run, forward_columns(run.attributes))


def stale_output_dates(
    sends: DataFrame, run: CampaignRun, loaded_since: dt.datetime, loaded_col: str = "loaded_at"
) -> DataFrame:
    """Send dates of the period whose rows change once sends loaded at or after a cutoff count.

    A late send dated ``x`` reaches the frames of dates ``[x - 5, x + 9]``
    (the mirror of ``[d - 9, d + 5]``). Late sends are counted per day,
    each day's count is spread over the dates it reaches, and the counts
    are summed per date. Returns ``send_date, late_rows``.
    """
    lo, hi = SURROUNDING
    # A wall-clock literal without zone, like the column, so no session or process zone applies.
    cutoff = F.lit(loaded_since.isoformat(sep=" ")).cast("timestamp_ntz")
    late = filter_like(sends, "template_id", run.pattern).where(F.col(loaded_col) >= cutoff)
    late = filter_date_range(late, "send_date", run.start, run.end, lo, hi)
    per_day = late.groupBy("send_date").agg(F.count(F.lit(1)).alias("_n"))
    reach = per_day.withColumn("_k", F.explode(F.sequence(F.lit(-hi), F.lit(-lo))))
    spread = reach.select(F.date_add(F.col("send_date"), F.col("_k")).alias("send_date"), "_n")
    spread = filter_date_range(spread, "send_date", run.start, run.end)
    return spread.groupBy("send_date").agg(F.sum("_n").cast("bigint").alias("late_rows"))


def daily_response_summary(sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: CampaignRun) -> DataFrame:
    """Per send date of the period: how many campaign sends were clicked, profiled and answered.

    Columns ``send_date, sends, clicked_sends, profiled_sends, active_sends,
    clicked_active_sends, active_rate``; ``active_rate`` is active over
    profiled sends (null on a day without profiled sends). It is the
    monitoring view of :func:`same_day_response`: a sudden change of the
    daily rates points at a late or broken input rather than a real
    change in response. One grouped aggregate, partially aggregated
    before its shuffle; no global sort of the labelled rows is needed.
    """
    labelled = same_day_labels(sends, snapshots, activity, run)
    daily = labelled.groupBy("send_date").agg(
        F.count(F.lit(1)).alias("sends"),
        F.sum("clicked").cast("bigint").alias("clicked_sends"),
        F.count("snapshot_date").alias("profiled_sends"),
        F.sum("is_active").cast("bigint").alias("active_sends"),
        F.sum("is_clicked_and_active").cast("bigint").alias("clicked_active_sends"),
    )
    rate = F.when(F.col("profiled_sends") > 0, F.col("active_sends") / F.col("profiled_sends"))
    return daily.withColumn("active_rate", rate.cast("double")).orderBy("send_date")


SEGMENT_COLUMNS = ["os_type", "active_cycle", "phone_province"]


def segment_response_rates(sends: DataFrame, snapshots: DataFrame, activity: DataFrame, run: CampaignRun) -> DataFrame:
    """Weekly same-day response by profile segment, for sends with a profile.

    Columns ``week_start`` (the Monday), the segment columns, then
    ``profiled_sends``, ``clicked_sends``, ``active_sends`` and
    ``active_rate``. ``os_type`` is trimmed and lower-cased, since the
    snapshots spell one system several ways; a missing value is its own
    segment. The groups are few (weeks times segments), so this is one
    partially aggregated shuffle of small rows.
    """
    labelled = same_day_labels(sends, snapshots, activity, run).where(F.col("snapshot_date").isNotNull())
    keyed = labelled.select(
        F.date_trunc("week", F.col("send_date")).cast("date").alias("week_start"),
        F.lower(F.trim(F.col("os_type"))).alias("os_type"),
        "active_cycle",
        "phone_province",
        "clicked",
        "is_active",
    )
    grouped = keyed.groupBy("week_start", *SEGMENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("profiled_sends"),
        F.sum("clicked").cast("bigint").alias("clicked_sends"),
        F.sum("is_active").cast("bigint").alias("active_sends"),
    )
    return grouped.withColumn("active_rate", (F.col("active_sends") / F.col("profiled_sends")).cast("double"))
