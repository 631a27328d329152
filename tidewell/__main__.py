"""Command line: run one job and write its result as Parquet.

Campaign jobs read ``<data>/<table>.parquet``; file jobs read a served root::

    python -m tidewell same_day_response --data /data/campaign --out /data/out/sdr \\
        --start 2024-03-10 --end 2024-04-25 --pattern winback
    python -m tidewell refresh_same_day_response --data /data/campaign --out /data/tables/responses \\
        --start 2024-04-20 --end 2024-04-25
    python -m tidewell walk_tree --root /mnt/share --out /data/out/inventory

Under ``spark-submit`` the cluster's settings apply; the session adds the
job settings of :func:`tidewell.session.build_session`.
"""

from __future__ import annotations

import argparse
import datetime as dt

from tidewell.plans import campaign as cp
from tidewell.plans import campaign_jobs as cj
from tidewell.plans import ingest, models
from tidewell.session import build_session
from tidewell.sources import files as fs

CAMPAIGN_JOBS = {
    "campaign_send_features": cj.run_campaign_send_features,
    "eligible_lagged_profiles": cj.run_eligible_lagged_profiles,
    "same_day_response": cj.run_same_day_response,
    "forward_response": cj.run_forward_response,
    "same_day_labels": cj.run_same_day_labels,
    "forward_labels": cj.run_forward_labels,
    "daily_response_summary": cj.run_daily_response_summary,
    "segment_response_rates": cj.run_segment_response_rates,
    "train_same_day_model": models.train_same_day_model,
    "train_forward_model": models.train_forward_model,
}
RECENT_JOBS = {
    "recent_same_day_response": cj.run_recent_same_day_response,
    "recent_forward_response": cj.run_recent_forward_response,
}
OTHER_JOBS = ["refresh_same_day_response", "backfill_late_sends", "stale_output_dates", "walk_tree", "ingest_tree"]


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m tidewell", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=sorted([*CAMPAIGN_JOBS, *RECENT_JOBS, *OTHER_JOBS]))
    p.add_argument("--out", required=True, help="output path (a table folder for the refresh job)")
    p.add_argument("--mode", default="errorifexists", help="write mode for plain outputs")
    p.add_argument("--data", help="folder holding the campaign tables as <name>.parquet")
    p.add_argument("--start", type=_date, default=cj.DEFAULT_START)
    p.add_argument("--end", type=_date, default=cj.DEFAULT_END)
    p.add_argument("--pattern", default="winback", help="case-sensitive template substring")
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--activity-end", type=_date, help="read activity up to this date (forward labels)")
    p.add_argument("--as-of", type=_date, help="run date of the recent_* jobs (default today)")
    p.add_argument("--loaded-since", type=dt.datetime.fromisoformat, help="late-send cutoff (stale_output_dates, backfill_late_sends)")
    p.add_argument("--root", help="served root of the file jobs")
    p.add_argument("--follow-links", action="store_true")
    p.add_argument("--max-depth", type=int)
    p.add_argument("--text", action="store_true", help="ingest_tree: store text instead of bytes")
    args = p.parse_args(argv)
    if args.job == "backfill_late_sends" and args.loaded_since is None:
        p.error("backfill_late_sends needs --loaded-since")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name=f"tidewell-{args.job}")
    run = cp.CampaignRun(
        start=args.start, end=args.end, pattern=args.pattern, seed=args.seed, activity_end=args.activity_end
    )
    if args.job in CAMPAIGN_JOBS:
        df = CAMPAIGN_JOBS[args.job](spark, args.data, run)
    elif args.job in RECENT_JOBS:
        df = RECENT_JOBS[args.job](spark, args.data, as_of=args.as_of, run=run)
    elif args.job == "stale_output_dates":
        cutoff = {"loaded_since": args.loaded_since} if args.loaded_since else {}
        df = cj.run_stale_output_dates(spark, args.data, run, **cutoff)
    elif args.job == "walk_tree":
        df = fs.walk_tree(spark, args.root, max_depth=args.max_depth, follow_links=args.follow_links)
    elif args.job == "backfill_late_sends":
        cj.backfill_late_sends(spark, args.data, args.out, run, args.loaded_since)
        return
    elif args.job == "ingest_tree":
        ingest.ingest_tree(spark, args.root, args.out, as_text=args.text)
        return
    else:
        cj.refresh_same_day_response(spark, args.data, args.out, run)
        return
    df.write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
