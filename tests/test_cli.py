"""The command-line runner writes each job's result where it is told to."""

from __future__ import annotations

from tidewell.__main__ import main
from tidewell.plans import campaign_jobs as cj


def test_campaign_job_and_refresh(spark, small_dir, tmp_path):
    out = str(tmp_path / "sdr")
    main(["same_day_response", "--data", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(
        map(tuple, cj.run_same_day_response(spark, small_dir).collect()), key=repr
    )
    table = str(tmp_path / "table")
    main(["refresh_same_day_response", "--data", small_dir, "--out", table])
    main(["backfill_late_sends", "--data", small_dir, "--out", table, "--loaded-since", "2024-04-26"])
    assert cj.read_response_table(spark, table).count() == written.count()


def test_walk_job(spark, tmp_path):
    root = tmp_path / "root"
    (root / "a").mkdir(parents=True)
    (root / "a" / "f.txt").write_text("x")
    out = str(tmp_path / "inventory")
    main(["walk_tree", "--root", str(root), "--out", out])
    assert sorted(r.path for r in spark.read.parquet(out).collect()) == ["a", "a/f.txt"]
