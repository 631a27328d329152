"""Properties and plan shape: shuffle keys, partition independence, pushdown, tables and models."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidewell.operators.ordering import shuffle_rows
from tidewell.plans import campaign_jobs as cj
from tidewell.plans import models
from tidewell.sources import tables as tb


def _sends(spark, folder):
    return tb.read_table(spark, folder, tb.SMS_SENDS)


def test_seeded_shuffle_is_a_repeatable_sorted_permutation(spark, oracle_dir):
    sends = _sends(spark, oracle_dir)
    first = shuffle_rows(sends, 42, ["message_id"]).collect()
    keys = [r.rand_index for r in first]
    assert keys == sorted(keys) and all(0.0 <= k < 1.0 for k in keys)
    assert sorted(tuple(r)[:-1] for r in first) == sorted(tuple(r) for r in sends.collect())
    again = shuffle_rows(sends.repartition(5), 42, ["message_id"]).collect()
    assert [r.message_id for r in again] == [r.message_id for r in first]


def test_unseeded_shuffle_is_uniform(spark, oracle_dir):
    out = cj.run_shuffle_rows_unseeded(spark, oracle_dir)
    keys = [r.rand_index for r in out.select("rand_index").collect()]
    assert keys == sorted(keys)
    n = len(keys)
    assert n == _sends(spark, oracle_dir).count()
    tol = 4 * math.sqrt(0.09 / n)
    for k in range(10):
        share = sum(1 for x in keys if k / 10 <= x < (k + 1) / 10) / n
        assert abs(share - 0.1) <= tol


def test_results_ignore_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([
                sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
                for job in (cj.run_same_day_response, cj.run_forward_response)
            ])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and all(results[0])


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_flagship_plan_shape(spark, small_dir):
    plan = _plan(cj.run_same_day_response(spark, small_dir))
    assert plan.count("Window [") == 1
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    sends_scan = [line for line in plan.splitlines() if "sms_sends.parquet" in line]
    assert sends_scan
    scan = sends_scan[0]
    assert "StringContains(template_id,winback)" in scan
    assert "GreaterThanOrEqual(send_date,2024-03-01)" in scan
    assert "LessThanOrEqual(send_date,2024-04-30)" in scan
    assert "message_text" not in scan.split("ReadSchema:")[1]


def test_forward_plan_has_no_nested_loop(spark, small_dir):
    plan = _plan(cj.run_forward_response(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Window [" in plan


def test_create_and_append_casts_text(spark, tmp_path):
    rows = spark.createDataFrame(
        [("41", "2024-03-01"), (None, "2024-03-02"), ("41", "2024-03-01")], "user_id string, active_date string"
    )
    out = tb.create_and_append(spark, rows, "activity_cast_test", "user_id BIGINT, active_date DATE", str(tmp_path / "t"))
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [("user_id", "bigint"), ("active_date", "date")]
    got = sorted(((r.user_id or 0), r.active_date) for r in out.collect())
    assert got == [(0, dt.date(2024, 3, 2)), (41, dt.date(2024, 3, 1)), (41, dt.date(2024, 3, 1))]


def test_refresh_replaces_only_rerun_dates(spark, small_dir, tmp_path):
    path = str(tmp_path / "responses")
    first = cj.DEFAULT_RUN.with_period(dt.date(2024, 3, 10), dt.date(2024, 4, 5))
    second = cj.DEFAULT_RUN.with_period(dt.date(2024, 3, 25), dt.date(2024, 4, 25))
    cj.refresh_same_day_response(spark, small_dir, path, first)
    cj.refresh_same_day_response(spark, small_dir, path, second)
    table = sorted(tuple(r) for r in cj.read_response_table(spark, path).collect())
    whole = sorted(tuple(r) for r in cj.run_same_day_response(spark, small_dir).collect())
    assert table == whole
    cj.refresh_same_day_response(spark, small_dir, path, first)
    assert sorted(tuple(r) for r in cj.read_response_table(spark, path).collect()) == table
    assert sorted(os.path.basename(p) for p in os.listdir(path) if p.startswith("send_date="))


def test_refresh_empties_dates_whose_sends_are_withdrawn(spark, small_dir, tmp_path):
    path, inputs, withdrawn = str(tmp_path / "responses"), tmp_path / "inputs", dt.date(2024, 3, 20)
    inputs.mkdir()
    for name in ("user_snapshots", "user_activity"):
        os.symlink(f"{small_dir}/{name}.parquet", inputs / f"{name}.parquet")
    spark.read.parquet(f"{small_dir}/sms_sends.parquet").where(F.col("send_date") != withdrawn).write.parquet(
        str(inputs / "sms_sends.parquet"))
    cj.refresh_same_day_response(spark, small_dir, path, cj.DEFAULT_RUN)
    before = cj.read_response_table(spark, path).groupBy("send_date").count().collect()
    cj.refresh_same_day_response(
        spark, str(inputs), path, cj.DEFAULT_RUN.with_period(dt.date(2024, 3, 19), dt.date(2024, 3, 21)))
    after = cj.read_response_table(spark, path).groupBy("send_date").count().collect()
    assert set(before) - set(after) == {r for r in before if r.send_date == withdrawn} != set()


@pytest.mark.parametrize("job,label", [
    (models.train_same_day_model, "is_active"),
    (models.train_forward_model, "is_active_within"),
])
def test_models_rank_held_out_sends(spark, oracle_dir, job, label):
    scored = job(spark, oracle_dir)
    assert scored.columns == ["message_id", "send_date", "rand_index", label, "score"]
    assert scored.where((F.col("rand_index") < 0.8) | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=label).evaluate(
        scored.withColumn(label, F.col(label).cast("double"))
    )
    assert auc >= 0.65


def test_padded_scan_equals_unpruned_frames(spark, oracle_dir):
    from tidewell.functions.flags import flag_positive
    from tidewell.operators import windows
    from tidewell.plans import campaign as cp

    sends = _sends(spark, oracle_dir)
    run = cj.DEFAULT_RUN
    padded = cp.campaign_send_features(sends, run)
    everything = windows.rolling_counts(
        sends.where(F.col("template_id").contains(run.pattern)).withColumn("clicked", flag_positive("click_count"))
    ).where(F.col("send_date").between(run.start, run.end))
    cols = ["message_id", "trailing_sends", "trailing_clicks", "surrounding_sends", "surrounding_clicks"]
    assert sorted(map(tuple, padded.select(cols).collect()), key=repr) == sorted(
        map(tuple, everything.select(cols).collect()), key=repr
    )


def test_results_ignore_session_time_zone(spark, small_dir):
    jobs = [cj.run_day_epoch_seconds, cj.run_stale_output_dates, cj.run_same_day_labels]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        away = [sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    home = [sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs]
    assert away == home


def test_null_spreading_keys_reach_the_shuffle(spark, small_dir):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = _plan(cj.run_same_day_labels(spark, small_dir))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    left_outer = [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftOuter" in line]
    assert len(left_outer) == 2
    assert all("[_lkey0" in line for line in left_outer)
    assert "hashpartitioning(_lkey0" in plan


def test_forward_plan_runs_no_python(spark, small_dir):
    plan = _plan(cj.run_forward_response(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "PythonUDF"):
        assert bad not in plan


def test_labels_scan_the_sends_once(spark, small_dir):
    plan = _plan(cj.run_same_day_labels(spark, small_dir))
    assert "Window" not in plan
    assert plan.count("FileScan parquet") == 3  # sends, snapshots, activity
