"""Streams: message log, distinct active days and file ingestion, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

from tidewell.streaming import activity as act_stream
from tidewell.streaming import files as file_stream
from tidewell.streaming import messages as msg_stream


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_message_field_cases(spark):
    # Made-up posted bodies covering the odd shapes a message route receives.
    lines = [
        '{"message":"hi"}', "{}", '{"message":"hi"}', '{"message": null}', '{"other": 1}',
        '{"message":"a\\nb \\u00e9", "x": 2}', "not json", "[1, 2]", '"bare"', "",
        '{"message":"  Padded  "}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r.message for r in msg_stream.messages(df).collect()]
    assert got == ["hi", "", "hi", "", "", "a\nb é", "", "", "", "", "  Padded  "]


def test_message_log_restarts_exactly_once(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    _write(f"{src}/batch_no=1/part.txt", '{"message":"hi"}\n{}\n{"message":"hi"}\n')
    _run(msg_stream.start_message_log(spark, src, table, ckpt))
    assert sorted(r.message for r in spark.read.parquet(table).collect()) == ["", "hi", "hi"]
    _run(msg_stream.start_message_log(spark, src, table, ckpt))
    assert spark.read.parquet(table).count() == 3
    _write(f"{src}/batch_no=2/part.txt", '{"message":"new"}\n')
    _run(msg_stream.start_message_log(spark, src, table, ckpt))
    assert sorted(r.message for r in spark.read.parquet(table).collect()) == ["", "hi", "hi", "new"]


def test_distinct_days_stream_ignores_batching(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    day = dt.date(2024, 3, 1)
    rows = [(1, day, "ios", None), (1, day, "web", None), (None, day, None, None), (2, day, "ios", None)]
    later = [(1, day, "ios", None), (None, day, "web", None), (2, day + dt.timedelta(days=1), "ios", None)]
    schema = act_stream.ACTIVITY_SCHEMA
    spark.createDataFrame(rows, schema).write.parquet(f"{src}/r0")
    _run(act_stream.start_distinct_active_days(spark, src, table, ckpt))
    spark.createDataFrame(later, schema).write.parquet(f"{src}/r1")
    _run(act_stream.start_distinct_active_days(spark, src, table, ckpt))
    _run(act_stream.start_distinct_active_days(spark, src, table, ckpt))
    got = sorted(((r.user_id or 0), r.active_date) for r in spark.read.parquet(table).collect())
    assert got == [(0, day), (1, day), (2, day), (2, day + dt.timedelta(days=1))]


def test_file_ingest_stream_once_per_file(spark, tmp_path):
    root, manifest, table, ckpt = (str(tmp_path / n) for n in ("root", "manifest", "table", "ckpt"))
    _write(f"{root}/a/.hidden", "h")
    _write(f"{root}/a/empty", "")
    os.symlink("a", f"{root}/link")
    assert file_stream.announce_new_files(spark, root, manifest) == 2
    _run(file_stream.start_file_ingest(spark, manifest, root, table, ckpt))
    _write(f"{root}/b/_new", "n")
    assert file_stream.announce_new_files(spark, root, manifest) == 1
    assert file_stream.announce_new_files(spark, root, manifest) == 0
    _run(file_stream.start_file_ingest(spark, manifest, root, table, ckpt))
    _run(file_stream.start_file_ingest(spark, manifest, root, table, ckpt))
    got = {r.path: bytes(r.content) for r in spark.read.parquet(table).collect()}
    assert got == {"a/.hidden": b"h", "a/empty": b"", "b/_new": b"n"}
    assert spark.read.parquet(table).count() == 3


def test_message_lines_old_files_and_strict_json(spark, tmp_path):
    """Lines made up for the test: a file far older than the rest, a raw CR, text behind an object."""
    source, table = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    (source / "new.json").write_bytes(b'{"message":"a"} trailing\n{"message":"b"}\n{\'message\':\'c\'}\n{"message":"d"}\r{"x":1}\n')
    msg_stream.start_message_log(spark, str(source), table, str(tmp_path / "ckpt")).awaitTermination()
    (source / "old.json").write_bytes(b'{"message":"late"}\n')
    os.utime(source / "old.json", (1_000_000_000, 1_000_000_000))
    msg_stream.start_message_log(spark, str(source), table, str(tmp_path / "ckpt")).awaitTermination()
    assert sorted(r.message for r in spark.read.parquet(table).collect()) == ["", "", "", "b", "late"]
