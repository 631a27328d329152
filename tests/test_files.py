"""File inventory and reads on a small hand-built tree with awkward names, links and bytes."""

from __future__ import annotations

import errno
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewell.plans import ingest, requests
from tidewell.sources import files as fs

# Made-up file contents for the test: mixed line ends, an empty file, awkward names,
# deliberately invalid UTF-8 ("bad") and a byte-order mark ("bom").
ENTRIES = {
    "a.txt": b"x\r\ny\rz\n",
    "zero": b"",
    ".dot": b"1",
    "_us": b"1",
    "s p%.txt": b"1",
    "g[1].txt": b"1",
    "bad": bytes([0xFF, 0xFE, 0x61]),
    "bom": bytes([0xEF, 0xBB, 0xBF, 0x68, 0x69]),
}
LINKS = {"ld": "sub", "lf": "a.txt", "lb": "nowhere", "loop": ".", "out": "../.."}
TOP = sorted(list(ENTRIES) + ["sub", "void"] + list(LINKS))


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tree")
    for name, data in ENTRIES.items():
        (root / name).write_bytes(data)
    (root / "sub").mkdir()
    (root / "sub" / "k").write_bytes(b"k")
    (root / "void").mkdir()
    for name, target in LINKS.items():
        os.symlink(target, root / name)
    return str(root)


def _paths(spark, paths):
    return spark.createDataFrame([(p,) for p in paths], "path string")


def test_list_root_and_errors(spark, tree):
    out = fs.list_directories(_paths(spark, ["", "sub", "void", "a.txt", "missing"]), tree).collect()
    top = {r.name: (r.is_directory, r.is_symlink) for r in out if r.parent == "" and r.error is None}
    assert sorted(top) == TOP
    assert top["ld"] == (True, True) and top["loop"] == (True, True)
    assert top["lf"] == (False, True) and top["lb"] == (False, True) and top["out"] == (False, True)
    assert top["void"] == (True, False) and top[".dot"] == (False, False)
    assert [(r.path, r.name) for r in out if r.parent == "sub"] == [("sub/k", "k")]
    assert not [r for r in out if r.parent == "void"]
    errors = {r.parent: r.error for r in out if r.error}
    assert errors == {"a.txt": fs.NOT_A_DIRECTORY, "missing": fs.NOT_FOUND}


def test_walk_matches_os_walk(spark, tree):
    expected = set()
    for here, dirs, files in os.walk(tree, followlinks=False):
        rel = os.path.relpath(here, tree)
        for name in dirs + files:
            expected.add(name if rel == "." else f"{rel}/{name}")
    got = fs.walk_tree(spark, tree).collect()
    assert {r.path for r in got} == expected
    assert len(got) == len(expected)
    assert {r.path: r.depth for r in got}["sub/k"] == 2


def test_walk_following_links_stops_at_loops(spark, tree):
    got = fs.walk_tree(spark, tree, follow_links=True, with_real_path=True).collect()
    paths = {r.path: r for r in got}
    assert "ld/k" in paths and paths["ld/k"].real_path == "sub/k"
    assert not any(p.startswith("loop/") for p in paths)
    assert len(got) == len(TOP) + 2


def test_walk_depth_limited(spark, tree):
    got = fs.walk_tree(spark, tree, max_depth=1).collect()
    assert sorted(r.name for r in got) == TOP and {r.depth for r in got} == {1}


def test_read_binary_and_text(spark, tree):
    asked = ["a.txt", "zero", ".dot", "_us", "s p%.txt", "g[1].txt", "bad", "bom", "sub", "void",
             "ld", "lf", "lb", "loop", "missing", "../x", "/etc/hostname", "out/x", "sub/../a.txt", "./sub//k"]
    binary = {r.path: r for r in fs.read_binary_files(_paths(spark, asked), tree).collect()}
    assert bytes(binary["a.txt"].content) == ENTRIES["a.txt"] and binary["a.txt"].length == 7
    assert bytes(binary["zero"].content) == b"" and binary["zero"].length == 0
    assert bytes(binary["bad"].content) == ENTRIES["bad"] and binary["bad"].error is None
    assert bytes(binary["lf"].content) == ENTRIES["a.txt"]
    assert bytes(binary["sub/../a.txt"].content) == ENTRIES["a.txt"]
    assert bytes(binary["./sub//k"].content) == b"k" and binary["./sub//k"].name == "k"
    errors = {p: r.error for p, r in binary.items() if r.error}
    assert errors == {
        "sub": fs.IS_DIRECTORY, "void": fs.IS_DIRECTORY, "ld": fs.IS_DIRECTORY, "loop": fs.IS_DIRECTORY,
        "lb": fs.NOT_FOUND, "missing": fs.NOT_FOUND,
        "../x": fs.OUTSIDE_ROOT, "/etc/hostname": fs.OUTSIDE_ROOT, "out/x": fs.OUTSIDE_ROOT,
    }
    text = {r.path: r for r in fs.read_text_files(_paths(spark, asked), tree).collect()}
    assert text["a.txt"].text == "x\ny\nz\n"
    assert text["zero"].text == ""
    assert text["bom"].text == "﻿hi"
    assert text["bad"].text is None and text["bad"].error == fs.INVALID_UTF8
    assert text["s p%.txt"].text == "1" and text["g[1].txt"].text == "1"


def test_ingest_tree_loads_every_regular_file(spark, tree, tmp_path):
    out = ingest.ingest_tree(spark, tree, str(tmp_path / "binary"))
    got = {r.path: bytes(r.content) for r in out.collect()}
    assert got == {**ENTRIES, "sub/k": b"k"}
    text = ingest.ingest_tree(spark, tree, str(tmp_path / "text"), as_text=True).collect()
    assert {r.path: r.error for r in text if r.error} == {"bad": fs.INVALID_UTF8}


def test_path_columns(spark):
    df = _paths(spark, ["vol-000", "vol-000/a b/c.txt", "vol-000/x/ "])
    got = {r.path: (r.parent, r.name, r.depth) for r in fs.path_columns(df).collect()}
    assert got == {"vol-000": ("", "vol-000", 1), "vol-000/a b/c.txt": ("vol-000/a b", "c.txt", 3),
                   "vol-000/x/ ": ("vol-000/x", " ", 3)}


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, route string, path string")


def test_request_replay(spark, tree):
    reqs = _requests(spark, [
        (1, "browse-folder", None), (2, "browse-folder", "./sub/"), (3, "browse-folder", "a.txt"),
        (4, "download-file", "lf"), (5, "download-file", "sub"), (6, "download-file", "../a.txt"),
        (7, "preview-file", "a.txt"), (8, "preview-file", "bad"), (9, "browse-folder", "void"),
        (10, "download-file", "a.txt"),
    ])
    resolved = {r.request_id: (r.resolved_path, r.kind, r.error) for r in requests.resolve_request_paths(reqs, tree).collect()}
    assert resolved[1] == ("", "dir", None) and resolved[4] == ("a.txt", "file", None)
    assert resolved[6] == (None, None, fs.OUTSIDE_ROOT)
    browse = requests.browse_requested_folders(reqs, tree).collect()
    assert sorted(r.name for r in browse if r.request_id == 1) == TOP
    assert [r.name for r in browse if r.request_id == 2] == ["k"]
    assert [r.error for r in browse if r.request_id == 3] == [fs.NOT_A_DIRECTORY]
    assert not [r for r in browse if r.request_id == 9]
    down = {r.request_id: r for r in requests.download_requested_files(reqs, tree).collect()}
    assert bytes(down[4].content) == ENTRIES["a.txt"] and down[4].name == "lf"
    assert down[5].error == fs.IS_DIRECTORY and down[6].error == fs.OUTSIDE_ROOT
    prev = {r.request_id: r for r in requests.preview_requested_files(reqs, tree).collect()}
    assert prev[7].text == "x\ny\nz\n" and prev[8].error == fs.INVALID_UTF8
    answers = {r.request_id: (r.status, r.error, r.entries, r.length) for r in requests.answer_path_requests(reqs, tree).collect()}
    assert answers[1] == (200, None, len(TOP), None)
    assert answers[3] == (500, fs.NOT_A_DIRECTORY, None, None)
    assert answers[7] == (200, None, None, 6) and answers[8] == (500, fs.INVALID_UTF8, None, None)
    assert answers[9] == (200, None, 0, None) and answers[10] == (200, None, None, 7)


def _plan_for_small_log(spark, tree, folder, route, replay) -> str:
    """The plan for a stored log of one request: small enough to broadcast what is taken for its size."""
    _requests(spark, [(1, route, "a.txt")]).write.parquet(str(folder / "log"))
    return replay(spark.read.parquet(str(folder / "log")), tree)._jdf.queryExecution().executedPlan().toString()


def test_previewed_texts_are_not_broadcast(spark, tree, tmp_path):
    assert "SortMergeJoin" in _plan_for_small_log(spark, tree, tmp_path, "preview-file", requests.preview_requested_files)


def test_downloaded_contents_are_not_broadcast(spark, tree, tmp_path):
    assert "SortMergeJoin" in _plan_for_small_log(spark, tree, tmp_path, "download-file", requests.download_requested_files)


@pytest.mark.parametrize("follow", [False, True])
def test_walk_is_independent_of_expansion_budget(spark, tree, follow):
    def rows(budget):
        out = fs.walk_tree(spark, tree, follow_links=follow, with_real_path=True, expand_budget=budget)
        return sorted(map(tuple, out.collect()), key=repr)

    whole = rows(fs.EXPAND_BUDGET)
    assert rows(0) == whole and rows(1) == whole and rows(3) == whole


def test_walk_depth_limit_with_local_expansion(spark, tree):
    limited = fs.walk_tree(spark, tree, max_depth=2, follow_links=True).collect()
    assert max(r.depth for r in limited) == 2
    assert "ld/k" in {r.path for r in limited}
    assert fs.walk_tree(spark, tree, max_depth=0).count() == 0


def test_long_link_chains_resolve_and_loops_end(tmp_path):
    (tmp_path / "l45").write_text("x")
    for k in range(45):
        (tmp_path / f"l{k}").symlink_to(f"l{k + 1}")
    (tmp_path / "a").symlink_to("b/x")
    (tmp_path / "b").symlink_to("a")
    (tmp_path / "again").symlink_to("l0")
    resolver = fs.TreeResolver(str(tmp_path))
    assert resolver.resolve("l0") == ("l45", "file", None)
    assert resolver.resolve("again") == ("l45", "file", None)
    assert resolver.resolve("a") == (None, None, fs.NOT_FOUND)


def test_walk_task_keeps_to_its_budget(tmp_path):
    for folder in range(50):
        (tmp_path / f"d{folder}").mkdir()
        for name in range(100):
            (tmp_path / f"d{folder}" / str(name)).touch()
    start = pa.RecordBatch.from_pylist([{"path": "", "real_path": "", "depth": 0, "ancestors": []}])
    rows = pa.Table.from_batches(
        fs._list_folders(iter([start]), str(tmp_path), follow_links=False, carry_walk=True, budget=60)).to_pylist()
    listed = [r for r in rows if r["ancestors"] is None]
    left = {r["path"] for r in rows if r["ancestors"] is not None}
    assert len(listed) <= 50 + 60 + 100
    assert {r["path"] for r in listed if r["is_directory"]} - {r["parent"] for r in listed} == left


def test_few_input_partitions_still_read_in_many_tasks(spark, tree):
    paths = _paths(spark, ["a.txt"] * 3000).coalesce(1)
    tasks = fs.read_binary_files(paths, tree).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_read_failures_are_told_apart(tmp_path, monkeypatch):
    os.mkfifo(tmp_path / "pipe")
    (tmp_path / "file").touch()
    resolver = fs.TreeResolver(str(tmp_path))
    assert resolver.resolve("pipe") == (None, None, fs.UNREADABLE)
    assert resolver.resolve("x" * 300) == (None, None, fs.NOT_FOUND)

    def fail_with(error):
        def fail(path):
            raise error
        monkeypatch.setattr(fs.os, "lstat", fail)

    fail_with(PermissionError())
    assert resolver.resolve("file") == (None, None, fs.UNREADABLE)
    fail_with(OSError(errno.EIO, "passing"))
    with pytest.raises(OSError, match="passing"):
        resolver.resolve("other")


def test_unlistable_folders_are_reported(spark, tree, tmp_path, monkeypatch):
    inventory = fs.walk_tree(spark, tree)
    closed = spark.createDataFrame([("closed", fs.UNREADABLE)], "parent string, error string")
    monkeypatch.setattr(fs, "walk_tree", lambda *args: inventory.unionByName(closed, allowMissingColumns=True))
    rows = ingest.ingest_tree(spark, tree, str(tmp_path / "out")).where("error IS NOT NULL").collect()
    assert [(r.path, r.error, r.content) for r in rows] == [("closed", fs.UNREADABLE, None)]

    monkeypatch.setattr(fs, "list_directories", lambda folders, root: closed.select(
        F.lit("sub").alias("parent"), *(F.lit(None).cast(t).alias(c) for c, t in (
            ("name", "string"), ("is_directory", "boolean"), ("is_symlink", "boolean"))), "error"))
    log = spark.createDataFrame([(1, requests.BROWSE, "sub")], "request_id long, route string, path string")
    assert [r.error for r in requests.browse_requested_folders(log, tree).collect()] == [fs.UNREADABLE]
    (answer,) = requests.answer_path_requests(log, tree).collect()
    assert (answer.status, answer.error, answer.entries) == (500, fs.UNREADABLE, None)


def test_names_that_are_no_utf8_are_listed_and_read(spark, tmp_path):
    # Made-up names: Latin-1 bytes, and one that spells out how such bytes are shown.
    names = {b"caf\xe9": r"caf\xe9", rb"caf\xe9": r"caf\x5cxe9", rb"a\b": r"a\b"}
    folder = os.path.join(os.fsencode(tmp_path), b"d\xfcr")
    os.mkdir(folder)
    for name in names:
        with open(os.path.join(folder, name), "wb") as file:
            file.write(name)
    found = fs.walk_tree(spark, str(tmp_path)).where("not is_directory").select("path")
    read = {r.path: bytes(r.content) for r in fs.read_binary_files(found, str(tmp_path)).collect()}
    assert read == {rf"d\xfcr/{shown}": name for name, shown in names.items()}


def test_lengths_without_contents(spark, tree):
    sizes = fs.read_binary_files(_paths(spark, ["bom", "void", "sub/k"]), tree, with_content=F.col("path") == "sub/k")
    assert {(r.path, r.length, r.content and bytes(r.content), r.error) for r in sizes.collect()} == {
        ("bom", 5, None, None), ("void", None, None, fs.IS_DIRECTORY), ("sub/k", 1, b"k", None)}


def test_roots_must_be_mounted():
    assert fs.TreeResolver("file:///srv").root == "/srv"
    for root in ("hdfs://host/tree", "s3a:/bucket"):
        with pytest.raises(ValueError):
            fs.TreeResolver(root)
