"""The file table over several runs on a real tree, and entries that are hard to name or to read."""

from __future__ import annotations

import os

from tidewell.plans import file_table, ingest
from tidewell.sources import files as fs


def write(root, files: dict[str, bytes], when: int) -> None:
    for path, content in files.items():  # contents made up for the test
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(content)
        os.utime(target, (when, when))


def table_rows(spark, table) -> dict:
    return {r.path: (r.length, bytes(r.content), r.loaded_run) for r in file_table.read_file_table(spark, table).collect()}


def folder_files(folder) -> set:
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files}


def test_runs_load_only_what_changed(spark, tmp_path, monkeypatch):
    root, table = str(tmp_path / "tree"), str(tmp_path / "table")
    write(root, {"a/.hidden": b"1", "a/same": b"same", "b/empty": b"", "b/edited": b"old", "gone": b"x", "touched": b"t"}, 1_000)
    os.symlink("a", f"{root}/link")
    assert file_table.read_file_table(spark, table).count() == 0
    assert file_table.refresh_file_table(spark, root, table) == 1
    assert len(table_rows(spark, table)) == 6
    write(root, {"b/edited": b"new", "c/d/added": b"2", "touched": b"t"}, 2_000)
    os.remove(f"{root}/gone")

    asked = []
    read = fs.read_binary_files
    monkeypatch.setattr(fs, "read_binary_files", lambda paths, *rest: asked.append(sorted(r.path for r in paths.collect())) or read(paths, *rest))
    assert file_table.refresh_file_table(spark, root, table) == 2
    expected = {"a/.hidden": (1, b"1", 1), "a/same": (4, b"same", 1), "b/empty": (0, b"", 1),
                "b/edited": (3, b"new", 2), "c/d/added": (1, b"2", 2), "touched": (1, b"t", 2)}
    assert asked == [["b/edited", "c/d/added", "touched"]]
    assert table_rows(spark, table) == expected
    before = folder_files(table)
    assert file_table.refresh_file_table(spark, root, table) is None
    assert len(asked) == 1 and folder_files(table) == before and table_rows(spark, table) == expected
    write(root, {"gone": b"back"}, 3_000)  # a path may come back
    assert file_table.refresh_file_table(spark, root, table) == 3
    assert table_rows(spark, table) == expected | {"gone": (4, b"back", 3)}


def test_an_unlisted_folder_loses_no_files(spark, tmp_path, monkeypatch):
    root, table = str(tmp_path / "tree"), str(tmp_path / "table")
    write(root, {"a/b/one": b"1", "ab/two": b"2", "three": b"3"}, 1_000)
    file_table.refresh_file_table(spark, root, table)
    walked = fs.walk_tree(spark, root)
    locked = walked.where("path NOT LIKE 'a/%' AND path NOT LIKE 'ab/%' AND path != 'three'").unionByName(
        spark.createDataFrame([("a", "unreadable")], "parent string, error string"), allowMissingColumns=True)
    monkeypatch.setattr(fs, "walk_tree", lambda *_: locked)
    assert file_table.refresh_file_table(spark, root, table) == 2
    assert table_rows(spark, table) == {"a/b/one": (1, b"1", 1)}


def test_entries_without_utf8_names_and_unreadable_ones(spark, tmp_path):
    root = os.fsencode(str(tmp_path))
    os.makedirs(root + b"/caf\xe9")
    with open(root + b"/caf\xe9/\\xe9", "wb") as f:
        f.write(b"data")
    os.symlink(b"caf\xe9", root + b"/\xff")
    os.mkfifo(root + b"/pipe")  # exists, but is no file to read
    entries = ingest.ingest_entries(spark, str(tmp_path))
    rows = {bytes.fromhex(r.path_hex): r for r in entries.collect()}
    assert {p: (r.kind, r.length, r.content and bytes(r.content), r.error) for p, r in rows.items()} == {
        b"caf\xe9": ("dir", None, None, None), b"caf\xe9/\\xe9": ("file", 4, b"data", None),
        b"\xff": ("symlink", None, None, None), b"pipe": ("file", None, None, "unreadable")}
    again = fs.read_binary_files(entries.where("kind = 'file' AND error IS NULL").select("path"), str(tmp_path)).collect()
    assert [bytes(r.content) for r in again] == [b"data"]
