"""The word index against a plain count per letter, and jobs on small made-up trees."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from itertools import groupby

from tidewell.plans import file_reports
from tidewell.sources.tables import FILE_OBJECTS, read_table


def plain_words(content: bytes) -> dict[str, tuple[int, int]]:
    """Letter by letter; the words of a text with their number and first line."""
    try:
        text = unicodedata.normalize("NFC", content.decode())
    except UnicodeDecodeError:
        return {}
    found: dict[str, tuple[int, int]] = {}
    for number, line in enumerate(text.replace("\r\n", "\n").replace("\r", "\n").split("\n"), 1):
        letters = ("i" if c == "İ" else c.lower() for c in line)
        for inside, run in groupby(letters, lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"):
            if inside:
                word = "".join(run)
                n, first = found.get(word, (0, number))
                found[word] = n + 1, first
    return found


def test_word_index_matches_a_plain_count(spark, data_root):
    for folder in ("odd", "sf0.01"):
        objects = read_table(spark, os.path.join(data_root, folder), FILE_OBJECTS)
        expected = {(word, r.path): v for r in objects.where("kind = 'file' AND content IS NOT NULL").collect()
                    for word, v in plain_words(bytes(r.content)).items()}
        got = file_reports.index_file_words(objects).collect()
        assert len(got) == len(expected)
        assert {(r.word, r.path): (r.occurrences, r.first_line) for r in got} == expected


def test_word_index_of_awkward_texts(spark):
    texts = {  # contents made up for the test
        "a": "﻿Café CAFÉ\r\nx_1 ΟΔΟΣ\rİ", "b": b"bad \xff", "c": "", "d": None, "e": "²½ ٣ क्षि\n\n३"}
    rows = [(p, "file", t if isinstance(t, bytes) or t is None else t.encode()) for p, t in texts.items()]
    got = file_reports.index_file_words(spark.createDataFrame(rows, "path string, kind string, content binary")).collect()
    assert sorted((r.path, r.word, r.occurrences, r.first_line) for r in got) == sorted([
        ("a", "café", 2, 1), ("a", "x", 1, 2), ("a", "1", 1, 2), ("a", "οδοσ", 1, 2), ("a", "i", 1, 3),
        ("e", "٣", 1, 1), ("e", "क्षि", 1, 1), ("e", "३", 1, 3)])


def test_folder_sizes_of_a_small_tree(spark):
    day = dt.datetime(2024, 1, 2)
    rows = [("a", "dir", None, day), ("a%", "dir", None, day), ("a/b", "dir", None, day), ("a/b/f", "file", b"123", day),
            ("a/g", "file", None, day + dt.timedelta(1)), ("a%/l", "symlink", None, day), ("h", "file", b"1", day)]
    objects = spark.createDataFrame(rows, "path string, kind string, content binary, modified_at timestamp_ntz")
    got = {r.path: tuple(r)[1:] for r in file_reports.folder_sizes(objects).collect()}
    assert got == {"": (3, 3, 4, day + dt.timedelta(1)), "a": (1, 2, 3, day + dt.timedelta(1)),
                   "a/b": (0, 1, 3, day), "a%": (0, 0, 0, None)}
    assert [tuple(r) for r in file_reports.folder_sizes(objects.limit(0)).collect()] == [("", 0, 0, 0, None)]
