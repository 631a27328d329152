"""Reports over a tree stored as rows: what fills its folders, and which files hold which words."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.sources import tables as tb

LINE_END = re.compile("\r\n|\n|\r")


def folder_sizes(objects: DataFrame) -> DataFrame:
    """Folders, files, bytes and latest file change below every folder and the root (``''``).

    ``objects``: (path, kind, content, modified_at). Entries are first summed per folder that
    holds them; only those sums are handed up to the folders above, and they are combined before
    the shuffle, so neither a deep tree nor a full folder burdens one task. Links count nowhere.
    """
    parent = F.regexp_extract("path", r"(?s)\A(.*)/[^/]*\z", 1)
    is_file = F.col("kind") == "file"
    direct = objects.where("kind IN ('dir', 'file')").groupBy(parent.alias("parent")).agg(
        F.count_if(~is_file).alias("folders"), F.count_if(is_file).alias("files"),
        F.sum(F.when(is_file, F.coalesce(F.octet_length("content"), F.lit(0))).otherwise(0)).alias("bytes"),
        F.max(F.when(is_file, F.col("modified_at"))).alias("last_modified"))
    parts = F.split("parent", "/")
    above = F.array_append(F.transform(
        F.filter(F.sequence(F.lit(1), F.size(parts)), lambda n: F.col("parent") != ""),
        lambda n: F.array_join(F.slice(parts, 1, n), "/")), F.lit(""))
    sums = ["folders", "files", "bytes", "last_modified"]
    listed = objects.where("kind = 'dir'").select("path").union(objects.sparkSession.createDataFrame([("",)], "path string"))
    zero = F.lit(0).cast("long")
    return (
        direct.select(F.explode(above).alias("path"), *sums, F.lit(False).alias("listed"))
        .union(listed.select("path", zero, zero, zero, F.lit(None).cast(objects.schema["modified_at"].dataType), F.lit(True)))
        .groupBy("path").agg(*(F.sum(c).alias(c) for c in sums[:3]), F.max("last_modified").alias("last_modified"), F.max("listed").alias("listed"))
        .where("listed").drop("listed")
    )


@lru_cache(maxsize=1)
def _word() -> re.Pattern:
    """Runs of letters, combining marks and decimal digits, as this Python's Unicode tables class them."""
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        kind = unicodedata.category(chr(code)) if code <= sys.maxunicode else "Cn"
        inside = kind[0] in "LM" or kind == "Nd"
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return re.compile(f"[{''.join(ranges)}]+")


def lowered(text: str) -> str:
    """Lower case letter by letter: no letter depends on its neighbours or becomes two."""
    return text.replace("İ", "i").replace("Σ", "σ").lower()


def words_of(content: bytes) -> list[tuple[str, int, int]]:
    """(word, occurrences, first line) of a text; none if it isn't valid UTF-8."""
    try:
        text = bytes(content).decode()
    except UnicodeDecodeError:
        return []
    count: Counter[str] = Counter()
    first: dict[str, int] = {}
    for number, line in enumerate(LINE_END.split(text), 1):
        found = _word().findall(lowered(unicodedata.normalize("NFC", line)))
        count.update(found)
        for word in found:
            first.setdefault(word, number)
    return [(word, n, first[word]) for word, n in count.items()]


def index_file_words(objects: DataFrame) -> DataFrame:
    """(word, path, occurrences, first_line) for every word of every text file.

    ``objects``: (path, kind, content). Words are compared in composed form (NFC) and lower case.
    Files that aren't valid UTF-8 are left out whole. Each file is counted where it is read, so a
    word that stands in every file is no task's burden.
    """
    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                yield pd.DataFrame([(word, path, n, line) for word, n, line in words_of(content)],
                                   columns=["word", "path", "occurrences", "first_line"])

    files = objects.where("kind = 'file' AND octet_length(content) > 0").select("path", "content")
    return files.mapInPandas(indexed, "word string, path string, occurrences long, first_line long")


def run_folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder sizes of the stored tree."""
    return folder_sizes(tb.read_table(spark, data_dir, tb.FILE_OBJECTS))


def run_index_file_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word index of the stored tree."""
    return index_file_words(tb.read_table(spark, data_dir, tb.FILE_OBJECTS))
