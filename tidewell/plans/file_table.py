"""A table of a tree's file contents that is kept current by loading only what changed.

The table is a folder with three parts, to which every run only adds:

* ``contents/<load>``: path, length and bytes of the files one run loaded;
* ``listing/<load>``: what told the run how these files looked (size, modification time), and
  which earlier rows no longer hold because their file changed or went;
* ``loads``: one row for each finished run. Parts of a run that failed are named by none, so
  readers never see them.

A run compares the tree's inventory with the listings, so unchanged files are neither read from
the tree nor written again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.plans.ingest import regular_files
from tidewell.session import shared_root
from tidewell.sources import files as fs

CONTENTS = "path string, length long, content binary, error string"
LISTING = "path string, length long, modified_ns long, loaded_run int, gone boolean"
LOADS = "loaded_run int, folder string"


def _loads(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """(run, folder) of the finished runs: a row for each, so few enough for one machine."""
    try:
        return sorted((r.loaded_run, r.folder) for r in spark.read.schema(LOADS).parquet(f"{table}/loads").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _valid_rows(spark: SparkSession, table: str, loads: list[tuple[int, str]]) -> DataFrame:
    """(path, length, modified_ns, loaded_run) of the files in the table."""
    if not loads:
        return spark.createDataFrame([], LISTING).drop("gone")
    rows = spark.read.schema(LISTING).parquet(*(f"{table}/listing/{folder}" for _, folder in loads))
    return rows.groupBy("path", "loaded_run").agg(
        F.max("length").alias("length"), F.max("modified_ns").alias("modified_ns"), F.max("gone").alias("gone")
    ).where("NOT gone").select("path", "length", "modified_ns", "loaded_run")


def _below(folders: DataFrame, paths: DataFrame) -> DataFrame:
    """Those of ``paths`` that lie below one of ``folders``, at any depth."""
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return paths.select("path", F.explode(above).alias("folder")).join(
        folders.select(F.col("parent").alias("folder")), "folder", "left_semi").select("path").distinct()


def refresh_file_table(spark: SparkSession, root: str, table: str) -> int | None:
    """Bring ``table`` up to date with the regular files below ``root``; the run's number, or None.

    Files that are new or differ in size or modification time are read; those that went leave the
    table. Without a change nothing is written and there is no new run. What can't be read stays
    as it was last loaded and is tried again next time, as do the files of an unreadable folder.
    """
    shared_root(spark)
    loads = _loads(spark, table)
    run, folder = (loads[-1][0] if loads else 0) + 1, uuid.uuid4().hex
    inventory = fs.walk_tree(spark, root)
    seen = fs.stat_files(regular_files(inventory).select("path"), root)
    known = _valid_rows(spark, table, loads).withColumnsRenamed({"length": "old_length", "modified_ns": "old_modified_ns"})
    same = (F.col("length") == F.col("old_length")) & (F.col("modified_ns") == F.col("old_modified_ns"))
    compared = seen.withColumn("seen", F.lit(True)).join(known, "path", "full").where(
        F.col("seen").isNull() | F.col("loaded_run").isNull() | F.coalesce(~same, F.lit(False))).checkpoint()
    if compared.isEmpty():
        return None
    to_read = compared.where("seen AND error IS NULL")
    fs.read_binary_files(to_read.select("path"), root).select("path", "length", "content", "error").write.parquet(f"{table}/contents/{folder}")
    read = spark.read.schema(CONTENTS).parquet(f"{table}/contents/{folder}").where("error IS NULL").select("path")
    loaded = to_read.join(read, "path", "left_semi")
    vanished = compared.where("seen IS NULL OR error = 'not_found'").where("loaded_run IS NOT NULL")
    unlisted = inventory.where(F.col("error").isNotNull())
    went = vanished.join(_below(unlisted, vanished), "path", "left_anti")
    replaced = loaded.where("loaded_run IS NOT NULL").select("path", "loaded_run").union(went.select("path", "loaded_run"))
    changes = loaded.select("path", "length", "modified_ns", F.lit(run).alias("loaded_run"), F.lit(False).alias("gone")).union(
        replaced.select("path", F.lit(None).cast("long"), F.lit(None).cast("long"), "loaded_run", F.lit(True))).checkpoint()
    if changes.isEmpty():  # only files that can't be read differ
        return None
    changes.write.parquet(f"{table}/listing/{folder}")
    spark.createDataFrame([(run, folder)], LOADS).coalesce(1).write.mode("append").parquet(f"{table}/loads")
    return run


def read_file_table(spark: SparkSession, table: str) -> DataFrame:
    """(path, length, content, loaded_run) of every file; ``loaded_run`` is the run that last read it."""
    loads = _loads(spark, table)
    contents = spark.createDataFrame([], f"{CONTENTS}, loaded_run int")
    for run, folder in loads:
        contents = contents.union(spark.read.schema(CONTENTS).parquet(f"{table}/contents/{folder}").withColumn("loaded_run", F.lit(run)))
    # Few rows have gone compared with those that stay: name those, so that contents need not move.
    gone = spark.createDataFrame([], LISTING) if not loads else spark.read.schema(LISTING).parquet(
        *(f"{table}/listing/{folder}" for _, folder in loads))
    return contents.where("error IS NULL").join(
        gone.where("gone").select("path", "loaded_run"), ["path", "loaded_run"], "left_anti").select(
        "path", "length", "content", "loaded_run")
