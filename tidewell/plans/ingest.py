"""Loading every regular file of a directory tree into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.sources import files as fs


def regular_files(inventory: DataFrame) -> DataFrame:
    """Inventory rows that are plain files: neither folders nor links."""
    return inventory.where(~F.col("is_directory") & ~F.col("is_symlink") & F.col("error").isNull())


def ingest_tree(spark: SparkSession, root: str, output_path: str, as_text: bool = False) -> DataFrame:
    """Inventory ``root`` without following links, read every regular file and write a table.

    Hidden and empty files are included. Rows are ``path, name, length,
    content, error`` (``text`` instead of ``content`` with ``as_text``;
    files that are not valid UTF-8 then carry ``invalid_utf8``). A folder
    that cannot be listed gives one row with its path and error. The
    table is written as Parquet to ``output_path`` and read back.
    """
    inventory = fs.walk_tree(spark, root)
    paths = regular_files(inventory).select("path")
    data = fs.read_text_files(paths, root) if as_text else fs.read_binary_files(paths, root)
    unlisted = inventory.where(F.col("error").isNotNull()).select(F.col("parent").alias("path"), "error")
    data = data.unionByName(unlisted, allowMissingColumns=True)
    data.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def ingest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry below ``root``, links not entered: ``path_hex, path, kind, length, content, error``.

    ``path_hex`` holds the exact bytes of the path, also where they are no UTF-8; ``path`` is a
    readable form that the read functions take and that no other entry shares. Folders and links
    have neither length nor content. What exists but can't be read keeps its row, with an error.
    A root that can't be listed is one row with an empty path.
    """
    inventory = fs.walk_tree(spark, root)
    unlisted = inventory.where(F.col("error").isNotNull()).select(F.col("parent").alias("path"), "error")
    listed = inventory.where(F.col("error").isNull())
    files = fs.read_binary_files(regular_files(listed).select("path"), root).select(
        "path", F.lit("file").alias("kind"), "length", "content", "error")
    kind = F.when(F.col("is_symlink"), "symlink").otherwise("dir")
    others = listed.where("is_symlink OR is_directory").select("path", kind.alias("kind")).join(unlisted, "path", "left").select(
        "path", "kind", F.lit(None).cast("long").alias("length"), F.lit(None).cast("binary").alias("content"), "error")
    top = unlisted.where("path = ''").select(
        "path", F.lit("dir"), F.lit(None).cast("long"), F.lit(None).cast("binary"), "error")
    return files.union(others).union(top).select(
        F.hex(fs.path_bytes(F.col("path"))).alias("path_hex"), "path", "kind", "length", "content", "error")
