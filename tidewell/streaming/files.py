"""Ingest files as they appear in a watched tree, each exactly once, across restarts.

Spark's own file sources skip hidden names (leading ``.`` or ``_``) and
empty files, so they cannot watch a served tree as it is. Ingestion is
split in two:

1. :func:`announce_new_files` inventories the tree with the distributed
   walk (links not followed), keeps regular files not announced before
   (an anti-join against earlier announcements) and appends them as one
   small Parquet manifest to a manifest folder. Running it again with no
   new files announces nothing.
2. :func:`start_file_ingest` streams the manifest folder with Spark's file
   source, reads each announced file's bytes on executors and appends
   ``path, length, content`` to a Parquet table. File source plus file
   sink with a checkpoint give exactly-once output across restarts.

Any other notifier that writes manifests with the same columns can feed
the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tidewell.plans.ingest import regular_files
from tidewell.sources import files as fs
from tidewell.streaming import ANY_AGE

MANIFEST_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


def _announced(spark: SparkSession, manifest_dir: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_dir)
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def announce_new_files(spark: SparkSession, root: str, manifest_dir: str) -> int:
    """Append the regular files of ``root`` not yet announced; returns how many."""
    current = regular_files(fs.walk_tree(spark, root)).select("path")
    new = current.join(_announced(spark, manifest_dir), "path", "left_anti").checkpoint()
    n = new.count()
    if n:
        # Each manifest file becomes one read task of the stream; deal the paths out evenly,
        # since the walk leaves a large folder's files in one partition.
        spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
        new.repartition(min(spread, n)).write.mode("append").parquet(manifest_dir)
    return n


def ingested_files(manifest: DataFrame, root: str) -> DataFrame:
    """``path, length, content`` of announced files, read on executors.

    A file removed since gives no row; one that may not be read has null length and content.
    """
    data = fs.read_binary_files(manifest.select("path"), root)
    return data.where(F.col("error").isNull() | (F.col("error") == fs.UNREADABLE)).select("path", "length", "content")


def start_file_ingest(
    spark: SparkSession,
    manifest_dir: str,
    root: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream announced files into an append-only ``path, length, content`` table."""
    manifest = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFileAge", ANY_AGE).parquet(manifest_dir)
    writer = (
        ingested_files(manifest, root)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)
