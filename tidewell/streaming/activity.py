"""Maintain the distinct user-days of activity as activity records stream in.

Streaming deduplication keeps one state entry per (user, day) seen, so a
pair seen again, in the same or a later micro-batch, adds nothing, and
the output table is independent of the batching. The state is keyed by
(user, day) and spread over the shuffle partitions; sessions built by
:func:`tidewell.session.build_session` keep it in RocksDB, so it can
outgrow executor memory. Output goes to an append-only Parquet table;
the checkpoint makes restarts lose or repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewell.streaming import ANY_AGE

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("active_date", T.DateType()),
    T.StructField("platform", T.StringType()),
    T.StructField("first_seen_at", T.TimestampNTZType()),
])


def distinct_days_stream(activity: DataFrame, key: str = "user_id", date: str = "active_date") -> DataFrame:
    """Streaming distinct (user, day); a null user is one value."""
    return activity.select(key, date).dropDuplicates([key, date])


def start_distinct_active_days(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    schema: T.StructType = ACTIVITY_SCHEMA,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet activity files from ``source_dir`` into the distinct-days table."""
    activity = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true").parquet(source_dir)
    writer = (
        distinct_days_stream(activity)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)
