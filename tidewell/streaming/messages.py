"""Append every posted message to a table, from a folder of JSON-lines files.

Each line is one posted body. The stored ``message`` is the body's
``message`` field as a string with JSON escapes decoded; a missing or
null field, a line that is not a JSON object (malformed, an array, a bare
string) and an empty line all give ``''``, so every line yields exactly
one row. Extra fields are ignored and repeats kept.

The stream uses Spark's file source and the Parquet file sink with a
checkpoint, which together give exactly-once output: a restart from the
checkpoint skips files already committed, and a new file adds only its
own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.streaming import ANY_AGE


def message_field(body: str | Column = "value") -> Column:
    """The ``message`` string of a JSON object line, or ``''``.

    The whole line must be one strict JSON value: text behind the object, single quotes or a
    field given twice make it invalid.
    """
    col = F.col(body) if isinstance(body, str) else body
    parsed = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    single = parsed.isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.coalesce(F.when(single, F.get_json_object(col, "$.message")), F.lit(""))


def messages(lines: DataFrame, body: str = "value") -> DataFrame:
    """One ``message`` row per line."""
    return lines.select(message_field(body).alias("message"))


def read_message_lines(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files arriving under ``source_dir`` (subfolders included)."""
    reader = (
        spark.readStream.format("text").option("recursiveFileLookup", "true")
        .option("lineSep", "\n").option("maxFileAge", ANY_AGE)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(source_dir)


def log_messages(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    body: str = "value",
    available_now: bool = True,
) -> StreamingQuery:
    """Append one ``message`` row per line of a streaming DataFrame to a Parquet table.

    Any streaming source of bodies works (files, a message bus); the sink's
    log and the checkpoint make each source offset land exactly once.
    """
    writer = (
        messages(lines, body)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_path)


def start_message_log(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the message log over JSON-lines files; with ``available_now`` it stops once caught up."""
    lines = read_message_lines(spark, source_dir, files_per_trigger)
    return log_messages(lines, table_path, checkpoint_path, available_now=available_now)
