"""Shuffling rows into a random order, and numbering them in a given one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewell.functions.keys import random_key
from tidewell.session import shared_root


def shuffle_rows(
    df: DataFrame,
    seed: int | None = None,
    keys: list[str] | None = None,
    key_col: str = "rand_index",
) -> DataFrame:
    """Add a random key and sort by it, keeping the key in the output.

    With ``keys`` the order is repeatable (see :func:`random_key`);
    without, every run draws a fresh uniform key per row. The sort is a
    global ``orderBy``: Spark samples the key, range-partitions the rows
    and sorts each range, so no single task holds all rows.
    """
    return df.withColumn(key_col, random_key(seed, keys)).orderBy(key_col)


def rank_rows(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Number all rows from 1 in a global order, without bringing them into one task.

    The rows are range-partitioned and sorted; each partition's first number follows from the row
    counts of those before it, and only these counts, one per partition, meet in one place. The
    sorted rows are checkpointed, so both steps see the same partitions.
    """
    shared_root(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("_at", 33)
    counts = placed.groupBy(partition.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_part")) - F.col("_n")
    starts = counts.select("_part", "_first", before.alias("_before"))
    return placed.join(F.broadcast(starts), partition == F.col("_part")).select(
        *df.columns, (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias(rank_col))
