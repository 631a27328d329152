"""Rolling date-range send and click counts per handset.

The frames are calendar-day ranges relative to each send's date:

* trailing: ``[d - 9, d - 2]``, which excludes the send itself and its
  same-day peers; the count is 0 and the click sum null when empty.
* surrounding: ``[d - 9, d + 5]``, the send and same-day peers included.

Skew. One handset may receive a large share of all sends (a shared test
phone, or null keys, which form one group). A window partitioned by
handset over raw sends would put all of that handset's rows into one
task. Instead the sends are first reduced to one row per handset and day
(partial aggregation happens before the shuffle), the frames run over
those daily rows, at most one per calendar day per handset, and the
result joins back on (handset, day). That join is an equi-join whose
skewed partitions AQE can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewell.functions.dates import day_number

TRAILING = (-9, -2)
SURROUNDING = (-9, 5)


def rolling_counts(
    sends: DataFrame,
    key: str = "contact_key",
    date: str = "send_date",
    value: str = "clicked",
    trailing: tuple[int, int] = TRAILING,
    surrounding: tuple[int, int] = SURROUNDING,
) -> DataFrame:
    """Add ``trailing_sends``, ``trailing_clicks``, ``surrounding_sends`` and ``surrounding_clicks``.

    ``value`` is a 0/1 column summed as clicks. Groups compare ``key``
    exactly, and null keys form one group. Every input row is kept once.
    """
    daily = (
        sends.groupBy(F.col(key).alias("_rk"), F.col(date).alias("_rd"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).cast("bigint").alias("_c"))
    )
    w = Window.partitionBy("_rk").orderBy(day_number("_rd"))
    tw = w.rangeBetween(*trailing)
    sw = w.rangeBetween(*surrounding)
    framed = daily.select(
        "_rk",
        "_rd",
        F.coalesce(F.sum("_n").over(tw), F.lit(0)).cast("bigint").alias("trailing_sends"),
        F.sum("_c").over(tw).cast("bigint").alias("trailing_clicks"),
        F.sum("_n").over(sw).cast("bigint").alias("surrounding_sends"),
        F.sum("_c").over(sw).cast("bigint").alias("surrounding_clicks"),
    )
    joined = sends.join(
        framed,
        F.col(key).eqNullSafe(F.col("_rk")) & (F.col(date) == F.col("_rd")),
        "inner",
    )
    return joined.drop("_rk", "_rd")


def trailing_count(sends: DataFrame, key: str = "contact_key", date: str = "send_date") -> DataFrame:
    """Sends to the same handset dated nine to two days before; 0 if none."""
    return rolling_counts(sends.withColumn("_v", F.lit(0)), key, date, "_v").select(
        *sends.columns, "trailing_sends"
    )


def trailing_sum(sends: DataFrame, value: str = "clicked", key: str = "contact_key", date: str = "send_date") -> DataFrame:
    """Sum of ``value`` over the trailing frame; null when the frame is empty."""
    return rolling_counts(sends, key, date, value).select(*sends.columns, "trailing_clicks")


def surrounding_count(sends: DataFrame, key: str = "contact_key", date: str = "send_date") -> DataFrame:
    """Sends to the same handset from nine days before to five after, itself included."""
    return rolling_counts(sends.withColumn("_v", F.lit(0)), key, date, "_v").select(
        *sends.columns, "surrounding_sends"
    )


def surrounding_sum(sends: DataFrame, value: str = "clicked", key: str = "contact_key", date: str = "send_date") -> DataFrame:
    """Sum of ``value`` over the surrounding frame; never null."""
    return rolling_counts(sends, key, date, value).select(*sends.columns, "surrounding_clicks")
