"""Reading the campaign and file-server tables, and typed table creation.

The jobs receive six tables, each stored as Parquet under a data folder:

* ``sms_sends``: one row per SMS delivered.
* ``user_snapshots``: one row per user per daily profile snapshot.
* ``user_activity``: raw daily-active records.
* ``file_objects``: a directory tree stored as rows.
* ``path_requests``: a file-server request log.
* ``message_posts``: raw bodies posted to a message route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMS_SENDS = "sms_sends"
USER_SNAPSHOTS = "user_snapshots"
USER_ACTIVITY = "user_activity"
FILE_OBJECTS = "file_objects"
PATH_REQUESTS = "path_requests"
MESSAGE_POSTS = "message_posts"

# Columns of sms_sends that the campaign jobs carry forward.
MESSAGE_COLUMNS = ["message_id", "contact_key", "send_date", "sent_at", "click_count"]

# Profile columns that only pass through the campaign jobs, in output order.
PROFILE_ATTRIBUTES = [
    "last_active_date", "create_date", "registered_days", "device_model", "os_type",
    "device_brand", "active_cycle", "active_7d", "active_30d", "active_90d", "recent_city",
    "car_days", "purchase_price", "is_new", "policy_start", "policy_end", "department",
    "birth_date", "age", "is_staff", "is_whitelist", "wallet_open", "phone_province",
    "vehicle_brand", "pick_prob", "pick_rank", "vehicle_age", "vehicle_value",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, source: str, alias: str | None = None) -> DataFrame:
    """Read a table by catalog name (optionally qualified) or by Parquet path.

    An alias lets later column references be qualified (``alias.col``),
    the way the campaign SQL names its derived tables.
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.alias(alias) if alias else df


def project(df: DataFrame, *cols: str | Column, **renamed: str) -> DataFrame:
    """Keep columns, optionally renaming some: ``project(df, "a", b="new_b")``."""
    out = [F.col(c) if isinstance(c, str) else c for c in cols]
    out += [F.col(src).alias(dst) for src, dst in renamed.items()]
    return df.select(*out)


def create_and_append(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    schema_ddl: str,
    location: str,
) -> DataFrame:
    """Create a typed Parquet table and append text rows by column list.

    ``rows`` holds the values as text (ISO dates such as ``2024-03-01``,
    integers in decimal). Each column is cast explicitly to the table's
    type before the insert, because Spark refuses to store a string in a
    DATE column implicitly. Returns the table.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION '{location}'")
    target = spark.table(table)
    typed = rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    )
    view = f"{table.replace('.', '_')}_incoming"
    typed.createOrReplaceTempView(view)
    cols = ", ".join(f.name for f in target.schema.fields)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table)
