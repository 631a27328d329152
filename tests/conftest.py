"""Shared fixtures: one local session, the sample data folder, and table builders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.session import build_session
from tidewell.sources.tables import PROFILE_ATTRIBUTES

SNAPSHOT_TYPES = {
    "last_active_date": "date", "create_date": "date", "registered_days": "int",
    "device_model": "string", "os_type": "string", "device_brand": "string",
    "active_cycle": "string", "active_7d": "int", "active_30d": "int", "active_90d": "int",
    "recent_city": "string", "car_days": "int", "purchase_price": "double", "is_new": "int",
    "policy_start": "date", "policy_end": "date", "department": "string", "birth_date": "date",
    "age": "int", "is_staff": "int", "is_whitelist": "int", "wallet_open": "int",
    "phone_province": "string", "vehicle_brand": "string", "pick_prob": "double",
    "pick_rank": "int", "vehicle_age": "double", "vehicle_value": "double",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        master="local[4]", shuffle_partitions=8, app_name="tidewell-tests",
        extra_conf={"spark.sql.warehouse.dir": warehouse},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def oracle_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def jan(day: int, year: int = 2024) -> dt.date:
    return dt.date(year, 1, day)


def messages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Sends from ``(message_id, contact_key, send_date, click_count)`` tuples, all one campaign."""
    df = spark.createDataFrame(
        rows, "message_id bigint, contact_key string, send_date date, click_count bigint"
    )
    return df.select(
        "message_id",
        "contact_key",
        "send_date",
        F.col("send_date").cast("timestamp_ntz").alias("sent_at"),
        F.lit("sms_winback_v1").alias("template_id"),
        "click_count",
    )


def snapshots_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Profiles from ``(user_id, contact_key, snapshot_date, last_active_date)``; other attributes null."""
    df = spark.createDataFrame(
        rows, "user_id bigint, contact_key string, snapshot_date date, last_active_date date"
    )
    attrs = [
        F.lit(None).cast(SNAPSHOT_TYPES[a]).alias(a) for a in PROFILE_ATTRIBUTES if a != "last_active_date"
    ]
    return df.select("user_id", "contact_key", "snapshot_date", "last_active_date", *attrs)


def activity_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "user_id bigint, active_date date")
