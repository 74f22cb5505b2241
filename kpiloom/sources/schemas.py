"""Declared schemas of the raw (bronze) tables.

Each raw table is one Parquet file or folder named ``<table>.parquet``. Integers land as 64-bit,
timestamps as zone-less microseconds, and day-valued columns as midnight timestamps; staging
narrows them. Every listed column is required to exist with a compatible type.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "app_users": T.StructType([
        T.StructField("user_id", STRING),
        T.StructField("created_at", TIMESTAMP),
        T.StructField("country", STRING),
        T.StructField("signup_channel", STRING),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", STRING),
        T.StructField("user_id", STRING),
        T.StructField("plan_id", STRING),
        T.StructField("start_date", TIMESTAMP),
        T.StructField("end_date", TIMESTAMP),
        T.StructField("billing_period", STRING),
        T.StructField("price_gbp", LONG),
    ]),
    "plan_changes": T.StructType([
        T.StructField("change_id", STRING),
        T.StructField("subscription_id", STRING),
        T.StructField("new_plan_id", STRING),
        T.StructField("change_date", TIMESTAMP),
    ]),
    "plans": T.StructType([
        T.StructField("plan_id", STRING),
        T.StructField("billing_period", STRING),
        T.StructField("price_gbp", LONG),
    ]),
    "product_events": T.StructType([
        T.StructField("event_id", STRING),
        T.StructField("user_id", STRING),
        T.StructField("event_type", STRING),
        T.StructField("event_ts", TIMESTAMP),
    ]),
    "assets": T.StructType([
        T.StructField("asset_id", STRING),
        T.StructField("asset_type", STRING),
        T.StructField("region", STRING),
        T.StructField("installed_at", TIMESTAMP),
        T.StructField("capacity_kw", LONG),
    ]),
    "telemetry": T.StructType([
        T.StructField("asset_id", STRING),
        T.StructField("ts", TIMESTAMP),
        T.StructField("status", STRING),
        T.StructField("wind_speed_ms", DOUBLE),
    ]),
    "incidents": T.StructType([
        T.StructField("incident_id", STRING),
        T.StructField("asset_id", STRING),
        T.StructField("start_ts", TIMESTAMP),
        T.StructField("end_ts", TIMESTAMP),
        T.StructField("duration_hours", LONG),
        T.StructField("severity", STRING),
        T.StructField("cause", STRING),
    ]),
    "region_baselines": T.StructType([
        T.StructField("region", STRING),
        T.StructField("base_wind_ms", DOUBLE),
    ]),
}

# The six tables the warehouse is built from.
WAREHOUSE_INPUTS = ("app_users", "subscriptions", "product_events", "assets", "telemetry",
                    "incidents")

# Source types that cast losslessly (or, for timestamps, by calendar) to each declared type.
_COMPATIBLE: dict[type, tuple[type, ...]] = {
    T.StringType: (T.StringType,),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType, T.DateType),
}


def is_compatible(found: T.DataType, declared: T.DataType) -> bool:
    """Whether a column stored as ``found`` may be read as ``declared``."""
    return isinstance(found, _COMPATIBLE[type(declared)])
