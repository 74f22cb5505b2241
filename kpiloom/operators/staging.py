"""Staging: clean each raw table into its typed, case-normalised model.

Staging never deduplicates; repeated rows stay so that checks can report them. Rows are only
dropped where a model cannot use them (no id, no usable event type, no time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.text import clean_event_type, is_usable_type


def stg_users(app_users: DataFrame) -> DataFrame:
    """Every account row; country upper-cased, signup channel lower-cased, nothing trimmed."""
    return app_users.select(
        "user_id",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.upper("country").alias("country"),
        F.lower("signup_channel").alias("signup_channel"),
    )


def stg_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Every subscription period; plan and billing lower-cased, bounds as dates, price as int.

    Inverted and empty periods are kept; revenue logic treats them as never active.
    """
    return subscriptions.select(
        "subscription_id",
        "user_id",
        F.lower("plan_id").alias("plan_id"),
        F.to_date("start_date").alias("start_date"),
        F.to_date("end_date").alias("end_date"),
        F.lower("billing_period").alias("billing_period"),
        F.col("price_gbp").cast("int").alias("price_gbp"),
    )


def stg_events(product_events: DataFrame) -> DataFrame:
    """Product events with a cleaned type; rows without an id or a usable type are dropped.

    The type is lower-cased and stripped of ASCII spaces only. Unknown types, long texts,
    repeated deliveries and NULL users or times are kept for the checks to see.
    """
    cleaned = clean_event_type(F.col("event_type"))
    return (product_events
            .select("event_id", "user_id", cleaned.alias("event_type"), "event_ts")
            .filter(F.col("event_id").isNotNull() & is_usable_type(F.col("event_type"))))


def stg_assets(assets: DataFrame) -> DataFrame:
    """Assets with an id; type and region lower-cased, install day as a date, capacity as int."""
    return (assets
            .filter(F.col("asset_id").isNotNull())
            .select(
                "asset_id",
                F.lower("asset_type").alias("asset_type"),
                F.lower("region").alias("region"),
                F.to_date("installed_at").alias("installed_at"),
                F.col("capacity_kw").cast("int").alias("capacity_kw"),
            ))


def stg_telemetry(telemetry: DataFrame) -> DataFrame:
    """Readings with an asset and a time; status lower-cased. Repeats and unknown assets stay."""
    return (telemetry
            .filter(F.col("asset_id").isNotNull() & F.col("ts").isNotNull())
            .select(
                "asset_id",
                "ts",
                F.lower("status").alias("status"),
                F.col("wind_speed_ms").cast("double").alias("wind_speed_ms"),
            ))


def stg_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with id, asset, start and end; severity and cause lower-cased.

    Inverted intervals and stored durations that disagree with the timestamps are kept.
    """
    return (incidents
            .filter(F.col("incident_id").isNotNull() & F.col("asset_id").isNotNull()
                    & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
            .select(
                "incident_id",
                "asset_id",
                "start_ts",
                "end_ts",
                F.col("duration_hours").cast("int").alias("duration_hours"),
                F.lower("severity").alias("severity"),
                F.lower("cause").alias("cause"),
            ))
