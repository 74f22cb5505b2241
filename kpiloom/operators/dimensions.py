"""Dimensions: users, assets, and the dense daily calendar shared by the daily facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_user(stg_users: DataFrame) -> DataFrame:
    """One row per staged account: current attributes only, no history."""
    return stg_users.select("user_id", "created_at", "country", "signup_channel")


def dim_asset(stg_assets: DataFrame) -> DataFrame:
    """One row per staged asset with type, region, install date and capacity."""
    return stg_assets.select("asset_id", "asset_type", "region", "installed_at", "capacity_kw")


def dim_time_spine(*daily: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest ``date_day`` of the given daily
    tables, both ends included.

    Only the bounds are needed, so each input is reduced to one (min, max) row with partial
    aggregation before anything moves; an empty input contributes nothing, and if all are
    empty so is the calendar. The days are generated from one row, bounded by the span.
    """
    bounds = [df.agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi")) for df in daily]
    span = reduce(DataFrame.unionByName, bounds).agg(F.min("lo").alias("lo"),
                                                     F.max("hi").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))


DIM_USER_SQL = """
select user_id, created_at, country, signup_channel from stg_users
"""

DIM_ASSET_SQL = """
select asset_id, asset_type, region, installed_at, capacity_kw from stg_assets
"""
