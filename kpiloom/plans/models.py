"""The warehouse model graph: 19 models in three layers, built lazily from the raw tables.

``Warehouse`` resolves each model on first use and remembers the DataFrame, so a model used
by several others is one plan node, not several copies. Any model can be pinned to a given
DataFrame (for example a table already written to storage), and everything downstream then
builds on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import dimensions, incidents, revenue, staging, uptime, usage
from kpiloom.session import shared_folder
from kpiloom.sources.raw import RawTables

# Models per layer, in build order.
STAGING_MODELS = ("stg_users", "stg_subscriptions", "stg_events", "stg_assets",
                  "stg_telemetry", "stg_incidents")
CORE_MODELS = ("dim_user", "dim_asset", "fct_asset_uptime_hourly", "fct_asset_uptime_daily",
               "fct_incidents", "fct_usage_daily", "fct_mrr_daily", "dim_time_spine")
MART_MODELS = ("mart_uptime_region_daily", "mart_worst_assets_daily", "mart_mttr_region_daily",
               "mart_retention_cohorts", "mart_revenue_summary_monthly")
MODELS = STAGING_MODELS + CORE_MODELS + MART_MODELS

# Models that only select, cast and filter the rows of one input. Reading them costs what
# reading their input costs, so they are kept as views (lazy DataFrames) instead of being
# stored; storing them would copy the largest raw tables.
VIEW_MODELS = STAGING_MODELS + ("dim_user", "dim_asset", "fct_asset_uptime_hourly",
                                "fct_incidents")
# Models that aggregate, join or window; these are worth computing once and storing.
STORED_MODELS = tuple(m for m in MODELS if m not in VIEW_MODELS)
# A full build leaves every fact and mart as a table; only what has no rows of its own stays a view.
UNBUILT_MODELS = STAGING_MODELS + ("dim_user", "dim_asset")

# Upstream models (or raw tables, for staging) of each model.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "stg_users": ("app_users",),
    "stg_subscriptions": ("subscriptions",),
    "stg_events": ("product_events",),
    "stg_assets": ("assets",),
    "stg_telemetry": ("telemetry",),
    "stg_incidents": ("incidents",),
    "dim_user": ("stg_users",),
    "dim_asset": ("stg_assets",),
    "fct_asset_uptime_hourly": ("stg_telemetry",),
    "fct_asset_uptime_daily": ("fct_asset_uptime_hourly",),
    "fct_incidents": ("stg_incidents",),
    "fct_usage_daily": ("stg_events",),
    "fct_mrr_daily": ("stg_subscriptions",),
    "dim_time_spine": ("fct_mrr_daily", "fct_usage_daily", "fct_asset_uptime_daily"),
    "mart_uptime_region_daily": ("fct_asset_uptime_daily", "dim_asset"),
    "mart_worst_assets_daily": ("fct_asset_uptime_daily", "dim_asset"),
    "mart_mttr_region_daily": ("fct_incidents", "dim_asset"),
    "mart_retention_cohorts": ("dim_user", "fct_usage_daily"),
    "mart_revenue_summary_monthly": ("fct_mrr_daily",),
}


class Warehouse:
    """Lazily built models over one set of raw tables.

    ``as_of`` is the revenue calendar's end when no subscription has ended (default today).
    """

    def __init__(self, raw: RawTables, as_of: dt.date | str | None = None):
        self.raw = raw
        self.as_of = as_of
        self._models: dict[str, DataFrame] = {}
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "stg_users": lambda: staging.stg_users(raw["app_users"]),
            "stg_subscriptions": lambda: staging.stg_subscriptions(raw["subscriptions"]),
            "stg_events": lambda: staging.stg_events(raw["product_events"]),
            "stg_assets": lambda: staging.stg_assets(raw["assets"]),
            "stg_telemetry": lambda: staging.stg_telemetry(raw["telemetry"]),
            "stg_incidents": lambda: staging.stg_incidents(raw["incidents"]),
            "dim_user": lambda: dimensions.dim_user(self["stg_users"]),
            "dim_asset": lambda: dimensions.dim_asset(self["stg_assets"]),
            "fct_asset_uptime_hourly":
                lambda: uptime.fct_asset_uptime_hourly(self["stg_telemetry"]),
            "fct_asset_uptime_daily":
                lambda: uptime.fct_asset_uptime_daily(self["fct_asset_uptime_hourly"]),
            "fct_incidents": lambda: incidents.fct_incidents(self["stg_incidents"]),
            "fct_usage_daily": lambda: usage.fct_usage_daily(self["stg_events"]),
            "fct_mrr_daily": lambda: revenue.fct_mrr_daily(self["stg_subscriptions"], as_of),
            "dim_time_spine": self._time_spine,
            "mart_uptime_region_daily": lambda: uptime.mart_uptime_region_daily(
                self["fct_asset_uptime_daily"], self["dim_asset"]),
            "mart_worst_assets_daily": lambda: uptime.mart_worst_assets_daily(
                self["fct_asset_uptime_daily"], self["dim_asset"]),
            "mart_mttr_region_daily": lambda: incidents.mart_mttr_region_daily(
                self["fct_incidents"], self["dim_asset"]),
            "mart_retention_cohorts": lambda: usage.mart_retention_cohorts(
                self["dim_user"], self["fct_usage_daily"]),
            "mart_revenue_summary_monthly": lambda: revenue.mart_revenue_summary_monthly(
                self["fct_mrr_daily"]),
        }

    @classmethod
    def from_folder(cls, spark: SparkSession, raw_dir: str,
                    as_of: dt.date | str | None = None) -> "Warehouse":
        return cls(RawTables(spark, raw_dir), as_of)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            if name not in self._builders:
                raise KeyError(f"unknown model {name!r}")
            self._models[name] = self._builders[name]()
        return self._models[name]

    def pin(self, name: str, df: DataFrame) -> None:
        """Use ``df`` as model ``name``; models built afterwards read it."""
        self._models[name] = df

    def models(self, names=MODELS) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}

    def materialize(self, names=STORED_MODELS) -> "Warehouse":
        """Compute each named model once and keep it as a reliable checkpoint in the shared
        checkpoint folder, in build order, so every later use (and every model built on
        it) reads the stored rows instead of recomputing the lineage. Lost executors do
        not lose checkpointed data. By default only the aggregating models are stored;
        views stay lazy."""
        shared_folder(self.raw.spark)
        for name in [m for m in MODELS if m in names]:
            self._models[name] = self[name].checkpoint(eager=True)
        return self

    def _time_spine(self) -> DataFrame:
        # The spine only needs the bounds of each fact's days. When the facts are not pinned,
        # these are the bounds of the subscription periods, and of the days of the staged events
        # and readings: cheap partial aggregates over one or two columns.
        if "fct_mrr_daily" in self._models:
            revenue_days = self._models["fct_mrr_daily"]
        else:
            revenue_days = revenue.revenue_day_bounds(self["stg_subscriptions"], self.as_of)
        if "fct_usage_daily" in self._models:
            usage_days = self._models["fct_usage_daily"]
        else:
            usage_days = self["stg_events"].select(F.to_date("event_ts").alias("date_day"))
        if "fct_asset_uptime_daily" in self._models:
            uptime_days = self._models["fct_asset_uptime_daily"]
        else:
            uptime_days = self["stg_telemetry"].select(F.to_date("ts").alias("date_day"))
        return dimensions.dim_time_spine(revenue_days, usage_days, uptime_days)
