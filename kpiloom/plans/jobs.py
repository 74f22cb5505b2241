"""Ready-to-run jobs: each takes a session and the folder of raw tables and returns the
result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls. Parameters take the documented
defaults; call the operators directly for other values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import (churn, dashboards, incidents, metrics, outlook, quality, revenue,
                               uptime, usage, volumes)
from kpiloom.plans import warehouse
from kpiloom.plans.models import Warehouse
from kpiloom.session import run_folder, shared_folder
from kpiloom.sources.raw import RawTables, write_table
from kpiloom.streaming import facts


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, raw_dir)


# Models --------------------------------------------------------------------------------

def stg_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["stg_users"]


def stg_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["stg_subscriptions"]


def stg_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["stg_events"]


def stg_assets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["stg_assets"]


def stg_telemetry(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["stg_telemetry"]


def stg_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["stg_incidents"]


def dim_user(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["dim_user"]


def dim_asset(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["dim_asset"]


def dim_time_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["dim_time_spine"].orderBy("date_day")


def fct_asset_uptime_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["fct_asset_uptime_hourly"]


def fct_asset_uptime_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["fct_asset_uptime_daily"]


def fct_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["fct_incidents"]


def fct_usage_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["fct_usage_daily"]


def fct_mrr_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["fct_mrr_daily"].orderBy("date_day")


def mart_uptime_region_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["mart_uptime_region_daily"]


def mart_worst_assets_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["mart_worst_assets_daily"]


def mart_mttr_region_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["mart_mttr_region_daily"]


def mart_retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["mart_retention_cohorts"].orderBy("cohort_month")


def mart_revenue_summary_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir)["mart_revenue_summary_monthly"].orderBy("month_start")


# Metrics -------------------------------------------------------------------------------

def metric_mrr_gbp(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.metric_mrr_gbp(_wh(spark, raw_dir)["fct_mrr_daily"])


def metric_dau(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.metric_dau(_wh(spark, raw_dir)["fct_usage_daily"])


def metric_uptime_pct(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.metric_uptime_pct(_wh(spark, raw_dir)["fct_asset_uptime_daily"])


def weekly_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.weekly_active_users(_wh(spark, raw_dir)["fct_usage_daily"])


def monthly_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.monthly_active_users(_wh(spark, raw_dir)["fct_usage_daily"])


def uptime_by_asset_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.uptime_by_asset_weekly(_wh(spark, raw_dir)["fct_asset_uptime_daily"])


def metric_grid(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return metrics.metric_grid(wh["fct_mrr_daily"], wh["fct_usage_daily"],
                               wh["fct_asset_uptime_daily"])


def kpi_daily_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return metrics.kpi_daily_spine(wh["fct_mrr_daily"], wh["fct_usage_daily"],
                                   wh["fct_asset_uptime_daily"])


def query_metric(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All three named metrics by month through the generic metric entry point, uptime also by
    asset: (metric, period_start, entity, value)."""
    wh = _wh(spark, raw_dir)
    asked = [("mrr_gbp", None), ("dau", None), ("uptime_pct", None), ("uptime_pct", "asset")]
    return reduce(DataFrame.unionByName, (_long_metric(wh, name, by) for name, by in asked))


def _long_metric(wh: Warehouse, name: str, by: str | None) -> DataFrame:
    found = metrics.query_metric(wh, name, grain="month", group_by=(by,) if by else ())
    period = next(c for c in found.columns if c not in (name, by))
    return found.select(F.lit(name).alias("metric"), F.col(period).alias("period_start"),
                        (F.col(by) if by else F.lit(None)).cast("string").alias("entity"),
                        F.col(name).cast("double").alias("value"))


def approx_dau(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.approx_dau(_wh(spark, raw_dir)["stg_events"])


def approx_mau(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.approx_mau(_wh(spark, raw_dir)["stg_events"])


def revenue_by_plan_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.revenue_by_plan_monthly(_wh(spark, raw_dir)["stg_subscriptions"])


def net_revenue_retention_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.net_revenue_retention_monthly(_wh(spark, raw_dir)["stg_subscriptions"]).orderBy("month_start")


def mrr_movements_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.mrr_movements_monthly(_wh(spark, raw_dir)["stg_subscriptions"]).orderBy("month_start")


def account_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.account_health(wh["stg_users"], wh["stg_subscriptions"], wh["stg_events"])


def churn_risk_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return churn.churn_risk_scores(wh["stg_subscriptions"], wh["stg_events"], wh["stg_users"])


def metrics_by_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return metrics.metrics_by_dimension(wh["stg_subscriptions"], wh["fct_usage_daily"], wh["fct_asset_uptime_daily"],
                                        wh["stg_users"], wh["stg_assets"])


def lost_capacity_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return uptime.lost_capacity_monthly(wh["fct_asset_uptime_hourly"], wh["stg_assets"])


def simultaneous_outages_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return incidents.simultaneous_outages_daily(incidents.detect_outages(wh["stg_telemetry"]), wh["stg_assets"])


def wind_sensor_drift_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return uptime.wind_sensor_drift_weekly(uptime.telemetry_hourly_rollup(wh["stg_telemetry"]), wh["stg_assets"])


def source_volume_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return volumes.source_volume_alerts(wh["stg_users"], wh["stg_events"], wh["stg_telemetry"], wh["stg_assets"])


def lifetime_revenue_by_cohort(spark: SparkSession, raw_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    wh = _wh(spark, raw_dir)
    return outlook.lifetime_revenue_by_cohort(wh["stg_users"], wh["stg_subscriptions"], as_of)


def mrr_forecast(spark: SparkSession, raw_dir: str, as_of: str = "2025-06-30", months: int = 6) -> DataFrame:
    return outlook.mrr_forecast(_wh(spark, raw_dir)["stg_subscriptions"], as_of, months)


def churned_mrr_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.churned_mrr_daily(_wh(spark, raw_dir)["stg_subscriptions"]).orderBy("date_day")


def mttr_by_cause_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return incidents.mttr_by_cause_monthly(_wh(spark, raw_dir)["fct_incidents"])


def activation_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return usage.activation_rate(wh["dim_user"], wh["fct_usage_daily"])


# Dashboard loaders -----------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.monthly_revenue(_wh(spark, raw_dir)["mart_revenue_summary_monthly"])


def dau_trailing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.dau_trailing(_wh(spark, raw_dir)["fct_usage_daily"])


def list_regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.list_regions(_wh(spark, raw_dir)["dim_asset"])


def uptime_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.uptime_by_region(_wh(spark, raw_dir)["mart_uptime_region_daily"])


# Checks --------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.not_null_summary(_wh(spark, raw_dir)["stg_events"],
                                    ("event_id", "user_id", "event_type", "event_ts"))


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_unique(_wh(spark, raw_dir)["stg_events"], "event_id")


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_accepted_values(_wh(spark, raw_dir)["stg_events"], "event_type",
                                         quality.EVENT_TYPES)


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return quality.check_relationships(wh["stg_telemetry"], "asset_id", wh["stg_assets"],
                                       "asset_id").select("asset_id", "ts")


def check_unique_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_unique_grain(_wh(spark, raw_dir)["fct_asset_uptime_hourly"],
                                      ("asset_id", "ts"))


def check_interval_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_interval_order(_wh(spark, raw_dir)["stg_incidents"], "start_ts",
                                        "end_ts").select("incident_id", "start_ts", "end_ts")


def check_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_range(_wh(spark, raw_dir)["fct_asset_uptime_daily"],
                               ("uptime_pct",)).select("asset_id", "date_day", "uptime_pct")


def check_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_non_negative(_wh(spark, raw_dir)["fct_mrr_daily"],
                                      ("mrr_gbp", "paying_users"))


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The full 122-check suite over all 19 models built from the raw tables. Models are
    materialized once, so the checks read stored rows instead of recomputing lineage."""
    return quality.quality_report(_wh(spark, raw_dir).materialize().models())


def mtbf_by_asset_type_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return incidents.mtbf_by_asset_type_monthly(wh["stg_telemetry"], wh["stg_assets"])


# Table operations ------------------------------------------------------------------------

def detect_outages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return incidents.detect_outages(_wh(spark, raw_dir)["stg_telemetry"])


def suppress_blips(spark: SparkSession, raw_dir: str) -> DataFrame:
    return incidents.suppress_blips(detect_outages(spark, raw_dir))


def classify_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return incidents.classify_severity(detect_outages(spark, raw_dir))


def number_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return incidents.number_incidents(detect_outages(spark, raw_dir))


def incident_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return incidents.incident_reconciliation(wh["stg_incidents"],
                                             incidents.detect_outages(wh["stg_telemetry"]))


def attach_plan_pricing(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.attach_plan_pricing(wh["stg_subscriptions"], wh.raw["plans"])


def apply_plan_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    history, _ = revenue.apply_plan_changes(wh["stg_subscriptions"], wh.raw["plan_changes"],
                                            wh.raw["plans"])
    return history


def flag_subscribers(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return usage.flag_subscribers(wh["stg_users"], wh["stg_subscriptions"])


def asset_hour_grid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return uptime.asset_hour_grid(_wh(spark, raw_dir)["stg_assets"])


def telemetry_coverage_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return uptime.telemetry_coverage_daily(wh["stg_assets"], wh["stg_telemetry"])


def attach_region_baseline(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return uptime.attach_region_baseline(wh["stg_telemetry"], wh["stg_assets"],
                                         RawTables(spark, raw_dir)["region_baselines"])


# Jobs that write tables ------------------------------------------------------------------
# Without a folder of its own a run writes below the cluster's shared checkpoint folder.

def build_warehouse(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    """Full refresh of all 19 models, each checked by the suite. The tables are in ``state_dir``, or in
    ``kpiloom/warehouse`` below the shared folder, and replace those of the last build."""
    status = warehouse.build_warehouse(spark, raw_dir, state_dir or f"{shared_folder(spark)}/kpiloom/warehouse")
    return status.select("model", "status", "row_count", "failed_checks")


def scheduled_daily_refresh(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    """The daily 06:00 UTC refresh for the current slot, with one retry. Each day has a folder in
    ``state_dir``, or in ``kpiloom/daily_refresh`` below the shared folder."""
    return warehouse.scheduled_daily_refresh(spark, raw_dir, state_dir or f"{shared_folder(spark)}/kpiloom/daily_refresh")


def ingest_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse.ingest_raw_tables(spark, raw_dir, run_folder(spark, "ingest_raw_tables"))


def quarantine_failing_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the staged tables split into trusted and quarantined rows; counts by reason."""
    return warehouse.quarantine_failing_rows(spark, raw_dir, run_folder(spark, "quarantine_failing_rows"))


def telemetry_hourly_rollup(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    """Write the hourly telemetry rollup, replacing the previous one in ``state_dir``."""
    path = f"{state_dir.rstrip('/') if state_dir else run_folder(spark, 'telemetry')}/telemetry_hourly_rollup"
    write_table(uptime.telemetry_hourly_rollup(_wh(spark, raw_dir)["stg_telemetry"]), path)
    return spark.read.parquet(path)


def derive_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse.write_derived_incidents(
        spark, raw_dir, run_folder(spark, "derive_incidents") + "/incidents")


def subscription_history_merge(spark: SparkSession, raw_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """Merge new subscriptions and all pending plan changes into the history in ``state_dir``,
    or into a new one."""
    wh = _wh(spark, raw_dir)
    base = state_dir.rstrip("/") if state_dir else run_folder(spark, "subscription_history")
    history, _ = warehouse.merge_plan_changes(
        spark, f"{base}/history", wh.raw["plan_changes"],
        wh.raw["plans"], initial=wh["stg_subscriptions"])
    return history


def publish_models(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish all 19 models as views, each materialized once, and report their row counts."""
    return warehouse.publish_models(spark, _wh(spark, raw_dir).materialize().models())


def dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse.dashboard_refresh(spark, raw_dir, run_folder(spark, "dashboard_refresh"))


# Streams and incremental loads -----------------------------------------------------------
# The raw folder is read as a landing folder. With a ``state_dir`` a stream keeps its table and
# checkpoint there and goes on where the last run stopped; without one it starts anew.

def _stream(job, name: str, spark: SparkSession, raw_dir: str, state_dir: str | None) -> DataFrame:
    base = f"{state_dir.rstrip('/')}/{name}" if state_dir else run_folder(spark, name)
    return job(spark, raw_dir, f"{base}/table", f"{base}/checkpoint")


def stream_usage_daily(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    return _stream(facts.stream_usage_daily, "stream_usage_daily", spark, raw_dir, state_dir)


def stream_asset_uptime_daily(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    return _stream(facts.stream_asset_uptime_daily, "stream_asset_uptime_daily", spark, raw_dir, state_dir)


def stream_outage_detection(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    return _stream(facts.stream_outage_detection, "stream_outage_detection", spark, raw_dir, state_dir)


def stream_event_quarantine(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    return _stream(facts.stream_event_quarantine, "stream_event_quarantine", spark, raw_dir, state_dir)


def stream_dau(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    return _stream(facts.stream_dau, "stream_dau", spark, raw_dir, state_dir)


def incremental_usage_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the landed product events as one load and return the fact."""
    table = run_folder(spark, "incremental_usage_daily") + "/table"
    events = RawTables(spark, raw_dir)["product_events"]
    return facts.merge_usage_load(spark, table, events, load_id=1)
