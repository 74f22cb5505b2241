"""DuckDB statements of the models and queries, assembled into self-contained SQL.

Each operator module keeps a plain SQL statement of what it computes next to its code. This
module knows which earlier models each statement reads and chains them as common table
expressions, so one statement runs over the raw tables registered as views under their own
names. The statements are an independent formulation (a range join for daily revenue, a
reading-level lag for outage runs) used to cross-check the Spark plans.
"""

from __future__ import annotations

from kpiloom.operators import (dashboards, dimensions, incidents, metrics, quality, revenue,
                               staging, uptime, usage)
from kpiloom.plans import warehouse
from kpiloom.streaming import facts

# name -> (statement, models it reads)
STATEMENTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "dim_user": (dimensions.DIM_USER_SQL, ("stg_users",)),
    "dim_asset": (dimensions.DIM_ASSET_SQL, ("stg_assets",)),
    "fct_asset_uptime_hourly": (uptime.FCT_ASSET_UPTIME_HOURLY_SQL, ("stg_telemetry",)),
    "fct_asset_uptime_daily": (uptime.FCT_ASSET_UPTIME_DAILY_SQL, ("fct_asset_uptime_hourly",)),
    "fct_incidents": (incidents.FCT_INCIDENTS_SQL, ("stg_incidents",)),
    "fct_usage_daily": (usage.FCT_USAGE_DAILY_SQL, ("stg_events",)),
    "mart_uptime_region_daily": (uptime.MART_UPTIME_REGION_DAILY_SQL,
                                 ("fct_asset_uptime_daily", "dim_asset")),
    "mart_worst_assets_daily": (uptime.MART_WORST_ASSETS_DAILY_SQL,
                                ("fct_asset_uptime_daily", "dim_asset")),
    "mart_mttr_region_daily": (incidents.MART_MTTR_REGION_DAILY_SQL,
                               ("fct_incidents", "dim_asset")),
    "mart_revenue_summary_monthly": (revenue.MART_REVENUE_SUMMARY_MONTHLY_SQL, ("fct_mrr_daily",)),
    "metric_mrr_gbp": (metrics.METRIC_MRR_GBP_SQL, ("fct_mrr_daily",)),
    "metric_dau": (metrics.METRIC_DAU_SQL, ("fct_usage_daily",)),
    "metric_uptime_pct": (metrics.METRIC_UPTIME_PCT_SQL, ("fct_asset_uptime_daily",)),
    "weekly_active_users": (metrics.WEEKLY_ACTIVE_USERS_SQL, ("fct_usage_daily",)),
    "monthly_active_users": (metrics.MONTHLY_ACTIVE_USERS_SQL, ("fct_usage_daily",)),
    "uptime_by_asset_weekly": (metrics.UPTIME_BY_ASSET_WEEKLY_SQL, ("fct_asset_uptime_daily",)),
    "metric_grid": (metrics.METRIC_GRID_SQL,
                    ("fct_mrr_daily", "fct_usage_daily", "fct_asset_uptime_daily")),
    "kpi_daily_spine": (metrics.KPI_DAILY_SPINE_SQL,
                        ("dim_time_spine", "fct_mrr_daily", "fct_usage_daily",
                         "fct_asset_uptime_daily")),
    "monthly_revenue": (dashboards.MONTHLY_REVENUE_SQL, ("mart_revenue_summary_monthly",)),
    "list_regions": (dashboards.LIST_REGIONS_SQL, ("dim_asset",)),
    "uptime_by_region": (dashboards.UPTIME_BY_REGION_SQL, ("mart_uptime_region_daily",)),
    "check_not_null": (quality.CHECK_NOT_NULL_SQL, ("stg_events",)),
    "check_unique": (quality.CHECK_UNIQUE_SQL, ("stg_events",)),
    "check_accepted_values": (quality.CHECK_ACCEPTED_VALUES_SQL, ("stg_events",)),
    "check_relationships": (quality.CHECK_RELATIONSHIPS_SQL, ("stg_telemetry", "stg_assets")),
    "check_unique_grain": (quality.CHECK_UNIQUE_GRAIN_SQL, ("fct_asset_uptime_hourly",)),
    "check_interval_order": (quality.CHECK_INTERVAL_ORDER_SQL, ("stg_incidents",)),
    "check_range": (quality.CHECK_RANGE_SQL, ("fct_asset_uptime_daily",)),
    "check_non_negative": (quality.CHECK_NON_NEGATIVE_SQL, ("fct_mrr_daily",)),
    "detect_outages": (incidents.DETECT_OUTAGES_SQL, ("stg_telemetry",)),
    "suppress_blips": (incidents.SUPPRESS_BLIPS_SQL, ("detect_outages",)),
    "classify_severity": (incidents.CLASSIFY_SEVERITY_SQL, ("detect_outages",)),
    "number_incidents": (incidents.NUMBER_INCIDENTS_SQL, ("detect_outages",)),
    "derive_incidents": (incidents.DERIVE_INCIDENTS_SQL, ("detect_outages",)),
    "attach_plan_pricing": (revenue.ATTACH_PLAN_PRICING_SQL, ("stg_subscriptions",)),
    "apply_plan_changes": (revenue.APPLY_PLAN_CHANGES_SQL, ("stg_subscriptions",)),
    "flag_subscribers": (usage.FLAG_SUBSCRIBERS_SQL, ("stg_users", "stg_subscriptions")),
    "asset_hour_grid": (uptime.ASSET_HOUR_GRID_SQL, ("stg_assets",)),
    "telemetry_coverage_daily": (uptime.TELEMETRY_COVERAGE_DAILY_SQL,
                                 ("stg_assets", "stg_telemetry")),
    "attach_region_baseline": (uptime.ATTACH_REGION_BASELINE_SQL,
                               ("stg_telemetry", "stg_assets")),
    "stream_dau": (facts.STREAM_DAU_SQL, ("stg_events",)),
    "mttr_by_cause_monthly": (incidents.MTTR_BY_CAUSE_MONTHLY_SQL, ("fct_incidents",)),
    "churned_mrr_daily": (revenue.CHURNED_MRR_DAILY_SQL, ("stg_subscriptions",)),
    "incident_reconciliation": (incidents.INCIDENT_RECONCILIATION_SQL,
                                ("stg_incidents", "detect_outages")),
    "activation_rate": (usage.ACTIVATION_RATE_SQL, ("dim_user", "fct_usage_daily")),
    "stream_event_quarantine": (facts.STREAM_EVENT_QUARANTINE_SQL, ()),
    "ingest_raw_tables": (warehouse.INGEST_RAW_TABLES_SQL,
                          ("stg_users", "stg_subscriptions", "stg_events", "stg_assets",
                           "stg_telemetry", "stg_incidents")),
}

# Queries whose result is, by definition, another statement's result.
SAME_RESULT_AS = {
    "subscription_history_merge": "apply_plan_changes",
    "incremental_usage_daily": "fct_usage_daily",
    "stream_usage_daily": "fct_usage_daily",
    "stream_asset_uptime_daily": "fct_asset_uptime_daily",
    "stream_outage_detection": "detect_outages",
}


def needed_models(name: str) -> set[str]:
    """Models without a statement that ``name`` reads; they must exist as views."""
    name = SAME_RESULT_AS.get(name, name)
    deps = STATEMENTS[name][1]
    return {d for d in deps if d not in STATEMENTS}.union(*(needed_models(d) for d in deps if d in STATEMENTS))


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in STATEMENTS[name][1]:
        if dep not in seen and dep in STATEMENTS:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def statement_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the raw tables and ``needed_models``."""
    name = SAME_RESULT_AS.get(name, name)
    chain = _ordered(name, [])
    ctes = ",\n".join(f"{n} as (\n{STATEMENTS[n][0].strip()}\n)" for n in chain[:-1])
    body = STATEMENTS[name][0].strip()
    if not ctes:
        return body
    return f"with {ctes}\nselect * from (\n{body}\n)"
