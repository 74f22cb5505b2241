"""Metric grains and groupings, approximate distinct counts, dashboard loaders, and the
shape of the physical plans (no Python in the hot path, no nested-loop joins, pruned scans)."""

import datetime as dt

import pytest

from kpiloom.operators import dashboards, metrics
from kpiloom.plans import jobs
from kpiloom.plans.models import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse.from_folder(spark, sf001)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dau_is_recounted_not_summed(wh):
    usage = wh["fct_usage_daily"]
    daily = {r.metric_time: r.dau for r in metrics.metric_dau(usage, "day").collect()}
    weekly = {r.metric_time: r.dau for r in metrics.metric_dau(usage, "week").collect()}
    wau = {r.week_start: r.wau for r in metrics.weekly_active_users(usage).collect()}
    for week, n in weekly.items():
        assert week.weekday() == 0
        assert n <= sum(v for d, v in daily.items() if week <= d < week + dt.timedelta(days=7))
    assert all(wau[w] <= weekly[w] for w in wau)


def test_query_metric_grains_and_groups(wh):
    uptime = wh["fct_asset_uptime_daily"]
    by_asset = metrics.query_metric(uptime, "uptime_pct", "week", group_by=("asset",))
    assert by_asset.columns == ["metric_time__week", "asset", "uptime_pct"]
    weekly = {(r.asset_id, r.week_start): r.uptime_pct
              for r in metrics.uptime_by_asset_weekly(uptime).collect()}
    assert {(r.asset, r.metric_time__week): r.uptime_pct for r in by_asset.collect()} == weekly
    for grain in ("quarter", "year"):
        rows = metrics.query_metric(wh["fct_mrr_daily"], "mrr_gbp", grain).collect()
        assert all(r[0].day == 1 for r in rows)
    with pytest.raises(ValueError):
        metrics.query_metric(uptime, "uptime_pct", "week", group_by=("user",))
    assert [m[0] for m in metrics.list_metrics()] == ["mrr_gbp", "dau", "uptime_pct"]


def test_metric_grid_covers_every_grain(wh):
    grid = metrics.metric_grid(wh["fct_mrr_daily"], wh["fct_usage_daily"],
                               wh["fct_asset_uptime_daily"])
    pairs = {(r.metric, r.grain) for r in grid.select("metric", "grain").distinct().collect()}
    assert len(pairs) == 15


def test_approximate_counts_within_five_percent(wh):
    exact_day = {r.metric_time: r.dau for r in metrics.metric_dau(wh["fct_usage_daily"]).collect()
                 if r.metric_time is not None}
    approx_day = {r.date_day: r.dau_approx for r in metrics.approx_dau(wh["stg_events"]).collect()}
    exact_days = {d for d, n in exact_day.items() if n > 0}
    assert set(approx_day) == exact_days
    assert all(abs(approx_day[d] - exact_day[d]) <= 0.05 * exact_day[d] for d in exact_days)
    exact_month = {r.month_start: r.mau
                   for r in metrics.monthly_active_users(wh["fct_usage_daily"]).collect()}
    approx_month = {r.month_start: r.mau_approx
                    for r in metrics.approx_mau(wh["stg_events"]).collect()}
    assert set(approx_month) == set(exact_month)
    assert all(abs(approx_month[m] - exact_month[m]) <= 0.05 * exact_month[m]
               for m in exact_month)


def test_trailing_dau_has_no_upper_bound(wh):
    usage = wh["fct_usage_daily"]
    rows = dashboards.dau_trailing(usage, as_of="2025-06-01", days_back=14).collect()
    assert rows[0].date_day >= dt.date(2025, 5, 18)
    assert rows[-1].date_day > dt.date(2025, 6, 1)
    with pytest.raises(ValueError):
        dashboards.dau_trailing(usage, days_back=3)


def test_no_python_udf_in_any_model_plan(spark, sf001):
    for name in ("fct_mrr_daily", "mart_retention_cohorts", "detect_outages", "metric_grid",
                 "quality_report", "telemetry_coverage_daily"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_revenue_plan_has_no_range_join(wh):
    plan = _plan(wh["fct_mrr_daily"])
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_outage_scan_is_pruned_and_filtered(wh):
    from kpiloom.operators import incidents
    plan = _plan(incidents.detect_outages(wh["stg_telemetry"]))
    assert "wind_speed_ms" not in plan.split("ReadSchema:")[1].split("\n")[0]
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(asset_id)" in pushed and "IsNotNull(ts)" in pushed


def test_query_metric_resolves_its_fact_from_the_warehouse(wh):
    by_name = metrics.query_metric(wh, "dau", "month").collect()
    direct = metrics.query_metric(wh["fct_usage_daily"], "dau", "month").collect()
    assert sorted(by_name) == sorted(direct)
    with pytest.raises(ValueError):
        metrics.query_metric(wh, "revenue", "month")
