"""One small made-up company whose tables, marts, metrics and dashboard data are worked out by hand."""

import datetime as dt

import pytest
from conftest import day, raw_tables, ts

from kpiloom.operators import dashboards, metrics, revenue, uptime
from kpiloom.plans import warehouse
from kpiloom.plans.models import Warehouse

D = dt.date


@pytest.fixture(scope="module")
def wh(spark):
    event = lambda i, user, kind, when: dict(event_id=i, user_id=user, event_type=kind, event_ts=when)
    down = lambda asset, hour, status: dict(asset_id=asset, ts=ts(1, 4, hour), status=status, wind_speed_ms=5.0)
    assets = [dict(asset_id=f"A{i:02d}", asset_type="Turbine", region="CHANNEL" if i < 8 else "atlantic", installed_at=day(1, 1), capacity_kw=1000 * i)
              for i in range(12)] + [dict(asset_id="M", asset_type="met_station", region=None, installed_at=None, capacity_kw=5)]
    # Every turbine has two readings: A00 and A01 are down twice, A02 to A10 once, A11 never.
    readings = [down(f"A{i:02d}", hour, "down" if i < 2 or (i < 11 and hour == 0) else "UP") for i in range(12) for hour in (0, 1)]
    return Warehouse(raw_tables(
        spark, app_users=[dict(user_id="U1", created_at=day(1, 1), country="uk", signup_channel="Direct"),
                          dict(user_id="U2", created_at=day(1, 2), country=None, signup_channel=None)],
        subscriptions=[dict(subscription_id="S1", user_id="U1", plan_id="Pro", billing_period="Monthly", price_gbp=49, start_date=day(1, 2), end_date=day(1, 4)),
                       dict(subscription_id="S2", user_id="U2", plan_id="gone", billing_period="annual", price_gbp=120, start_date=day(1, 3), end_date=None),
                       dict(subscription_id="S3", user_id="U2", plan_id="pro", billing_period="monthly", price_gbp=1, start_date=day(1, 20), end_date=day(1, 10))],
        plans=[dict(plan_id="pro", billing_period="monthly", price_gbp=55)],
        product_events=[event("E1", "U1", " Create_Alert ", ts(1, 3, 9)), event("E1", "U1", "create_alert", ts(1, 3, 9)), event("E2", "U1", "export_report", ts(1, 3, 23)),
                        event("E3", "U1", "login", ts(1, 7, 0)), event("E4", "U2", "login", ts(1, 3, 1)), event("E5", None, "login", ts(1, 3, 1)), event("E6", "U2", "NONE", ts(1, 9, 1))],
        assets=assets, telemetry=readings,
        incidents=[dict(incident_id="I1", asset_id="A00", start_ts=ts(1, 4, 0), end_ts=ts(1, 4, 2), duration_hours=2, severity="LOW", cause="Network"),
                   dict(incident_id="I2", asset_id="A00", start_ts=ts(1, 5, 0), end_ts=None, duration_hours=None, severity="low", cause="network")],
        region_baselines=[dict(region="channel", base_wind_ms=9.5)]))


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_staged_accounts_and_incidents(wh):
    assert rows(wh["stg_users"]) == [("U1", dt.datetime(2025, 1, 1), "UK", "direct"), ("U2", dt.datetime(2025, 1, 2), None, None)]
    assert rows(wh["stg_incidents"]) == [("I1", "A00", dt.datetime(2025, 1, 4), dt.datetime(2025, 1, 4, 2), 2, "low", "network")]


def test_usage_counts(wh):
    assert rows(wh["fct_usage_daily"]) == sorted([
        ("U1", D(2025, 1, 3), 3, 2, 1, 1), ("U1", D(2025, 1, 7), 1, 0, 0, 1), ("U2", D(2025, 1, 3), 1, 0, 0, 1), (None, D(2025, 1, 3), 1, 0, 0, 1)], key=repr)


def test_calendar_spans_the_facts_whatever_was_built_before(spark, wh):
    days = [(D(2025, 1, d),) for d in range(2, 10)]  # the last end, on the 10th, belongs to an inverted period
    assert rows(wh["dim_time_spine"]) == days
    other = Warehouse(wh.raw)
    assert other["fct_mrr_daily"].count() == 8 and rows(other["dim_time_spine"]) == days


def test_worst_assets_stop_at_ten_with_ties_by_id(wh):
    got = wh["mart_worst_assets_daily"].collect()
    assert sorted(r.asset_id for r in got) == [f"A{i:02d}" for i in range(10)]  # A10 ties with A02 to A09
    assert {r.asset_id: (r.uptime_pct, r.downtime_hours, r.region) for r in got}["A00"] == (0.0, 2, "channel")


def test_metrics_and_dashboards(wh):
    daily = {r.date_day: r.mrr_gbp for r in wh["fct_mrr_daily"].collect()}
    assert daily[D(2025, 1, 2)] == 49 and daily[D(2025, 1, 3)] == 59 and daily[D(2025, 1, 9)] == 10
    assert rows(metrics.metric_dau(wh["fct_usage_daily"])) == [(D(2025, 1, 3), 2), (D(2025, 1, 7), 1)]
    assert rows(metrics.metric_dau(wh["fct_usage_daily"], "week")) == [(D(2024, 12, 30), 2), (D(2025, 1, 6), 1)]
    assert rows(metrics.metric_uptime_pct(wh["fct_asset_uptime_daily"])) == [(D(2024, 12, 30), pytest.approx((9 * 0.5 + 1) / 12))]
    assert rows(dashboards.monthly_revenue(wh["mart_revenue_summary_monthly"])) == [
        (D(2025, 1, 1), pytest.approx((49 + 59 + 10 * 6) / 8), 10.0, pytest.approx((1 + 2 + 6) / 8), 1)]
    assert [r.region for r in dashboards.list_regions(wh["dim_asset"]).collect()] == ["atlantic", "channel", None]
    assert rows(dashboards.uptime_by_region(wh["mart_uptime_region_daily"], "channel")) == [(D(2025, 1, 4), pytest.approx(6 * 0.5 / 8))]


def test_prices_and_baselines(wh):
    priced = revenue.attach_plan_pricing(wh["stg_subscriptions"], wh.raw["plans"])
    assert {r.subscription_id: (r.billing_period, r.price_gbp) for r in priced.collect()} == {"S1": ("monthly", 55), "S2": (None, None), "S3": ("monthly", 55)}
    winds = uptime.attach_region_baseline(wh["stg_telemetry"], wh["stg_assets"], wh.raw["region_baselines"]).collect()
    assert len(winds) == 24 and {r.base_wind_ms for r in winds if r.region == "channel"} == {9.5}


def test_two_builds_leave_one_set_of_tables(spark, wh, tmp_path):
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    for table in wh.raw._frames:
        wh.raw[table].write.parquet(f"{raw}/{table}.parquet")
    for _ in range(2):
        status = warehouse.build_warehouse(spark, raw, out).collect()
    stored = {r.path.rsplit("/", 1)[1]: r for r in status if r.path}
    assert {p.name for p in (tmp_path / "out").iterdir()} == set(stored)
    assert {m for m in (r.model for r in status) if m.startswith(("fct_", "mart_"))} <= set(stored)
    assert all(spark.read.parquet(r.path).count() == r.row_count for r in stored.values())
