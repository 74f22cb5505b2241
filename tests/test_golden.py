"""Worked cases for the edge semantics of revenue, retention, uptime and incidents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import day, raw_tables, ts

from kpiloom.operators import incidents, metrics
from kpiloom.plans.models import Warehouse


def approx_rows(rows, places=6):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.fixture(scope="module")
def revenue_wh(spark):
    subs = [
        dict(subscription_id="S1", user_id="U1", plan_id="basic", billing_period="monthly",
             price_gbp=19, start_date=day(1, 30), end_date=day(2, 2)),
        dict(subscription_id="S2", user_id="U1", plan_id="enterprise", billing_period="ANNUAL",
             price_gbp=499, start_date=day(1, 31), end_date=day(2, 1)),
        dict(subscription_id="S3", user_id="U2", plan_id="free", billing_period="none",
             price_gbp=0, start_date=day(2, 2), end_date=day(2, 3)),
        dict(subscription_id="S4", user_id="U3", plan_id="pro", billing_period="monthly",
             price_gbp=49, start_date=day(2, 4), end_date=None),
        dict(subscription_id="S5", user_id="U4", plan_id="basic", billing_period="monthly",
             price_gbp=19, start_date=day(2, 5), end_date=day(2, 6)),
        dict(subscription_id="S6", user_id="U5", plan_id="pro", billing_period="monthly",
             price_gbp=49, start_date=day(2, 6), end_date=None),
    ]
    return Warehouse(raw_tables(spark, subscriptions=subs))


def test_daily_mrr(revenue_wh):
    rows = revenue_wh["fct_mrr_daily"].orderBy("date_day").collect()
    assert approx_rows(rows) == [
        (dt.date(2025, 1, 30), 19.0, 1),
        (dt.date(2025, 1, 31), 60.583333, 1),
        (dt.date(2025, 2, 1), 19.0, 1),
        (dt.date(2025, 2, 2), 0.0, 0),
        (dt.date(2025, 2, 4), 49.0, 1),
        (dt.date(2025, 2, 5), 68.0, 2),
    ]


def test_monthly_revenue_summary(revenue_wh):
    rows = revenue_wh["mart_revenue_summary_monthly"].orderBy("month_start").collect()
    assert approx_rows(rows) == [
        (dt.date(2025, 1, 1), 39.791667, 60.583333, 1.0, 1),
        (dt.date(2025, 2, 1), 34.0, 68.0, 1.0, 2),
    ]


def test_revenue_metric_by_month(revenue_wh):
    rows = metrics.metric_mrr_gbp(revenue_wh["fct_mrr_daily"], "month").orderBy(
        "metric_time").collect()
    assert approx_rows(rows) == [(dt.date(2025, 1, 1), 79.583333), (dt.date(2025, 2, 1), 136.0)]


def test_calendar_ends_at_as_of_when_nothing_has_ended(spark):
    subs = [dict(subscription_id="S1", user_id="U1", plan_id="basic", billing_period="monthly",
                 price_gbp=10, start_date=day(3, 1), end_date=None)]
    wh = Warehouse(raw_tables(spark, subscriptions=subs), as_of="2025-03-04")
    days = [r.date_day.day for r in wh["fct_mrr_daily"].orderBy("date_day").collect()]
    assert days == [1, 2, 3]


def test_null_prices_skip_and_all_null_gives_null(spark):
    subs = [
        dict(subscription_id="S1", user_id="U1", plan_id="basic", billing_period="monthly",
             price_gbp=None, start_date=day(3, 1), end_date=day(3, 3)),
        dict(subscription_id="S2", user_id="U2", plan_id="basic", billing_period="monthly",
             price_gbp=10, start_date=day(3, 2), end_date=day(3, 4)),
    ]
    rows = Warehouse(raw_tables(spark, subscriptions=subs))["fct_mrr_daily"].orderBy(
        "date_day").collect()
    assert [(r.date_day.day, r.mrr_gbp, r.paying_users) for r in rows] == [
        (1, None, 0), (2, 10.0, 1), (3, 10.0, 1)]


@pytest.fixture(scope="module")
def retention_wh(spark):
    users = [dict(user_id=f"U{i}", created_at=day(1 if i <= 3 else 2, 10 if i <= 3 else 1),
                  country="UK", signup_channel="organic") for i in range(1, 6)]
    offsets = {"U1": [6, 14, 29, 37], "U2": [7, 36], "U3": [13], "U4": [30]}
    events = []
    for user, days in offsets.items():
        signup = day(1, 10) if user in ("U1", "U2", "U3") else day(2, 1)
        for n in days:
            events.append(dict(event_id=f"E{user}{n}", user_id=user, event_type="login",
                               event_ts=signup + dt.timedelta(days=n, hours=3)))
    # A placeholder type on day 30 must not count for U3.
    events.append(dict(event_id="EU3x", user_id="U3", event_type="NONE",
                       event_ts=day(1, 10) + dt.timedelta(days=30)))
    return Warehouse(raw_tables(spark, app_users=users, product_events=events))


def test_retention_cohorts(retention_wh):
    rows = retention_wh["mart_retention_cohorts"].orderBy("cohort_month").collect()
    assert approx_rows(rows) == [
        (dt.date(2025, 1, 1), 3, 2, 1, 0.666667, 0.333333),
        (dt.date(2025, 2, 1), 2, 0, 1, 0.0, 0.5),
    ]


@pytest.fixture(scope="module")
def fleet_wh(spark):
    assets = [dict(asset_id=a, asset_type="turbine", region=r, installed_at=day(1, 1, 2023),
                   capacity_kw=3000) for a, r in (("A1", "north_sea"), ("A2", "NORTH_SEA"),
                                                  ("A3", "north_sea"))]
    statuses = ["up", "down", "up", "down", "down", "down", "up"]
    readings = [dict(asset_id="A1", ts=ts(1, 1, 20) + dt.timedelta(hours=i), status=s,
                     wind_speed_ms=5.0) for i, s in enumerate(statuses)]
    readings.append(dict(asset_id="A2", ts=ts(1, 1, 23), status="UP", wind_speed_ms=None))
    runs = [("I00000001", ts(1, 1, 21), ts(1, 1, 22), 1, "low"),
            ("I00000002", ts(1, 1, 23), ts(1, 2, 2), 3, "medium")]
    logged = [dict(incident_id=i, asset_id="A1", start_ts=s, end_ts=e, duration_hours=d,
                   severity=sev, cause="hardware") for i, s, e, d, sev in runs]
    return Warehouse(raw_tables(spark, assets=assets, telemetry=readings, incidents=logged))


def test_daily_uptime(fleet_wh):
    rows = fleet_wh["fct_asset_uptime_daily"].orderBy("asset_id", "date_day").collect()
    assert approx_rows(rows) == [
        ("A1", dt.date(2025, 1, 1), 0.5, 2, 4),
        ("A1", dt.date(2025, 1, 2), 0.333333, 2, 3),
        ("A2", dt.date(2025, 1, 1), 1.0, 0, 1),
    ]


def test_region_uptime_is_unweighted(fleet_wh):
    rows = fleet_wh["mart_uptime_region_daily"].orderBy("date_day").collect()
    assert approx_rows(rows) == [
        (dt.date(2025, 1, 1), "north_sea", "turbine", 0.75, 2, 5, 2),
        (dt.date(2025, 1, 2), "north_sea", "turbine", 0.333333, 2, 3, 1),
    ]


def test_worst_assets(fleet_wh):
    rows = fleet_wh["mart_worst_assets_daily"].collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.date_day.day, []).append((r.uptime_pct, r.asset_id))
    assert [a for _, a in sorted(by_day[1])] == ["A1", "A2"]
    assert [a for _, a in by_day[2]] == ["A1"]


def test_outage_runs_and_severity(fleet_wh):
    runs = incidents.classify_severity(incidents.detect_outages(fleet_wh["stg_telemetry"]))
    assert sorted(runs.collect()) == [
        ("A1", ts(1, 1, 21), ts(1, 1, 22), 1, "low"),
        ("A1", ts(1, 1, 23), ts(1, 2, 2), 3, "medium"),
    ]


def test_mttr(fleet_wh):
    rows = fleet_wh["mart_mttr_region_daily"].collect()
    assert approx_rows(rows) == [
        (dt.date(2025, 1, 1), "north_sea", "turbine", 2.0, 2, 3, 66.666667)]


def test_churn_waits_for_the_last_paying_period(revenue_wh):
    from kpiloom.operators import revenue
    # U1's annual period ends on 02-01 while its monthly one runs to 02-02; the free period
    # and the open periods never churn.
    rows = revenue.churned_mrr_daily(revenue_wh["stg_subscriptions"]).orderBy("date_day")
    assert rows.collect() == [(dt.date(2025, 2, 2), 19.0, 1), (dt.date(2025, 2, 6), 19.0, 1)]


def test_end_of_month_revenue_skips_a_last_day_without_prices(spark):
    from kpiloom.operators import revenue
    daily = spark.createDataFrame(
        [(dt.date(2025, 3, 1), 10.0, 1), (dt.date(2025, 3, 2), 12.0, 2),
         (dt.date(2025, 3, 3), None, 3)],
        "date_day date, mrr_gbp double, paying_users bigint")
    row = revenue.mart_revenue_summary_monthly(daily).collect()[0]
    assert (row.avg_mrr_gbp, row.end_of_month_mrr_gbp) == (11.0, 12.0)
    assert (row.avg_paying_users, row.end_of_month_paying_users) == (2.0, 3)


def test_outage_hours_ignore_clock_changes(spark):
    readings = [dict(asset_id="A1", ts=ts(3, 30, h), status="down", wind_speed_ms=1.0) for h in range(1, 5)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        runs = incidents.detect_outages(Warehouse(raw_tables(spark, telemetry=readings))["stg_telemetry"])
        run, = runs.select("duration_hours", F.col("start_ts").cast("string"), F.col("end_ts").cast("string")).collect()
        span = dt.datetime.fromisoformat(run.end_ts) - dt.datetime.fromisoformat(run.start_ts)
        assert run.duration_hours * 3600 == span.total_seconds()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_mean_time_between_failures(spark):
    assets = [dict(asset_id=a, asset_type=t, region="channel", capacity_kw=5000)
              for a, t in (("A1", "turbine"), ("A2", "turbine"), ("A3", "met_station"))]
    down = {("A1", 3), ("A1", 4), ("A1", 7)}
    readings = [dict(asset_id=a, ts=ts(1, 5, h, m), status="down" if (a, h) in down else "up", wind_speed_ms=1.0)
                for a in ("A1", "A2", "A3", "A9") for h in range(10) for m in ((0, 30) if a == "A2" else (0,))]
    wh = Warehouse(raw_tables(spark, assets=assets, telemetry=readings))
    rows = incidents.mtbf_by_asset_type_monthly(wh["stg_telemetry"], wh["stg_assets"]).collect()
    assert sorted((r.asset_type, r.reported_hours, r.outage_count, r.mtbf_hours) for r in rows) == [
        ("met_station", 10, 0, None), ("turbine", 20, 2, 10.0)]


def test_net_revenue_retention(spark):
    from kpiloom.operators import revenue

    periods = [("S1", "U1", 10, day(1, 10), day(2, 20)),   # pays in January, back in April
               ("S2", "U1", 30, day(4, 2), None),
               ("S3", "U2", 10, day(1, 1), None),
               ("S4", "U3", 50, day(2, 1), day(4, 16)),    # joins later; its end closes the calendar
               ("S5", "U4", 99, day(1, 5), day(1, 31))]    # gone on January's closing day
    subs = [dict(subscription_id=s, user_id=u, plan_id="pro", billing_period="monthly", price_gbp=p,
                 start_date=a, end_date=b) for s, u, p, a, b in periods]
    wh = Warehouse(raw_tables(spark, subscriptions=subs))
    got = revenue.net_revenue_retention_monthly(wh["stg_subscriptions"]).orderBy("month_start").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2025, 1, 1), 2, 20.0, 0.5, 2.0, None),
        (dt.date(2025, 2, 1), 2, 60.0, 1.0, None, None),
        (dt.date(2025, 3, 1), 2, 60.0, 1.0, None, None),
        (dt.date(2025, 4, 1), 3, 90.0, None, None, None)]
