"""Cohort revenue, the revenue forecast, feed volumes, simultaneous outages and wind drift against
plain loops over the sample rows."""

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from kpiloom.operators import incidents, outlook, revenue, uptime, volumes
from kpiloom.plans.models import Warehouse

DAY, HOUR = dt.timedelta(1), dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(spark, request, data_root):
    return Warehouse.from_folder(spark, f"{data_root}/{request.param}")


def months_after(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + b.month - a.month


def test_cohort_revenue_equals_a_day_by_day_loop(wh):
    as_of = dt.date(2025, 3, 14)
    signup = {u.user_id: (u.created_at.date().replace(day=1), u.signup_channel) for u in wh["stg_users"].collect() if u.created_at.date() <= as_of}
    sizes, earned = Counter(signup.values()), defaultdict(float)
    for s in wh["stg_subscriptions"].collect():
        if s.user_id in signup and s.start_date and s.price_gbp:
            cohort, day = signup[s.user_id], max(s.start_date, signup[s.user_id][0])
            while day <= as_of and (s.end_date is None or day < s.end_date):
                earned[cohort, months_after(cohort[0], day)] += s.price_gbp * {"annual": 1, "monthly": 12}.get(s.billing_period, 0) / 365
                day += DAY
    want = {}
    for cohort, users in sizes.items():
        total = 0.0
        for n in range(months_after(cohort[0], as_of) + 1):
            total += earned[cohort, n]
            want[*cohort, n] = (users, earned[cohort, n], total / users)
    rows = outlook.lifetime_revenue_by_cohort(wh["stg_users"], wh["stg_subscriptions"], as_of).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_forecast_is_close_and_blind_to_later_rows(spark, data_root):
    subs = Warehouse.from_folder(spark, f"{data_root}/sf0.1")["stg_subscriptions"]
    ahead = lambda rows: {r.month_start: r.forecast_mrr_gbp for r in outlook.mrr_forecast(rows, "2025-06-30").collect()}
    got = ahead(subs)
    known = subs.filter("start_date <= '2025-06-30'").selectExpr("* except (end_date)", "if(end_date > '2025-06-30', null, end_date) as end_date")
    assert ahead(known) == pytest.approx(got)
    assert list(got) == [dt.date(2025, m, 1) for m in range(7, 13)]
    actual = {r.date_day: r.mrr_gbp for r in revenue.fct_mrr_daily(subs).collect()}
    for month, forecast in got.items():
        assert forecast == pytest.approx(actual[(month + 31 * DAY).replace(day=1) - DAY], rel=0.1)
    assert set(ahead(subs.limit(0)).values()) == {0.0}


def test_volumes_equal_a_plain_count(wh):
    region = {a.asset_id: a.region for a in wh["stg_assets"].collect()}
    feeds = {"stg_users": [(r.signup_channel, r.created_at) for r in wh["stg_users"].collect()],
             "stg_events": [(r.event_type, r.event_ts) for r in wh["stg_events"].collect()],
             "stg_telemetry": [(region.get(r.asset_id), r.ts) for r in wh["stg_telemetry"].collect()]}
    want = {}
    for model, rows in feeds.items():
        n = Counter((segment, at.date()) for segment, at in rows if at)
        first, last = min(d for _, d in n), max(d for _, d in n)
        for segment in {s for s, _ in n}:
            for i in range((last - first).days + 1):
                day = first + i * DAY
                usual = median(n[segment, day - k * DAY] for k in range(1, 29)) if i >= 28 else None
                if n[segment, day] or usual:
                    low, high = sorted((n[segment, day], usual or 0))
                    want[model, segment, day] = (n[segment, day], usual, usual is not None and high >= 100 and high > 1.5 * low)
    rows = volumes.source_volume_alerts(*(wh[m] for m in ("stg_users", "stg_events", "stg_telemetry", "stg_assets"))).collect()
    assert len(rows) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want


def test_simultaneous_outages_equal_a_look_at_every_start(wh):
    runs, region = incidents.detect_outages(wh["stg_telemetry"]), {a.asset_id: a.region for a in wh["stg_assets"].collect()}
    down = defaultdict(list)
    for r in runs.collect():
        if r.asset_id in region:
            day = dt.datetime.combine(r.start_ts.date(), dt.time())
            while day < r.end_ts:
                down[region[r.asset_id], day.date()].append((max(r.start_ts, day), r.end_ts))
                day += DAY
    want = {}
    for key, parts in down.items():
        at_once = {at: sum(a <= at < b for a, b in parts) for at, _ in parts}
        peak = max(at_once.values())
        fleet = sum(r == key[0] for r in region.values())
        want[key] = (peak, min(at for at, n in at_once.items() if n == peak), fleet, peak / fleet)
    got = incidents.simultaneous_outages_daily(runs, wh["stg_assets"]).collect()
    assert len(got) == len(want) > 0 and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_wind_drift_equals_a_loop_over_hours(wh):
    region, winds = {a.asset_id: a.region for a in wh["stg_assets"].collect()}, defaultdict(dict)
    hourly = uptime.telemetry_hourly_rollup(wh["stg_telemetry"])
    for r in hourly.collect():
        if region.get(r.asset_id) is not None and r.avg_wind_ms is not None and not math.isnan(r.avg_wind_ms):
            winds[region[r.asset_id], r.hour_ts][r.asset_id] = r.avg_wind_ms
    weeks = defaultdict(list)
    for (_, hour), by_asset in winds.items():
        if len(by_asset) >= 3:
            for asset, wind in by_asset.items():
                weeks[asset, hour.date() - hour.weekday() * DAY].append((wind, median(by_asset.values())))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in uptime.wind_sensor_drift_weekly(hourly, wh["stg_assets"]).collect()}
    assert set(got) == set(weeks)
    for key, pairs in weeks.items():
        own, other = (mean(p[i] for p in pairs) for i in (0, 1))
        assert got[key] == (len(pairs), pytest.approx(own), pytest.approx(other), len(pairs) >= 24 and abs(own - other) > 0.2 * other)
