"""Telemetry rollups, incident numbering and the quarantine against plain loops over the sample rows."""

import re
from collections import Counter, defaultdict

import pytest
from conftest import day, raw_tables, ts

from kpiloom.operators import incidents, uptime
from kpiloom.plans import warehouse
from kpiloom.plans.models import STAGING_MODELS, Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def wh(spark, folder):
    return Warehouse.from_folder(spark, folder)


def test_hourly_rollup_equals_a_loop_and_ignores_second_deliveries(wh):
    readings, hours = wh["stg_telemetry"], defaultdict(list)
    for r in set(readings.collect()):
        hours[r.asset_id, r.ts.replace(minute=0, second=0, microsecond=0)].append(r)
    got = {(r.asset_id, r.hour_ts): tuple(r)[2:] for r in uptime.telemetry_hourly_rollup(readings).collect()}
    again = {(r.asset_id, r.hour_ts): tuple(r)[2:] for r in uptime.telemetry_hourly_rollup(readings.unionByName(readings)).collect()}
    assert set(got) == set(again) == set(hours)
    for key, rows in hours.items():
        wind = [r.wind_speed_ms for r in rows if r.wind_speed_ms is not None]
        want = (len(rows), sum(r.status != "up" for r in rows), *((sum(wind) / len(wind), min(wind), max(wind)) if wind else (None,) * 3))
        assert got[key] == pytest.approx(want) and again[key] == pytest.approx(want)


def test_lost_capacity_weighs_turbines_by_size(spark):
    asset = lambda i, kind, region, kw: dict(asset_id=i, asset_type=kind, region=region, capacity_kw=kw, installed_at=day(1, 1))
    reading = lambda i, hour, minute, status: dict(asset_id=i, ts=ts(1, 31, hour, minute), status=status, wind_speed_ms=1.0)
    wh = Warehouse(raw_tables(spark, assets=[asset("A", "turbine", "channel", 4000), asset("B", "turbine", "channel", 2000),
                                             asset("C", "met_station", "channel", 9), asset("D", "turbine", None, 0)],
                              telemetry=[reading("A", 1, 0, "down"), reading("A", 1, 30, "up"), reading("A", 2, 0, "up"), reading("B", 1, 0, None),
                                         reading("C", 1, 0, "down"), reading("D", 1, 0, "up"), reading("unknown", 1, 0, "down")]))
    got = {r.region: tuple(r)[2:] for r in uptime.lost_capacity_monthly(wh["fct_asset_uptime_hourly"], wh["stg_assets"]).collect()}
    assert got == {"channel": pytest.approx((10.0, 4.0, 0.6)), None: (0.0, 0.0, None)}


def test_incidents_are_numbered_in_order(wh):
    numbered = incidents.number_incidents(incidents.detect_outages(wh["stg_telemetry"]))
    rows = sorted(numbered.collect(), key=lambda r: (r.asset_id.encode(), r.start_ts))
    assert rows and [r.incident_id for r in rows] == [f"I{i + 1:08d}" for i in range(len(rows))]


def reason_of(model: str, r, assets: set) -> str:
    allowed = {"signup_channel": "organic paid_search referral partner direct", "plan_id": "free basic pro enterprise",
               "event_type": "login view_dashboard export_report create_alert billing_view", "asset_type": "turbine met_station edge_gateway",
               "region": "north_sea irish_sea channel atlantic", "status": "up down", "severity": "low medium high",
               "cause": "maintenance network hardware weather"}
    optional = {"country", "end_date", "billing_period", "price_gbp", "installed_at", "wind_speed_ms", "duration_hours"}
    values = r.asDict()
    if any(v is None for c, v in values.items() if c not in optional):
        return "missing"
    if any(values[c] not in names.split() for c, names in allowed.items() if c in values):
        return "unexpected"
    if model in ("stg_telemetry", "stg_incidents") and r.asset_id not in assets:
        return "orphan"
    return "interval" if model == "stg_incidents" and r.end_ts <= r.start_ts else "trusted"


def test_quarantine_splits_every_staged_row_once(spark, folder, wh, tmp_path):
    out, assets, want = str(tmp_path), {r.asset_id for r in wh["stg_assets"].collect()}, Counter()
    for model in STAGING_MODELS:
        seen = set()
        for r in wh[model].collect():
            reason = reason_of(model, r, assets)
            if model == "stg_events" and reason == "trusted":
                reason = "repeated" if r.event_id in seen else reason
                seen.add(r.event_id)
            want[model, reason] += 1
    got = {(r.model, r.reason): r.row_count for r in warehouse.quarantine_failing_rows(spark, folder, out).collect()}
    assert got == want
    for model in STAGING_MODELS:
        trusted, rest = warehouse.trusted_rows(spark, out, model), warehouse.quarantined_rows(spark, out, model)
        assert trusted.columns == wh[model].columns and trusted.count() + rest.count() == wh[model].count()
        assert sorted(map(repr, trusted.unionByName(rest.drop("reason")).collect())) == sorted(map(repr, wh[model].collect()))


def test_reported_hours_are_counted_without_a_row_per_hour(spark, capsys):
    rows = [("A1", ts(1, 1, h, minute)) for h in (0, 5, 23) for minute in (0, 59)] + [("A1", ts(1, 2, 0))]
    readings = spark.createDataFrame(rows, "asset_id string, ts timestamp_ntz")
    assets = spark.createDataFrame([("A1",)], "asset_id string")
    covered = uptime.telemetry_coverage_daily(assets, readings, ts(1, 1, 0), ts(1, 2, 3))
    assert sorted(tuple(r)[2:] for r in covered.collect()) == [(4, 1, 3), (24, 3, 21)]
    covered.explain()
    groupings = re.findall(r"HashAggregate\(keys=\[(.*?)\]", capsys.readouterr().out)
    assert groupings and not any("hour" in keys for keys in groupings)
