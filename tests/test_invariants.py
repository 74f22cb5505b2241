"""The scalable formulations agree with brute-force versions on small random inputs that
include NULLs, overlaps, inverted intervals, repeats and readings exactly an hour apart."""

import datetime as dt
import random

from conftest import raw_tables

from kpiloom.operators import incidents, revenue, staging

BASE = dt.datetime(2025, 1, 1)


def _random_subscriptions(rng: random.Random, n: int):
    rows = []
    for i in range(n):
        start = None if rng.random() < 0.05 else BASE + dt.timedelta(days=rng.randrange(40))
        end = None
        if start is not None and rng.random() < 0.8:
            end = start + dt.timedelta(days=rng.randrange(-3, 25))
        rows.append(dict(
            subscription_id=f"S{i}", user_id=None if rng.random() < 0.05 else f"U{rng.randrange(6)}",
            plan_id="basic", billing_period=rng.choice(["monthly", "annual", "none", "Monthly"]),
            price_gbp=None if rng.random() < 0.1 else rng.choice([0, 19, 49, 499]),
            start_date=start, end_date=end))
    return rows


def _brute_force_mrr(rows, as_of):
    starts = [r["start_date"].date() for r in rows if r["start_date"] is not None]
    ends = [r["end_date"].date() for r in rows if r["end_date"] is not None]
    lo, hi = min(starts), (max(ends) if ends else as_of)
    out = {}
    d = lo
    while d < hi:
        active = []
        for r in rows:
            s = r["start_date"].date() if r["start_date"] else None
            e = r["end_date"].date() if r["end_date"] else None
            if s is not None and s <= d and (e is None or d < e):
                bp = r["billing_period"].lower()
                p = r["price_gbp"]
                rate = (None if p is None else p / 12.0) if bp == "annual" else \
                    (None if p is None else float(p)) if bp == "monthly" else 0.0
                active.append((r["user_id"], rate))
        if active:
            rates = [x for _, x in active if x is not None]
            mrr = sum(rates) if rates else None
            paying = len({u for u, x in active if u is not None and x is not None and x > 0})
            out[d] = (None if mrr is None else round(mrr, 6), paying)
        d += dt.timedelta(days=1)
    return out


def test_mrr_sweep_equals_day_by_day_loop(spark):
    rng = random.Random(7)
    for trial in range(6):
        rows = _random_subscriptions(rng, 25)
        as_of = dt.date(2025, 2, 20)
        raw = raw_tables(spark, subscriptions=rows)
        got = revenue.fct_mrr_daily(staging.stg_subscriptions(raw["subscriptions"]), as_of)
        got = {r.date_day: (None if r.mrr_gbp is None else round(r.mrr_gbp, 6), r.paying_users)
               for r in got.collect()}
        assert got == _brute_force_mrr(rows, as_of), trial


def _brute_force_runs(readings):
    down = sorted({(a, t) for a, t, s in readings if s is not None and s.lower() == "down"})
    runs, current = [], None
    for asset, t in down:
        if current and current[0] == asset and t - current[2] <= dt.timedelta(hours=1):
            current[2] = t
        else:
            if current:
                runs.append(current)
            current = [asset, t, t]
    if current:
        runs.append(current)
    out = []
    for asset, first, last in runs:
        end = last + dt.timedelta(hours=1)
        out.append((asset, first, end, int((end - first).total_seconds() // 3600)))
    return sorted(out)


def test_outage_runs_equal_reading_by_reading_scan(spark):
    rng = random.Random(11)
    readings = []
    for asset in ("A0", "A1", "A2"):
        t = BASE
        for _ in range(150):
            # Steps of exactly one hour, less, and more; some readings repeat.
            t += rng.choice([dt.timedelta(hours=1), dt.timedelta(minutes=rng.randrange(1, 59)),
                             dt.timedelta(minutes=61), dt.timedelta(hours=3)])
            status = rng.choice(["up", "down", "down", "DOWN", None, "unknown"])
            readings.append((asset, t, status))
            if rng.random() < 0.05:
                readings.append((asset, t, status))
    raw = raw_tables(spark, telemetry=[dict(asset_id=a, ts=t, status=s) for a, t, s in readings])
    got = incidents.detect_outages(staging.stg_telemetry(raw["telemetry"])).collect()
    assert sorted(tuple(r) for r in got) == _brute_force_runs(readings)


def test_incident_numbers_are_gapless_in_asset_then_start_order(spark):
    rows = [(f"A{a}", BASE + dt.timedelta(hours=h), BASE + dt.timedelta(hours=h + 1), 1)
            for a in (3, 1, 2, 10) for h in range(0, 30, 3)]
    runs = spark.createDataFrame(rows, "asset_id string, start_ts timestamp_ntz, "
                                       "end_ts timestamp_ntz, duration_hours bigint")
    numbered = incidents.number_incidents(runs).orderBy("incident_id").collect()
    assert [r.incident_id for r in numbered] == [f"I{i:08d}" for i in range(1, len(rows) + 1)]
    assert [(r.asset_id, r.start_ts) for r in numbered] == sorted((a, s) for a, s, _, _ in rows)


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    from kpiloom.plans import jobs
    folder = f"{data_root}/sf0.001"
    names = ("detect_outages", "telemetry_coverage_daily", "asset_hour_grid",
             "fct_usage_daily", "fct_asset_uptime_daily", "mart_retention_cohorts")
    before = {n: sorted(getattr(jobs, n)(spark, folder).collect(), key=repr) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = {n: sorted(getattr(jobs, n)(spark, folder).collect(), key=repr)
                 for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before


def test_a_hot_asset_reaches_the_run_window_as_one_row_per_hour(spark):
    from pyspark.sql import functions as F
    # One asset reports every second for two days (most of all rows come from it) with
    # long down stretches; ordinary assets report hourly.
    seconds = 2 * 24 * 3600
    hot = (spark.range(seconds)
           .select(F.lit("A00000000").alias("asset_id"),
                   (F.lit(BASE).cast("timestamp_ntz")
                    + F.make_dt_interval(secs=F.col("id").cast("int"))).alias("ts"),
                   F.when((F.col("id") % 36000) < 9000, "down").otherwise("up").alias("status"),
                   F.lit(None).cast("double").alias("wind_speed_ms")))
    ordinary = (spark.range(2 * seconds // 3600 * 48)
                .select(F.concat(F.lit("A"), (F.col("id") % 96).cast("string")).alias("asset_id"),
                        (F.lit(BASE).cast("timestamp_ntz")
                         + F.make_dt_interval(hours=(F.col("id") / 96).cast("int"))).alias("ts"),
                        F.when(F.col("id") % 7 == 0, "down").otherwise("up").alias("status"),
                        F.lit(1.0).alias("wind_speed_ms")))
    readings = staging.stg_telemetry(hot.unionByName(ordinary))
    per_hour = incidents.down_hours(readings)
    assert per_hour.filter("asset_id = 'A00000000'").count() <= 48
    runs = incidents.detect_outages(readings).filter("asset_id = 'A00000000'").collect()
    # 9000 down seconds every 10 hours: 2.5-hour stretches starting at hours 0, 10, 20, ...
    assert [(r.start_ts - BASE).total_seconds() / 3600 for r in runs] == [0, 10, 20, 30, 40]
    assert {r.duration_hours for r in runs} == {3}


def test_results_survive_repartitioning(spark, data_root):
    from kpiloom.plans.models import MODELS, Warehouse
    from kpiloom.sources.raw import RawTables
    folder = f"{data_root}/sf0.001"
    plain = Warehouse(RawTables(spark, folder))
    source = RawTables(spark, folder)
    shuffled = RawTables.from_frames(spark, {
        t: source[t].repartition(7) for t in ("app_users", "subscriptions", "product_events",
                                              "assets", "telemetry", "incidents")})
    moved = Warehouse(shuffled)
    for name in ("fct_mrr_daily", "mart_retention_cohorts", "mart_worst_assets_daily",
                 "dim_time_spine", "mart_mttr_region_daily"):
        assert name in MODELS
        want = sorted(plain[name].collect(), key=repr)
        got = sorted(moved[name].collect(), key=repr)
        assert [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got] == \
            [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in want], name
    runs = incidents.number_incidents(incidents.detect_outages(moved["stg_telemetry"]))
    assert sorted(runs.collect()) == sorted(
        incidents.number_incidents(incidents.detect_outages(plain["stg_telemetry"])).collect())


def test_empty_inputs_give_empty_models(spark):
    from kpiloom.operators import metrics as m
    from kpiloom.plans.models import MODELS, Warehouse
    wh = Warehouse(raw_tables(spark), as_of="2025-01-01")
    for name in MODELS:
        assert wh[name].count() == 0, name
    assert m.metric_grid(wh["fct_mrr_daily"], wh["fct_usage_daily"],
                         wh["fct_asset_uptime_daily"]).count() == 0
    assert incidents.detect_outages(wh["stg_telemetry"]).count() == 0


def test_severity_bands_and_grid_bounds(spark):
    from kpiloom.operators import uptime
    runs = spark.createDataFrame([("A", BASE, BASE, h) for h in range(1, 9)],
                                 "asset_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
                                 "duration_hours bigint")
    bands = {r.duration_hours: r.severity for r in incidents.classify_severity(runs).collect()}
    assert bands == {1: "low", 2: "low", 3: "medium", 6: "medium", 7: "high", 8: "high",
                     4: "medium", 5: "medium"}
    assert [r.duration_hours for r in incidents.suppress_blips(runs, 3).collect()] == [
        3, 4, 5, 6, 7, 8]
    assets = spark.createDataFrame([("A1",), ("A1",), ("A2",)], "asset_id string")
    grid = uptime.asset_hour_grid(assets, BASE, BASE + dt.timedelta(hours=5))
    assert grid.count() == 12
    try:
        uptime.asset_hour_grid(assets, BASE + dt.timedelta(minutes=30), BASE)
    except ValueError:
        pass
    else:
        raise AssertionError("a fractional bound must be rejected")
