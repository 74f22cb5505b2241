"""Each check kind reports seeded violations and ignores what it must let pass."""

from conftest import day, raw_tables, ts

from kpiloom.operators import quality
from kpiloom.plans.models import MODELS, Warehouse


def test_not_null(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "c string")
    assert quality.check_not_null(df, "c").count() == 2
    summary = {r.column_name: (r.failures, r.passed)
               for r in quality.not_null_summary(df.withColumn("d", df.c.isNull()),
                                                 ["c", "d"]).collect()}
    assert summary == {"c": (2, False), "d": (0, True)}


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string")
    assert quality.check_unique(df, "c").collect() == [("a", 2)]


def test_accepted_values_is_exact_and_null_passes(spark):
    df = spark.createDataFrame([("up",), ("up\t",), ("down",), (None,), ("UP",), ("UP",)],
                               "s string")
    got = dict(quality.check_accepted_values(df, "s", ("up", "down")).collect())
    assert got == {"up\t": 1, "UP": 2}


def test_relationships_null_child_passes(spark):
    child = spark.createDataFrame([("A1",), ("A9",), ("A9",), (None,)], "asset_id string")
    parent = spark.createDataFrame([("A1",), ("A1",)], "asset_id string")
    assert quality.check_relationships(child, "asset_id", parent, "asset_id").count() == 2


def test_unique_grain_groups_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, None), (None, None), ("b", 1)],
                               "k string, t int")
    assert sorted(quality.check_unique_grain(df, ["k", "t"]).collect(),
                  key=repr) == sorted([("a", 1, 2), (None, None, 2)], key=repr)


def _combines_before_the_shuffle(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    return "Aggregate" in plan[plan.index("Exchange hashpartitioning"):]


def test_grain_keys_are_dealt_out_before_they_are_counted(spark, capsys):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "k string, t int")
    assert not _combines_before_the_shuffle(quality.check_unique_grain(df, ["k", "t"]), capsys)


def test_values_are_dealt_out_before_they_are_counted(spark, capsys):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    assert not _combines_before_the_shuffle(quality.check_unique(df, "c"), capsys)


def test_interval_order(spark):
    rows = [("I1", ts(1, 1, 5), ts(1, 1, 3)), ("I2", ts(1, 1, 5), ts(1, 1, 5)),
            ("I3", ts(1, 1, 5), ts(1, 1, 6)), ("I4", ts(1, 1, 5), None)]
    df = spark.createDataFrame(rows, "incident_id string, start_ts timestamp_ntz, "
                                     "end_ts timestamp_ntz")
    got = [r.incident_id for r in quality.check_interval_order(df, "start_ts", "end_ts")
           .orderBy("incident_id").collect()]
    assert got == ["I1", "I2"]


def test_range_bounds_pass(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (1.2,), (-0.1,)], "x double")
    assert sorted(r.x for r in quality.check_range(df, ["x"]).collect()) == [-0.1, 1.2]


def test_non_negative(spark):
    df = spark.createDataFrame([(0, 1.0), (None, None), (-1, 2.0), (3, -0.5)],
                               "a int, b double")
    assert quality.check_non_negative(df, ["a", "b"]).count() == 2


def test_suite_has_every_check():
    suite = quality.default_suite()
    assert len(suite) == 122
    kinds = {}
    for check in suite:
        kinds[check.kind] = kinds.get(check.kind, 0) + 1
    assert kinds == {"not_null": 83, "unique": 10, "accepted_values": 10, "relationships": 6,
                     "interval_order": 2, "unique_grain": 4, "range": 4, "non_negative": 3}
    assert {c.model for c in suite} <= set(MODELS)


def _clean_warehouse(spark):
    users = [dict(user_id="U1", created_at=day(1, 1), country="UK", signup_channel="organic")]
    subs = [dict(subscription_id="S1", user_id="U1", plan_id="pro", billing_period="monthly",
                 price_gbp=49, start_date=day(1, 2), end_date=day(1, 5))]
    events = [dict(event_id="E1", user_id="U1", event_type="login", event_ts=ts(1, 3, 10))]
    assets = [dict(asset_id="A1", asset_type="turbine", region="channel",
                   installed_at=day(1, 1, 2023), capacity_kw=3000)]
    readings = [dict(asset_id="A1", ts=ts(1, 3, h), status="down" if h in (4, 5) else "up",
                     wind_speed_ms=4.0) for h in range(8)]
    logged = [dict(incident_id="I1", asset_id="A1", start_ts=ts(1, 3, 4), end_ts=ts(1, 3, 6),
                   duration_hours=2, severity="low", cause="network")]
    return raw_tables(spark, app_users=users, subscriptions=subs, product_events=events,
                      assets=assets, telemetry=readings, incidents=logged)


def test_report_passes_on_clean_models(spark):
    report = quality.quality_report(Warehouse(_clean_warehouse(spark)).models())
    failed = report.filter("not passed").collect()
    assert report.count() == 122
    assert failed == []


def test_report_counts_seeded_faults(spark):
    wh = Warehouse(_clean_warehouse(spark))
    # Made-up faults for the test: an inverted incident and an uptime above 1.
    bad_incidents = wh["stg_incidents"].unionByName(spark.createDataFrame(
        [("I2", "A1", ts(1, 3, 9), ts(1, 3, 7), 2, "low", "network")],
        wh["stg_incidents"].schema))
    wh.pin("stg_incidents", bad_incidents)
    daily = wh["fct_asset_uptime_daily"]
    wh.pin("fct_asset_uptime_daily", daily.withColumn("uptime_pct", daily.uptime_pct * 1.2 + 0.5))
    report = {(r.model, r.check): r.failures
              for r in quality.quality_report(wh.models()).filter("not passed").collect()}
    # The faults also flow into the downstream models, whose own checks catch them.
    assert report == {("stg_incidents", "interval_order"): 1,
                      ("fct_incidents", "interval_order"): 1,
                      ("fct_asset_uptime_daily", "range"): 1,
                      ("mart_uptime_region_daily", "range"): 1,
                      ("mart_worst_assets_daily", "range"): 1}



def test_subscribers_match_the_flag(spark):
    from kpiloom.operators import usage
    from kpiloom.plans.models import Warehouse as W
    users = [dict(user_id=u, created_at=day(1, 1), country="UK", signup_channel="direct")
             for u in ("U1", "U2", "U3")]
    subs = [dict(subscription_id=f"S{i}", user_id=u, plan_id="pro", billing_period="monthly",
                 price_gbp=1, start_date=day(1, 2), end_date=None)
            for i, u in enumerate(["U1", "U1", "U9", None])]
    wh = W(raw_tables(spark, app_users=users, subscriptions=subs))
    flags = dict(usage.flag_subscribers(wh["stg_users"], wh["stg_subscriptions"]).collect())
    assert flags == {"U1": True, "U2": False, "U3": False}
    held = usage.subscribers(wh["stg_users"], wh["stg_subscriptions"]).collect()
    assert [r.user_id for r in held] == ["U1"]
