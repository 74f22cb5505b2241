"""Warehouse jobs: gated builds, validated ingestion, publication, derived incidents, the
plan-change merge and the daily refresh slot."""

import datetime as dt

import pytest
from conftest import day, raw_tables, ts

from kpiloom.operators import revenue
from kpiloom.operators import quality
from kpiloom.plans import warehouse
from kpiloom.sources.raw import write_table
from kpiloom.plans.models import MODELS, Warehouse
from kpiloom.sources.raw import SchemaMismatch, conform, read_raw
from test_checks import _clean_warehouse


def _write_raw(spark, raw, folder):
    for table in ("app_users", "subscriptions", "product_events", "assets", "telemetry",
                  "incidents", "plans", "plan_changes", "region_baselines"):
        raw[table].write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


@pytest.fixture
def clean_dir(spark, tmp_path):
    folder = str(tmp_path / "raw")
    _write_raw(spark, _clean_warehouse(spark), folder)
    return folder


def test_clean_build_passes_every_model(spark, clean_dir, tmp_path):
    status = warehouse.build_warehouse(spark, clean_dir, str(tmp_path / "out")).collect()
    assert [r.model for r in status] == list(MODELS)
    assert {(r.status, r.failed_checks) for r in status} == {("built", 0)}
    assert sum(r.checks_run for r in status) == 122
    assert spark.read.parquet(str(tmp_path / "out" / "fct_mrr_daily")).count() == 3


def test_dirty_rows_are_reported_and_block_nothing(spark, tmp_path):
    raw = _clean_warehouse(spark)
    # A made-up signup channel outside the accepted list.
    bad_users = raw["app_users"].unionByName(spark.createDataFrame(
        [("U2", day(1, 1), "UK", "carrier_pigeon")], raw["app_users"].schema))
    raw._frames["app_users"] = bad_users
    folder = str(tmp_path / "raw")
    _write_raw(spark, raw, folder)
    suite = [quality.Check("stg_users", "accepted_values", ("signup_channel",), values=quality.SIGNUP_CHANNELS)]
    rows = warehouse.build_warehouse(spark, folder, str(tmp_path / "out"), suite=suite).collect()
    assert {r.status for r in rows} == {"built"}
    users = next(r for r in rows if r.model == "stg_users")
    assert users.failed_checks == 1 and users.violations == "accepted_values(signup_channel)=1"


def test_faulty_model_skips_dependants(spark, clean_dir, tmp_path):
    # A range that no uptime fraction can meet stands in for a faulty daily uptime model.
    suite = [quality.Check("fct_asset_uptime_daily", "range", ("uptime_pct",), lo=2, hi=3)]
    status = {r.model: r.status for r in
              warehouse.build_warehouse(spark, clean_dir, str(tmp_path / "out"), suite=suite).collect()}
    assert status["fct_asset_uptime_daily"] == "failed"
    assert status["mart_uptime_region_daily"] == status["dim_time_spine"] == "skipped"
    assert status["fct_mrr_daily"] == status["mart_retention_cohorts"] == "built"


def test_partitioned_replace_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "n int, p string"), path, ["p"])
    write_table(spark.createDataFrame([(3, "b")], "n int, p string"), path, ["p"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "b")]


def test_rerun_gives_identical_tables(spark, clean_dir, tmp_path):
    out = str(tmp_path / "out")
    warehouse.build_warehouse(spark, clean_dir, out)
    first = sorted(spark.read.parquet(f"{out}/mart_revenue_summary_monthly").collect())
    warehouse.build_warehouse(spark, clean_dir, out)
    assert sorted(spark.read.parquet(f"{out}/mart_revenue_summary_monthly").collect()) == first


def test_ingest_counts_and_schema_validation(spark, clean_dir, tmp_path):
    rows = {r.table_name: (r.rows_read, r.rows_staged) for r in
            warehouse.ingest_raw_tables(spark, clean_dir, str(tmp_path / "staged")).collect()}
    assert rows["telemetry"] == (8, 8)
    assert set(rows) == {"app_users", "subscriptions", "product_events", "assets",
                         "telemetry", "incidents"}
    missing = spark.createDataFrame([("A1",)], "asset_id string")
    with pytest.raises(SchemaMismatch, match="missing column ts"):
        conform(missing, "telemetry")
    wrong = spark.createDataFrame([("A1", "yesterday", "up", 1.0)],
                                  "asset_id string, ts string, status string, wind_speed_ms double")
    with pytest.raises(SchemaMismatch, match="column ts is string"):
        conform(wrong, "telemetry")
    assert read_raw(spark, clean_dir, "telemetry").schema["ts"].dataType.typeName() == \
        "timestamp_ntz"


def test_publish_models_and_bound_parameters(spark, clean_dir):
    wh = Warehouse.from_folder(spark, clean_dir)
    counts = dict(warehouse.publish_models(spark, wh.models()).collect())
    assert set(counts) == set(MODELS) and counts["fct_usage_daily"] == 1
    got = warehouse.query_published(
        spark, "select count(*) from fct_asset_uptime_hourly where is_up = :flag", flag=0)
    assert got.first()[0] == 2


def test_derived_incidents_rerun_is_identical(spark, clean_dir, tmp_path):
    path = str(tmp_path / "derived")
    first = sorted(warehouse.write_derived_incidents(spark, clean_dir, path).collect())
    assert first == [("I00000001", "A1", ts(1, 3, 4), ts(1, 3, 6), 2, "low")]
    assert sorted(warehouse.write_derived_incidents(spark, clean_dir, path).collect()) == first


def test_plan_change_merge_is_idempotent(spark, tmp_path):
    subs = [dict(subscription_id="S1", user_id="U1", plan_id="basic", billing_period="monthly",
                 price_gbp=25, start_date=day(1, 1), end_date=None),
            dict(subscription_id="S2", user_id="U2", plan_id="pro", billing_period="monthly",
                 price_gbp=65, start_date=day(1, 5), end_date=day(9, 1))]
    changes = [dict(change_id="C2", subscription_id="S1", new_plan_id="ENTERPRISE",
                    change_date=day(3, 1)),
               dict(change_id="C1", subscription_id="S1", new_plan_id="pro",
                    change_date=day(2, 1)),
               dict(change_id="C3", subscription_id="S9", new_plan_id="pro",
                    change_date=day(2, 1))]
    plans = [dict(plan_id="pro", billing_period="monthly", price_gbp=65),
             dict(plan_id="enterprise", billing_period="annual", price_gbp=720)]
    raw = raw_tables(spark, subscriptions=subs, plan_changes=changes, plans=plans)
    wh = Warehouse(raw)
    path = str(tmp_path / "history")
    history, rejected = warehouse.merge_plan_changes(
        spark, path, raw["plan_changes"], raw["plans"], initial=wh["stg_subscriptions"])
    want = sorted([
        ("S1", "U1", "basic", dt.date(2025, 1, 1), dt.date(2025, 2, 1), "monthly", 25),
        ("S2", "U2", "pro", dt.date(2025, 1, 5), dt.date(2025, 9, 1), "monthly", 65),
        ("C1", "U1", "pro", dt.date(2025, 2, 1), dt.date(2025, 3, 1), "monthly", 65),
        ("C2", "U1", "enterprise", dt.date(2025, 3, 1), None, "annual", 720),
    ])
    assert sorted(history.collect()) == want
    assert [r.change_id for r in rejected.collect()] == ["C3"]
    again, _ = warehouse.merge_plan_changes(spark, path, raw["plan_changes"], raw["plans"])
    assert sorted(again.collect()) == want
    plain, _ = revenue.apply_plan_changes(wh["stg_subscriptions"], raw["plan_changes"],
                                          raw["plans"])
    assert sorted(plain.collect()) == want


def test_daily_slot_has_no_backfill():
    assert warehouse.latest_slot(dt.datetime(2025, 5, 3, 7, 30)) == dt.datetime(2025, 5, 3, 6)
    assert warehouse.latest_slot(dt.datetime(2025, 5, 3, 5, 59)) == dt.datetime(2025, 5, 2, 6)


def test_refresh_retries_once(spark, clean_dir, tmp_path):
    calls = []

    def flaky(spark_, raw_dir, out_dir, as_of=None):
        calls.append(out_dir)
        if len(calls) == 1:
            raise RuntimeError("lost the cluster")
        return warehouse.build_warehouse(spark_, raw_dir, out_dir, as_of=as_of)

    status = warehouse.scheduled_daily_refresh(
        spark, clean_dir, str(tmp_path / "runs"), now=dt.datetime(2025, 5, 3, 6, 5),
        retry_delay_s=0, build=flaky).collect()
    assert {r.attempt for r in status} == {2}
    assert calls[0].endswith("run_date=2025-05-03")


def test_plan_changes_merged_in_two_sets_equal_one_set(spark, tmp_path):
    subs = [dict(subscription_id="S1", user_id="U1", plan_id="basic", billing_period="monthly",
                 price_gbp=25, start_date=day(1, 1), end_date=None)]
    first = [dict(change_id="C1", subscription_id="S1", new_plan_id="pro", change_date=day(2, 1))]
    second = [dict(change_id="C2", subscription_id="S1", new_plan_id="enterprise",
                   change_date=day(4, 1))]
    plans = [dict(plan_id="pro", billing_period="monthly", price_gbp=65),
             dict(plan_id="enterprise", billing_period="annual", price_gbp=720)]
    raw = raw_tables(spark, subscriptions=subs, plan_changes=first + second, plans=plans)
    wh = Warehouse(raw)
    path = str(tmp_path / "history")
    warehouse.merge_plan_changes(spark, path, raw_tables(spark, plan_changes=first)["plan_changes"],
                                 raw["plans"], initial=wh["stg_subscriptions"])
    merged, _ = warehouse.merge_plan_changes(
        spark, path, raw_tables(spark, plan_changes=second)["plan_changes"], raw["plans"])
    at_once, _ = revenue.apply_plan_changes(wh["stg_subscriptions"], raw["plan_changes"],
                                            raw["plans"])
    assert sorted(merged.collect()) == sorted(at_once.collect())
    assert sorted(r.end_date for r in merged.collect() if r.end_date) == [
        dt.date(2025, 2, 1), dt.date(2025, 4, 1)]


def test_new_subscriptions_enter_the_history_later(spark, tmp_path):
    sub = lambda name: dict(subscription_id=name, user_id=f"U-{name}", plan_id="basic", billing_period="monthly",
                            price_gbp=25, start_date=day(1, 1), end_date=None)
    change = lambda name, of, month: dict(change_id=name, subscription_id=of, new_plan_id="pro", change_date=day(month, 1))
    plans = [dict(plan_id="pro", billing_period="monthly", price_gbp=65)]
    path = str(tmp_path / "history")

    def merge(subs, changes):
        raw = raw_tables(spark, subscriptions=subs, plan_changes=changes, plans=plans)
        return raw, warehouse.merge_plan_changes(spark, path, raw["plan_changes"], raw["plans"],
                                                 initial=Warehouse(raw)["stg_subscriptions"])

    early, late = [change("C1", "S1", 2), change("C2", "S2", 3)], [change("C3", "S1", 4), change("C1", "S3", 5)]
    _, (_, rejected) = merge([sub("S1"), sub("S3")], early)
    assert [r.change_id for r in rejected.collect()] == ["C2"]
    # S2 arrives, with a change that came before it; C1 moves from S1 to S3.
    raw, (history, rejected) = merge([sub("S1"), sub("S2"), sub("S3")], late)
    assert rejected.count() == 0
    both = raw_tables(spark, plan_changes=[early[1], *late])["plan_changes"]
    at_once, _ = revenue.apply_plan_changes(Warehouse(raw)["stg_subscriptions"], both, raw["plans"])
    assert sorted(history.collect(), key=repr) == sorted(at_once.collect(), key=repr)
