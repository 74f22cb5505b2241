"""Warehouse jobs that write tables: full builds gated by checks, raw ingestion, SQL
publication, derived incidents, the subscription-history merge, the daily refresh and the
dashboard refresh.

Orchestration here is a short loop over model names on the driver; all data work happens
in Spark jobs, and only row counts and check counts come back to the driver.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.operators import dashboards, incidents, quality, revenue
from kpiloom.operators.quarantine import TRUSTED, with_reason
from kpiloom.plans.models import (CORE_MODELS, DEPENDENCIES, MART_MODELS, MODELS,
                                  STAGING_MODELS, STORED_MODELS, UNBUILT_MODELS, Warehouse)
from kpiloom.sources.raw import write_table
from kpiloom.sources.schemas import WAREHOUSE_INPUTS
from kpiloom.sources.snapshots import SnapshotTable

BUILD_STATUS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("checks_run", T.LongType()),
    T.StructField("failed_checks", T.LongType()),
    T.StructField("violations", T.StringType()),
    T.StructField("path", T.StringType()),
])

# Checks that only a faulty model fails; everything else can come from the raw values.
KEY_CHECKS = ("unique", "unique_grain")

LAYER_OF = {**{m: "staging" for m in STAGING_MODELS}, **{m: "core" for m in CORE_MODELS},
            **{m: "marts" for m in MART_MODELS}}


def build_warehouse(spark: SparkSession, raw_dir: str, out_dir: str,
                    as_of: dt.date | str | None = None,
                    suite: list[quality.Check] | None = None,
                    views: tuple[str, ...] = UNBUILT_MODELS) -> DataFrame:
    """Full refresh of the 19 models, layer by layer, each checked before its dependants.

    Facts, marts and the time spine are computed from the upstream models, written to
    ``<out_dir>/<model>`` (replacing the previous table) and read back, so everything
    downstream builds on the stored rows, and two builds into one folder leave one set of tables.
    Models in ``views``, by default the staged tables and their two dimensions, are like database views
    not copied but checked and used lazily (pass ``views=()`` to store every model).

    A model is ``built`` even if checks find violations, since most come from the raw values.
    It is ``failed``, and its dependants are ``skipped``, if it cannot be computed, if a stored
    model has a fraction out of range, or if it repeats its key although nothing upstream
    repeats one. Returns one row per model: ``(model, layer, kind, status, row_count,
    checks_run, failed_checks, violations, path)``; ``violations`` names each failed check, and
    ``path`` the folder of a stored table.
    """
    suite = quality.default_suite() if suite is None else suite
    wh = Warehouse.from_folder(spark, raw_dir, as_of)
    status: dict[str, str] = {}
    repeats: dict[str, bool] = {}
    rows = []
    for model in MODELS:
        kind = "view" if model in views else "table"
        upstream = [d for d in DEPENDENCIES[model] if d in status]
        repeats[model] = any(repeats[d] for d in upstream)
        if any(status[d] != "built" for d in upstream):
            status[model] = "skipped"
            rows.append((model, LAYER_OF[model], kind, "skipped", None, 0, 0, None, None))
            continue
        checks = [c for c in suite if c.model == model]
        try:
            if kind == "table":
                path = f"{out_dir.rstrip('/')}/{model}"
                write_table(wh[model], path)
                wh.pin(model, spark.read.parquet(path))
            report = quality.quality_report(wh.models([model] + [c.parent for c in checks
                                                                 if c.parent]), checks)
            # The row count travels with the failed checks, so each model costs one job.
            size = wh[model].agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit("row_count").alias("check"),
                F.lit("").alias("columns"), "failures", F.lit(False).alias("passed"))
            found = report.filter(~F.col("passed")).unionByName(size).collect()
        except PySparkException as error:
            status[model] = "failed"
            rows.append((model, LAYER_OF[model], kind, "failed", None, 0, 0, str(error)[:500], None))
            continue
        row_count = next(r["failures"] for r in found if r["check"] == "row_count")
        failed = [r for r in found if r["check"] != "row_count"]
        repeated = any(r["check"] in KEY_CHECKS for r in failed)
        faulty = model in STORED_MODELS and (
            repeated and not repeats[model] or any(r["check"] == "range" for r in failed))
        repeats[model] |= repeated
        status[model] = "failed" if faulty else "built"
        rows.append((model, LAYER_OF[model], kind, status[model], row_count, len(checks), len(failed),
                     "; ".join(f"{r['check']}({r['columns']})={r['failures']}" for r in failed) or None,
                     f"{out_dir.rstrip('/')}/{model}" if kind == "table" else None))
    return spark.createDataFrame(rows, BUILD_STATUS_SCHEMA)


def ingest_raw_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Read the six raw tables with their declared schemas and write the staged tables.

    Reading fails if a declared column is missing or has an incompatible type. Staged tables
    replace earlier versions; staging is deterministic, so a rerun after a stop writes the
    same tables. Returns ``(table_name, rows_read, rows_staged)``.
    """
    wh = Warehouse.from_folder(spark, raw_dir)
    staged_of = dict(zip(WAREHOUSE_INPUTS, ("stg_users", "stg_subscriptions", "stg_events",
                                            "stg_assets", "stg_telemetry", "stg_incidents")))
    rows = []
    for table in WAREHOUSE_INPUTS:
        raw = wh.raw[table]
        model = staged_of[table]
        path = f"{out_dir.rstrip('/')}/{model}"
        write_table(wh[model], path)
        rows.append((table, raw.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_staged bigint")


def quarantine_failing_rows(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Store every staged model split by the staging checks, and count the rows by reason.

    Each model is read and written once, to ``<out_dir>/<model>`` with one folder per reason, replacing
    earlier tables: ``trusted_rows`` and ``quarantined_rows`` read the two parts. Returns
    ``(model, reason, row_count)``; a model's counts add up to its staged rows.
    """
    wh = Warehouse.from_folder(spark, raw_dir)
    counts = []
    for model in STAGING_MODELS:
        write_table(with_reason(model, wh[model], wh["stg_assets"]), f"{out_dir.rstrip('/')}/{model}", ["reason"])
        counts.append(_split_rows(spark, out_dir, model, wh[model]).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(model).alias("model"), "reason", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def _split_rows(spark: SparkSession, out_dir: str, model: str, like: DataFrame) -> DataFrame:
    schema = T.StructType([*like.schema.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{model}")


def trusted_rows(spark: SparkSession, out_dir: str, model: str) -> DataFrame:
    """The rows of a staged model that passed all staging checks."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{model}").filter(F.col("reason") == TRUSTED).drop("reason")


def quarantined_rows(spark: SparkSession, out_dir: str, model: str) -> DataFrame:
    """The rows of a staged model that were set aside, with the reason."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{model}").filter(F.col("reason") != TRUSTED)


def publish_models(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Register each model as a temporary view under its name and report
    ``(model, row_count)``. The counts are one lazy union; nothing runs until it is read."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("model"), "row_count") for name, df in models.items()]
    return reduce(DataFrame.unionByName, counts)


def query_published(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL over the published models with named parameters bound as ``:name``."""
    return spark.sql(sql, args=params or None)


def write_derived_incidents(spark: SparkSession, raw_dir: str, out_path: str,
                            min_hours: int = incidents.MIN_INCIDENT_HOURS) -> DataFrame:
    """Derive incidents from telemetry and write them to ``out_path``, replacing the
    previous table. The derivation is deterministic, so a rerun gives an identical table."""
    wh = Warehouse.from_folder(spark, raw_dir)
    write_table(incidents.derive_incidents(wh["stg_telemetry"], min_hours), out_path)
    return spark.read.parquet(out_path)


def merge_plan_changes(spark: SparkSession, history_path: str, plan_changes: DataFrame,
                       plans: DataFrame,
                       initial: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert plan changes into the subscription history table, keyed by subscription id.

    ``initial`` holds staged subscriptions; it is needed when the table does not exist yet, and
    later adds the subscriptions that are not known so far. The subscriptions as they were
    before any change are kept in ``<history_path>.subscriptions`` and all changes in
    ``<history_path>.applied`` (a change id seen again replaces its earlier version). Only the
    periods of subscriptions that are new or named by a change of this merge are computed
    again; all others are carried over. Merging the same changes again leaves the table
    unchanged. Changes that name no subscription are written to ``<history_path>.rejected``
    (replacing the previous list) and apply once their subscription arrives.
    Returns ``(history, rejected)``.
    """
    base = history_path.rstrip("/")
    history, known, applied = (SnapshotTable(spark, base + end) for end in ("", ".subscriptions", ".applied"))
    changes = plan_changes.select("change_id", "subscription_id", "new_plan_id", "change_date")
    touched = changes.select("subscription_id")
    first = not history.exists()
    if first and initial is None:
        raise FileNotFoundError(f"no subscription history at {history_path}")
    if applied.exists():
        earlier = applied.read()
        touched = touched.unionByName(earlier.join(changes, "change_id", "left_semi").select("subscription_id"))
        changes = changes.unionByName(earlier.join(changes, "change_id", "left_anti"))
    if not first and not known.exists():
        known.write(history.read(version=1))
    if initial is not None:
        if not first:
            added = initial.join(history.read(), "subscription_id", "left_anti")
            touched = touched.unionByName(added.select("subscription_id"))
        earlier = known.read() if known.exists() else initial.limit(0)
        known.write(earlier.unionByName(initial.join(earlier, "subscription_id", "left_anti")))
    applied.write(changes)
    subscriptions, changes = known.read(), applied.read()
    if first:
        closed, opened, _ = revenue.plan_change_rows(subscriptions, changes, plans)
        history.write(closed.unionByName(opened))
    else:
        touched = touched.distinct()
        affected = changes.join(touched, "subscription_id", "left_semi")
        closed, opened, _ = revenue.plan_change_rows(
            subscriptions.join(touched, "subscription_id", "left_semi"), affected, plans)
        replaced = touched.unionByName(affected.select(F.col("change_id").alias("subscription_id")))
        kept = history.read().join(replaced, "subscription_id", "left_anti")
        history.write(kept.unionByName(closed).unionByName(opened))
    rejected = (changes.join(subscriptions, "subscription_id", "left_anti")
                .select("change_id", "subscription_id", F.lower("new_plan_id").alias("plan_id"),
                        F.to_date("change_date").alias("change_day")))
    rejected_path = f"{history_path.rstrip('/')}.rejected"
    write_table(rejected, rejected_path)
    return history.read(), spark.read.parquet(rejected_path)


def latest_slot(now: dt.datetime, hour: int = 6) -> dt.datetime:
    """The most recent daily run time (``hour``:00 UTC) at or before ``now``. Missed earlier
    days are not returned: the refresh always rebuilds everything, so there is no backfill."""
    slot = now.replace(hour=hour, minute=0, second=0, microsecond=0)
    return slot if slot <= now else slot - dt.timedelta(days=1)


def scheduled_daily_refresh(spark: SparkSession, raw_dir: str, out_root: str,
                            now: dt.datetime | None = None, retries: int = 1,
                            retry_delay_s: float = 120.0,
                            build: Callable[..., DataFrame] = build_warehouse) -> DataFrame:
    """One daily 06:00 UTC run of the full refresh, retried once after two minutes if it stops
    or a model fails.

    The run writes to ``<out_root>/run_date=<YYYY-MM-DD>``; rerunning the same day replaces
    that folder. Returns the build status with ``run_date`` and ``attempt`` columns.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_date = latest_slot(now).date()
    out_dir = f"{out_root.rstrip('/')}/run_date={run_date.isoformat()}"
    for attempt in range(1, retries + 2):
        try:
            status = build(spark, raw_dir, out_dir, as_of=run_date)
            rows = status.collect()
            if attempt <= retries and any(r["status"] == "failed" for r in rows):
                time.sleep(retry_delay_s)
                continue
            status = spark.createDataFrame(rows, status.schema)
            return status.select(F.lit(run_date).alias("run_date"),
                                 F.lit(attempt).alias("attempt"), "*")
        except Exception:
            if attempt > retries:
                raise
            time.sleep(retry_delay_s)
    raise AssertionError("unreachable")


def dashboard_refresh(spark: SparkSession, raw_dir: str, out_dir: str,
                      as_of: dt.date | str | None = None, days_back: int = 60,
                      region: str = "north_sea") -> DataFrame:
    """Write the four dashboard data sets (monthly revenue, trailing daily actives, region
    list and regional uptime) and report ``(dataset, row_count)``."""
    wh = Warehouse.from_folder(spark, raw_dir, as_of)
    sets = {
        "monthly_revenue": dashboards.monthly_revenue(wh["mart_revenue_summary_monthly"]),
        "dau_trailing": dashboards.dau_trailing(wh["fct_usage_daily"], as_of, days_back),
        "list_regions": dashboards.list_regions(wh["dim_asset"]),
        "uptime_by_region": dashboards.uptime_by_region(wh["mart_uptime_region_daily"], region,
                                                        days_back),
    }
    rows = []
    for name, df in sets.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(df, path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "dataset string, row_count bigint")



# DuckDB statement of the ingestion counts: raw rows and staged rows per table.
INGEST_RAW_TABLES_SQL = """
select 'app_users' as table_name, (select count(*) from app_users) as rows_read,
       (select count(*) from stg_users) as rows_staged
union all select 'subscriptions', (select count(*) from subscriptions),
       (select count(*) from stg_subscriptions)
union all select 'product_events', (select count(*) from product_events),
       (select count(*) from stg_events)
union all select 'assets', (select count(*) from assets), (select count(*) from stg_assets)
union all select 'telemetry', (select count(*) from telemetry), (select count(*) from stg_telemetry)
union all select 'incidents', (select count(*) from incidents), (select count(*) from stg_incidents)
"""
