"""Incidents: the incident fact, the MTTR mart, and deriving incidents from telemetry
(outage runs, blip suppression, severity bands and gapless numbering)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.dates import day_of, hour_start, hours, whole_hours
from kpiloom.operators.uptime import reported_hours_daily
from kpiloom.session import shared_folder

# Severity bands by whole-hour duration: up to 2 hours is low, up to 6 medium, longer high.
LOW_MAX_HOURS = 2
MEDIUM_MAX_HOURS = 6

# Outages shorter than this many whole hours are treated as transient blips.
MIN_INCIDENT_HOURS = 2

# Incident ids: 'I' followed by the 1-based position, zero-padded to 8 digits.
INCIDENT_ID_FORMAT = "I%08d"


def fct_incidents(stg_incidents: DataFrame) -> DataFrame:
    """The staged incident log with its seven columns."""
    return stg_incidents.select("incident_id", "asset_id", "start_ts", "end_ts",
                                "duration_hours", "severity", "cause")


def mart_mttr_region_daily(incidents: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Per start day, region and asset type: mean time to recovery, incidents, fleet size
    and incidents per 100 assets.

    An incident belongs wholly to its start day with its stored duration. The fleet is the
    number of dimension rows per (region, type), install dates ignored; groups whose region
    or type is NULL find no fleet and have no row.
    """
    assets = dim_asset.select("asset_id", "region", "asset_type")
    fleet = assets.groupBy("region", "asset_type").agg(F.count(F.lit(1)).alias("fleet_assets"))
    per_day = (incidents.join(assets, "asset_id")
               .groupBy(day_of(F.col("start_ts")).alias("date_day"), "region", "asset_type")
               .agg(F.avg("duration_hours").alias("mttr_hours"),
                    F.count(F.lit(1)).alias("incident_count")))
    return (per_day.join(fleet, ["region", "asset_type"])
            .select("date_day", "region", "asset_type", "mttr_hours", "incident_count",
                    "fleet_assets",
                    ((F.col("incident_count") * 100).cast("double")
                     / F.col("fleet_assets")).alias("incidents_per_100_assets")))


def mttr_by_cause_monthly(incidents: DataFrame) -> DataFrame:
    """Per start month and cause: incidents, mean time to recovery (stored durations, NULL
    skipped) and total outage hours, to show which causes cost the most."""
    return (incidents
            .groupBy(F.trunc(day_of(F.col("start_ts")), "month").alias("month_start"), "cause")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.avg("duration_hours").alias("mttr_hours"),
                 F.sum("duration_hours").cast("long").alias("outage_hours")))


def mtbf_by_asset_type_monthly(stg_telemetry: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Mean time between failures: hours with a reading per outage that starts in the month.

    Returns ``(asset_type, month_start, reported_hours, outage_count, mtbf_hours)`` for each
    month with readings; readings of unknown assets are left out, and ``mtbf_hours`` is NULL
    without an outage. Readings are reduced to hours per asset and month before they are
    joined, so an asset that reports every few seconds weighs no more than others.
    """
    month = lambda ts: F.trunc(F.to_date(ts), "month").alias("month_start")
    hours_seen = (reported_hours_daily(stg_telemetry)
                  .groupBy("asset_id", month(F.col("date_day"))).agg(F.sum("reported_hours").alias("reported_hours")))
    outages = (detect_outages(stg_telemetry).groupBy("asset_id", month(F.col("start_ts")))
               .agg(F.count(F.lit(1)).alias("outage_count")))
    types = stg_assets.select("asset_id", "asset_type").dropDuplicates(["asset_id"])
    return (hours_seen.join(outages, ["asset_id", "month_start"], "left").join(types, "asset_id")
            .groupBy("asset_type", "month_start")
            .agg(F.sum("reported_hours").alias("reported_hours"),
                 F.coalesce(F.sum("outage_count"), F.lit(0)).alias("outage_count"))
            .withColumn("mtbf_hours", F.when(F.col("outage_count") > 0,
                                             F.col("reported_hours") / F.col("outage_count"))))


def incident_reconciliation(stg_incidents: DataFrame, outages: DataFrame) -> DataFrame:
    """Match the incident log against outage runs derived from telemetry, on asset and start.

    One row per (asset_id, start_ts) present on either side: the logged incident id and
    stored duration, the derived duration, and ``status`` = 'matched', 'logged_only' (no run
    of down readings starts then) or 'derived_only' (an outage nobody logged). Both inputs
    have one row per outage, so the full outer join is between run-sized tables, however
    many readings lie behind them. Several log rows with the same asset and start each
    appear.
    """
    logged = stg_incidents.select("asset_id", "start_ts", "incident_id",
                                  F.col("duration_hours").cast("long").alias("logged_hours"))
    derived = outages.select("asset_id", "start_ts",
                             F.col("duration_hours").alias("derived_hours"))
    joined = logged.join(derived, ["asset_id", "start_ts"], "full_outer")
    status = (F.when(F.col("incident_id").isNull(), F.lit("derived_only"))
              .when(F.col("derived_hours").isNull(), F.lit("logged_only"))
              .otherwise(F.lit("matched")))
    return joined.select("asset_id", "start_ts", "incident_id", "logged_hours",
                         "derived_hours", status.alias("status"))


def down_hours(stg_telemetry: DataFrame) -> DataFrame:
    """Per asset and clock hour with 'down' readings: the first and last such reading
    (``asset_id``, ``hour``, ``first_ts``, ``last_ts``).

    A partially aggregated hash aggregate: a high-rate asset is reduced to one row per hour
    in each task before the shuffle.
    """
    return (stg_telemetry.filter(F.col("status") == "down")
            .groupBy("asset_id", hour_start(F.col("ts")).alias("hour"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def runs_from_hours(hours_down: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Outage runs from per-hour (first, last) down readings, per asset and, if given, ``within``
    parts that no run may leave.

    Hours of one asset are taken in time order; a gap of more than one hour from the
    previous hour's last down reading starts a new run. Rows of the same asset and hour are
    merged first, so partial results from several loads can be passed together.
    """
    keys = ["asset_id", *within]
    merged = (hours_down.groupBy(*keys, "hour")
              .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
    in_order = Window.partitionBy(*keys).orderBy("first_ts")
    gap_before = F.lag("last_ts").over(in_order)
    starts_run = (gap_before.isNull() | (F.col("first_ts") > gap_before + hours(1))).cast("int")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (merged.select(*keys, "first_ts", "last_ts", starts_run.alias("starts_run"))
            .select(*keys, "first_ts", "last_ts",
                    F.sum("starts_run").over(so_far).alias("run"))
            .groupBy(*keys, "run")
            .agg(F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("last_ts")))
    return runs.select("asset_id", "start_ts", (F.col("last_ts") + hours(1)).alias("end_ts"),
                       whole_hours(F.col("start_ts"), F.col("last_ts") + hours(1))
                       .alias("duration_hours"))


def detect_outages(stg_telemetry: DataFrame) -> DataFrame:
    """Group each asset's 'down' readings into outage runs.

    A gap of more than one hour between consecutive down readings starts a new run; up
    readings in between and midnight do not split one. A run starts at its first down
    reading and ends one hour after its last; ``duration_hours`` is whole hours, rounded
    down. Repeated readings change nothing.

    Two down readings in the same clock hour are less than an hour apart, so they always
    share a run. Readings are therefore first reduced to one (first, last) pair per asset and
    clock hour. The run-splitting window then sees at most one row per asset-hour, so its
    partitions are bounded by the time span, however many readings a single high-rate asset
    sends.
    """
    return runs_from_hours(down_hours(stg_telemetry))


def simultaneous_outages_daily(outages: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Per region and day, the most assets that were down at the same moment, since when, and their
    share of the region's fleet.

    ``outages`` are the runs of ``detect_outages``; an asset is down from a run's start up to, but
    not including, its end. Runs of unknown assets are left out, and assets without a region form a
    group of their own. Runs are cut at midnight, so each day is counted on its own from its first
    moment, and assets that go down or come back at the same moment are one row per task.
    """
    region_day = ["region", "date_day"]
    midnight = lambda day: day.cast("timestamp_ntz")
    last_day = day_of(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    parts = (outages.join(stg_assets.select("asset_id", "region"), "asset_id")
             .select("region", "start_ts", "end_ts", F.explode(F.sequence(day_of(F.col("start_ts")), last_day)).alias("date_day")))
    down = F.struct(F.greatest("start_ts", midnight(F.col("date_day"))).alias("at"), F.lit(1).alias("change"))
    up = F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change"))
    ends_today = F.col("end_ts") < midnight(F.date_add("date_day", 1))
    changes = (parts.select(*region_day, F.explode(F.when(ends_today, F.array(down, up)).otherwise(F.array(down))).alias("c"))
               .groupBy(*region_day, "c.at").agg(F.sum("c.change").alias("change")))
    so_far = Window.partitionBy(*region_day).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = (changes.select(*region_day, "at", F.sum("change").over(so_far).alias("n"))
             .groupBy(*region_day).agg(F.min(F.struct((-F.col("n")).alias("below"), "at")).alias("peak"))
             .select(*region_day, (-F.col("peak.below")).alias("peak_assets_down"), F.col("peak.at").alias("peak_start")))
    fleet = stg_assets.groupBy(F.col("region").alias("of")).agg(F.count(F.lit(1)).alias("fleet_assets"))
    return (peaks.join(fleet, F.col("region").eqNullSafe(F.col("of")))
            .select(*region_day, "peak_assets_down", "peak_start", "fleet_assets", (F.col("peak_assets_down") / F.col("fleet_assets")).alias("peak_share")))


def suppress_blips(outages: DataFrame, min_hours: int = MIN_INCIDENT_HOURS) -> DataFrame:
    """Keep the runs lasting at least ``min_hours`` whole hours."""
    return outages.filter(F.col("duration_hours") >= min_hours)


def classify_severity(outages: DataFrame) -> DataFrame:
    """Add ``severity``: low up to 2 hours, medium up to 6, high beyond."""
    duration = F.col("duration_hours")
    return outages.withColumn(
        "severity",
        F.when(duration <= LOW_MAX_HOURS, "low")
        .when(duration <= MEDIUM_MAX_HOURS, "medium")
        .otherwise("high"))


def number_incidents(outages: DataFrame) -> DataFrame:
    """Prefix gapless ids, 'I' plus 8 digits from 1, in asset then start order.

    No task sees all runs or all assets. Runs are numbered within their asset. The assets' run
    counts are dealt into ranges of asset ids, which are stored so that they stay as they are; an
    asset's first number is what the earlier ranges hold plus the running count within its own.
    Only one number per range is ordered as a whole.
    """
    within = Window.partitionBy("asset_id").orderBy("start_ts", "end_ts")
    shared_folder(outages.sparkSession)
    ranges = (outages.groupBy("asset_id").agg(F.count(F.lit(1)).alias("runs")).repartitionByRange("asset_id")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    up_to = lambda window: F.coalesce(F.sum("runs").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ranges.groupBy("part").agg(F.sum("runs").alias("runs")).select("part", up_to(Window.orderBy("part")).alias("earlier"))
    offsets = (ranges.withColumn("offset", up_to(Window.partitionBy("part").orderBy("asset_id"))).join(parts, "part")
               .select("asset_id", (F.col("earlier") + F.col("offset")).alias("offset")))
    return outages.withColumn("nth", F.row_number().over(within)).join(offsets, "asset_id").select(
        F.format_string(INCIDENT_ID_FORMAT, F.col("offset") + F.col("nth")).alias("incident_id"), *outages.columns)


def derive_incidents(stg_telemetry: DataFrame, min_hours: int = MIN_INCIDENT_HOURS) -> DataFrame:
    """Incidents derived from telemetry: outage runs without blips, with severity, numbered."""
    runs = classify_severity(suppress_blips(detect_outages(stg_telemetry), min_hours))
    return number_incidents(runs).select("incident_id", "asset_id", "start_ts", "end_ts",
                                         "duration_hours", "severity")


MTTR_BY_CAUSE_MONTHLY_SQL = """
select cast(date_trunc('month', start_ts) as date) as month_start, cause,
       cast(count(*) as bigint) as incident_count, avg(duration_hours) as mttr_hours,
       cast(sum(duration_hours) as bigint) as outage_hours
from fct_incidents group by all
"""

INCIDENT_RECONCILIATION_SQL = """
select coalesce(l.asset_id, d.asset_id) as asset_id, coalesce(l.start_ts, d.start_ts) as start_ts,
       l.incident_id, cast(l.duration_hours as bigint) as logged_hours,
       d.duration_hours as derived_hours,
       case when l.incident_id is null then 'derived_only'
            when d.duration_hours is null then 'logged_only' else 'matched' end as status
from stg_incidents l
full outer join detect_outages d on d.asset_id = l.asset_id and d.start_ts = l.start_ts
"""

FCT_INCIDENTS_SQL = """
select incident_id, asset_id, start_ts, end_ts, duration_hours, severity, cause from stg_incidents
"""

MART_MTTR_REGION_DAILY_SQL = """
with fleet as (
    select region, asset_type, count(*) as fleet_assets from dim_asset group by all
), per_day as (
    select cast(i.start_ts as date) as date_day, d.region, d.asset_type,
           avg(i.duration_hours) as mttr_hours, count(*) as incident_count
    from fct_incidents i join dim_asset d on d.asset_id = i.asset_id
    group by all
)
select p.date_day, p.region, p.asset_type, p.mttr_hours,
       cast(p.incident_count as bigint) as incident_count,
       cast(f.fleet_assets as bigint) as fleet_assets,
       p.incident_count * 100.0 / f.fleet_assets as incidents_per_100_assets
from per_day p join fleet f on f.region = p.region and f.asset_type = p.asset_type
"""

# Written with a reading-level lag, the textbook formulation, to cross-check the hourly
# pre-aggregation in detect_outages.
DETECT_OUTAGES_SQL = """
with down as (
    select asset_id, ts from stg_telemetry where status = 'down'
), marked as (
    select asset_id, ts,
           case when lag(ts) over w is null or ts - lag(ts) over w > interval 1 hour
                then 1 else 0 end as starts_run
    from down window w as (partition by asset_id order by ts)
), runs as (
    select asset_id, ts, sum(starts_run) over (partition by asset_id order by ts
                                              rows unbounded preceding) as run
    from marked
)
select asset_id, min(ts) as start_ts, max(ts) + interval 1 hour as end_ts,
       cast(floor(epoch(max(ts) + interval 1 hour - min(ts)) / 3600) as bigint) as duration_hours
from runs group by asset_id, run
"""

SUPPRESS_BLIPS_SQL = """
select * from detect_outages where duration_hours >= 2
"""

CLASSIFY_SEVERITY_SQL = """
select *, case when duration_hours <= 2 then 'low' when duration_hours <= 6 then 'medium'
               else 'high' end as severity
from detect_outages
"""

NUMBER_INCIDENTS_SQL = """
select printf('I%08d', row_number() over (order by asset_id, start_ts)) as incident_id, *
from detect_outages
"""

DERIVE_INCIDENTS_SQL = """
select printf('I%08d', row_number() over (order by asset_id, start_ts)) as incident_id,
       asset_id, start_ts, end_ts, duration_hours,
       case when duration_hours <= 2 then 'low' when duration_hours <= 6 then 'medium'
            else 'high' end as severity
from detect_outages where duration_hours >= 2
"""
