"""Asset uptime: hourly and daily uptime facts, regional and worst-asset marts, and the
telemetry grid operations (expected-readings grid, coverage, regional wind baselines)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.dates import whole_hours
from kpiloom.functions.dates import day_of, hour_start, hours, period_start, timestamp_literal

# Default telemetry period: hourly readings from the first hour of 2025-01-01 to
# 2025-03-31 00:00, both included.
DEFAULT_GRID_START = dt.datetime(2025, 1, 1, 0, 0)
DEFAULT_GRID_END = dt.datetime(2025, 3, 31, 0, 0)

# Region assumed for readings of unknown assets or assets without a region, and the base
# wind speed used for a region without a baseline.
DEFAULT_REGION = "north_sea"
DEFAULT_BASE_WIND_MS = 9.0

# When a wind sensor counts as drifted: the share it is off, over how many hours, compared with how
# many assets.
MAX_DRIFT, MIN_DRIFT_HOURS, MIN_WIND_ASSETS = 0.2, 24, 3


def fct_asset_uptime_hourly(stg_telemetry: DataFrame) -> DataFrame:
    """Per reading, ``is_up`` = 1 only for status 'up'; NULL and unknown statuses are down."""
    return stg_telemetry.select(
        "asset_id", "ts",
        F.when(F.col("status") == "up", 1).otherwise(0).alias("is_up"))


def fct_asset_uptime_daily(uptime_hourly: DataFrame) -> DataFrame:
    """Per asset and day: share of readings up, readings down, and readings present.

    The denominator is the readings present, not 24. The aggregate combines map-side, so a
    high-rate asset costs one partial row per task and day before the shuffle.
    """
    return (uptime_hourly
            .groupBy("asset_id", day_of(F.col("ts")).alias("date_day"))
            .agg(F.count(F.lit(1)).alias("total_hours"),
                 F.count_if(F.col("is_up") == 0).alias("downtime_hours"))
            .select("asset_id", "date_day",
                    ((F.col("total_hours") - F.col("downtime_hours")).cast("double")
                     / F.col("total_hours")).alias("uptime_pct"),
                    "downtime_hours", "total_hours"))


def mart_uptime_region_daily(uptime_daily: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Per day, region and asset type: unweighted mean of asset-day uptime, summed down and
    total readings, and distinct assets. Readings of unknown assets drop out in the join.

    The join is left to the planner: the asset dimension is broadcast while its estimated
    size is under the broadcast threshold, and otherwise both sides are shuffled on
    ``asset_id`` (one row per asset-day, so no hot key).
    """
    return (uptime_daily
            .join(dim_asset.select("asset_id", "region", "asset_type"), "asset_id")
            .groupBy("date_day", "region", "asset_type")
            .agg(F.avg("uptime_pct").alias("avg_uptime_pct"),
                 F.sum("downtime_hours").alias("downtime_hours"),
                 F.sum("total_hours").alias("total_hours"),
                 F.countDistinct("asset_id").alias("n_assets")))


def mart_worst_assets_daily(uptime_daily: DataFrame, dim_asset: DataFrame,
                            k: int = 10) -> DataFrame:
    """Per day, the ``k`` known assets with the lowest uptime, then the most downtime, then
    the smallest id, with their attributes.

    The row-number filter is planned as a group limit on both sides of the shuffle, so each
    task forwards at most ``k`` rows per day.
    """
    ranked = Window.partitionBy("date_day").orderBy(
        F.col("uptime_pct").asc(), F.col("downtime_hours").desc(), F.col("asset_id").asc())
    return (uptime_daily
            .join(dim_asset.select("asset_id", "region", "asset_type", "capacity_kw"), "asset_id")
            .withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k)
            .select("date_day", "asset_id", "region", "asset_type", "capacity_kw",
                    "uptime_pct", "downtime_hours", "total_hours"))


def _whole_hours(start, end) -> None:
    """Grid bounds must be whole hours, with the start not after the end."""
    for bound in (start, end):
        if isinstance(bound, dt.datetime) and (bound.minute, bound.second,
                                                bound.microsecond) != (0, 0, 0):
            raise ValueError(f"grid bounds must be whole hours, got {bound}")
    if isinstance(start, dt.datetime) and isinstance(end, dt.datetime) and start > end:
        raise ValueError("grid start is after its end")


def _hour_range(start, end):
    _whole_hours(start, end)
    return F.sequence(timestamp_literal(start), timestamp_literal(end), hours(1))


def telemetry_hourly_rollup(stg_telemetry: DataFrame) -> DataFrame:
    """One row per asset and hour with a reading: readings, those not up, and wind speeds.

    Readings that are equal in all columns count once, so delivering telemetry again changes
    nothing; readings that share only asset and time each count. An hour runs from its full hour
    on. Repeats are removed by grouping on all columns, which spreads an asset that reports every
    few seconds over all tasks; per hour only sums meet.
    """
    is_up = F.coalesce(F.col("status") == "up", F.lit(False))
    return (stg_telemetry.select("asset_id", "ts", "status", "wind_speed_ms").distinct()
            .groupBy("asset_id", hour_start(F.col("ts")).alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(~is_up).alias("down_readings"), F.avg("wind_speed_ms").alias("avg_wind_ms"),
                 F.min("wind_speed_ms").alias("min_wind_ms"), F.max("wind_speed_ms").alias("max_wind_ms")))


def wind_sensor_drift_weekly(hourly: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Each asset's weekly wind speed against that of its region in the same hours, to find sensors
    that have drifted.

    ``hourly`` is the result of ``telemetry_hourly_rollup``. The wind of a region is the median of
    its assets' hourly means, in hours in which at least ``MIN_WIND_ASSETS`` of them report one. A
    sensor has drifted if it was compared in at least ``MIN_DRIFT_HOURS`` hours of the week and its
    mean is more than ``MAX_DRIFT`` off. A region and hour holds one row per asset.
    """
    region_hour = Window.partitionBy("region", "hour_ts")
    wind = (hourly.filter(F.col("avg_wind_ms").isNotNull() & ~F.isnan("avg_wind_ms")).select("asset_id", "hour_ts", "avg_wind_ms")
            .join(stg_assets.filter(F.col("region").isNotNull()).select("asset_id", "region"), "asset_id"))
    compared = (wind.select("asset_id", "hour_ts", "avg_wind_ms", F.median("avg_wind_ms").over(region_hour).alias("regional"),
                            F.count(F.lit(1)).over(region_hour).alias("assets")).filter(F.col("assets") >= MIN_WIND_ASSETS))
    off = F.abs(F.col("avg_wind_ms") - F.col("regional_wind_ms")) > MAX_DRIFT * F.abs("regional_wind_ms")
    return (compared.groupBy("asset_id", period_start(day_of(F.col("hour_ts")), "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("avg_wind_ms").alias("avg_wind_ms"), F.avg("regional").alias("regional_wind_ms"))
            .withColumn("has_drifted", (F.col("hours") >= MIN_DRIFT_HOURS) & off))


def lost_capacity_monthly(uptime_hourly: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Per region and month: rated turbine capacity that reported, how much of it was down, and
    the share that was available.

    Each turbine and clock hour with a reading weighs the turbine's capacity, and is lost by the share of
    its readings that were not up. Hours without a reading count nowhere; turbines without a region
    form a group of their own. Readings become one row per asset and hour before they are joined.
    """
    turbines = (stg_assets.filter(F.col("asset_type") == "turbine").select("asset_id", "region", (F.col("capacity_kw") / 1000).alias("mw")))
    share_down = F.count_if(F.col("is_up") == 0) / F.count(F.lit(1))
    return (uptime_hourly.groupBy("asset_id", hour_start(F.col("ts")).alias("hour")).agg(share_down.alias("down")).join(turbines, "asset_id")
            .groupBy("region", F.trunc(F.to_date("hour"), "month").alias("month_start"))
            .agg(F.sum("mw").alias("reported_mwh"), F.sum(F.col("mw") * F.col("down")).alias("lost_mwh"))
            .withColumn("capacity_availability", F.when(F.col("reported_mwh") > 0, 1 - F.col("lost_mwh") / F.col("reported_mwh"))))


def asset_hour_grid(stg_assets: DataFrame, start=DEFAULT_GRID_START,
                    end=DEFAULT_GRID_END) -> DataFrame:
    """Every staged asset at every whole hour from ``start`` to ``end``, both included.

    Each asset row generates its own hours, so the grid is produced in parallel across the
    asset partitions; no cross join is planned.
    """
    return (stg_assets.select("asset_id").distinct()
            .select("asset_id", F.explode(_hour_range(start, end)).alias("ts")))


def reported_hours_daily(stg_telemetry: DataFrame) -> DataFrame:
    """Per asset and day with a reading, the number of clock hours that have one.

    The hours of a day are the bits of one number, so a task holds one row per asset and day
    however often an asset reports.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("ts"))
    return (stg_telemetry.groupBy("asset_id", day_of(F.col("ts")).alias("date_day"))
            .agg(F.bit_count(F.bit_or(hour_bit)).cast("long").alias("reported_hours")))


def telemetry_coverage_daily(stg_assets: DataFrame, stg_telemetry: DataFrame,
                             start=DEFAULT_GRID_START, end=DEFAULT_GRID_END) -> DataFrame:
    """Per staged asset and day of the grid: expected, reported and missing hourly readings.

    A grid hour counts as reported when the asset has any staged reading in that hour. Both
    sides are computed per asset and day, never per reading or hour.
    """
    _whole_hours(start, end)
    first = timestamp_literal(start)
    last = timestamp_literal(end)
    assets = stg_assets.select("asset_id").distinct()
    days = F.explode(F.sequence(F.to_date(first), F.to_date(last))).alias("date_day")
    day_start = F.col("date_day").cast("timestamp_ntz")
    day_first = F.greatest(first, day_start)
    day_last = F.least(last, day_start + hours(23))
    expected = (assets.select("asset_id", days)
                .select("asset_id", "date_day",
                        (whole_hours(day_first, day_last) + 1).alias("expected_hours")))

    reported = reported_hours_daily(
        stg_telemetry.filter((F.col("ts") >= first) & (F.col("ts") < last + hours(1))))
    return (expected.join(reported, ["asset_id", "date_day"], "left")
            .select("asset_id", "date_day", "expected_hours",
                    F.coalesce("reported_hours", F.lit(0).cast("long")).alias("reported_hours"))
            .withColumn("missing_hours", F.col("expected_hours") - F.col("reported_hours")))


def attach_region_baseline(stg_telemetry: DataFrame, stg_assets: DataFrame,
                           region_baselines: DataFrame) -> DataFrame:
    """Each staged reading with its asset's region (default north_sea) and that region's
    base wind speed (default 9.0).

    The baselines are a fixed per-region lookup. The lookups are
    planned by size: broadcast under the threshold, otherwise a sort-merge join whose
    hot-asset partitions adaptive execution splits.
    """
    regions = stg_assets.select("asset_id", F.col("region").alias("asset_region"))
    baselines = region_baselines.select("region", F.col("base_wind_ms").alias("baseline"))
    return (stg_telemetry.select("asset_id", "ts")
            .join(regions, "asset_id", "left")
            .withColumn("region", F.coalesce("asset_region", F.lit(DEFAULT_REGION)))
            .join(baselines, "region", "left")
            .select("asset_id", "ts", "region",
                    F.coalesce("baseline", F.lit(DEFAULT_BASE_WIND_MS)).alias("base_wind_ms")))


FCT_ASSET_UPTIME_HOURLY_SQL = """
select asset_id, ts, case when status = 'up' then 1 else 0 end as is_up from stg_telemetry
"""

FCT_ASSET_UPTIME_DAILY_SQL = """
select asset_id, cast(ts as date) as date_day,
       avg(is_up) as uptime_pct,
       cast(sum(1 - is_up) as bigint) as downtime_hours,
       cast(count(*) as bigint) as total_hours
from fct_asset_uptime_hourly
group by all
"""

MART_UPTIME_REGION_DAILY_SQL = """
select f.date_day, d.region, d.asset_type,
       avg(f.uptime_pct) as avg_uptime_pct,
       cast(sum(f.downtime_hours) as bigint) as downtime_hours,
       cast(sum(f.total_hours) as bigint) as total_hours,
       cast(count(distinct f.asset_id) as bigint) as n_assets
from fct_asset_uptime_daily f join dim_asset d on d.asset_id = f.asset_id
group by all
"""

MART_WORST_ASSETS_DAILY_SQL = """
select date_day, asset_id, region, asset_type, capacity_kw, uptime_pct, downtime_hours, total_hours
from (select f.*, d.region, d.asset_type, d.capacity_kw,
             row_number() over (partition by f.date_day
                                order by f.uptime_pct, f.downtime_hours desc, f.asset_id) as rn
      from fct_asset_uptime_daily f join dim_asset d on d.asset_id = f.asset_id)
where rn <= 10
"""

ASSET_HOUR_GRID_SQL = """
select a.asset_id, cast(h as timestamp) as ts
from (select distinct asset_id from stg_assets) a,
     range(timestamp '2025-01-01 00:00:00', timestamp '2025-03-31 01:00:00', interval 1 hour) t(h)
"""

TELEMETRY_COVERAGE_DAILY_SQL = """
with grid as (
    select a.asset_id, h
    from (select distinct asset_id from stg_assets) a,
         range(timestamp '2025-01-01 00:00:00', timestamp '2025-03-31 01:00:00',
               interval 1 hour) t(h)
), seen as (
    select distinct asset_id, date_trunc('hour', ts) as h from stg_telemetry
)
select g.asset_id, cast(g.h as date) as date_day,
       cast(count(*) as bigint) as expected_hours,
       cast(count(s.h) as bigint) as reported_hours,
       cast(count(*) - count(s.h) as bigint) as missing_hours
from grid g left join seen s on s.asset_id = g.asset_id and s.h = g.h
group by all
"""

ATTACH_REGION_BASELINE_SQL = """
select t.asset_id, t.ts, coalesce(a.region, 'north_sea') as region,
       coalesce(b.base_wind_ms, 9.0) as base_wind_ms
from stg_telemetry t
left join stg_assets a on a.asset_id = t.asset_id
left join region_baselines b on b.region = coalesce(a.region, 'north_sea')
"""
