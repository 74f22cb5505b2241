"""Named metrics, queryable at any calendar grain, and the rollups built on them.

A metric is a measure over one daily fact, with an optional row filter, the entities and
dimensions it may be grouped by, and a documented default grain. ``query_metric`` turns a
definition into one filter-group-aggregate over the fact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import GRAINS, day_of, period_start
from kpiloom.operators.dimensions import dim_time_spine
from kpiloom.operators.revenue import mrr_daily_by

# Precision of the mergeable distinct-count sketches: 2^14 buckets, about 0.8% relative
# standard error.
SKETCH_LG_K = 14


@dataclass(frozen=True)
class Metric:
    name: str
    model: str
    measure: Callable[[], Column]
    default_grain: str
    description: str
    where: Callable[[], Column] | None = None
    entities: dict[str, str] = field(default_factory=dict)
    dimensions: tuple[str, ...] = ()


METRICS: dict[str, Metric] = {
    "mrr_gbp": Metric(
        name="mrr_gbp", model="fct_mrr_daily",
        measure=lambda: F.sum("mrr_gbp"), default_grain="month",
        description="Sum of the daily MRR run-rate over the period. At month grain this is "
                    "about 30 times the true monthly revenue; the monthly revenue summary "
                    "holds the mean and end-of-month values."),
    "dau": Metric(
        name="dau", model="fct_usage_daily",
        measure=lambda: F.countDistinct("user_id"), default_grain="day",
        description="Distinct active users in the period, recounted at each grain (weekly "
                    "and monthly actives at coarser grains).",
        where=lambda: F.col("is_active") == 1,
        entities={"user": "user_id"}, dimensions=("is_active",)),
    "uptime_pct": Metric(
        name="uptime_pct", model="fct_asset_uptime_daily",
        measure=lambda: F.avg("uptime_pct"), default_grain="week",
        description="Unweighted mean of asset-day uptime fractions in the period.",
        entities={"asset": "asset_id"}),
}


def list_metrics() -> list[tuple[str, str, str, str]]:
    """(name, source model, default grain, description) of every named metric."""
    return [(m.name, m.model, m.default_grain, m.description) for m in METRICS.values()]


def query_metric(source, metric: str, grain: str | None = None,
                 group_by: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate a named metric at a calendar grain.

    ``source`` is either the metric's fact as a DataFrame, or anything that returns models
    by name (a ``Warehouse`` or a dict), from which the metric's own fact is taken.
    ``group_by`` may name the metric's entities (``user``, ``asset``) or dimensions. The
    time column is ``metric_time__<grain>``; periods without rows have no row.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(METRICS)}")
    m = METRICS[metric]
    if not isinstance(source, DataFrame):
        source = source[m.model]
    grain = grain or m.default_grain
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    keys = [period_start(F.col("date_day"), grain).alias(f"metric_time__{grain}")]
    for name in group_by:
        if name in m.entities:
            keys.append(F.col(m.entities[name]).alias(name))
        elif name in m.dimensions:
            keys.append(F.col(name))
        else:
            raise ValueError(f"metric {metric!r} cannot be grouped by {name!r}")
    rows = source.filter(F.col("date_day").isNotNull())
    if m.where is not None:
        rows = rows.filter(m.where())
    return rows.groupBy(*keys).agg(m.measure().alias(metric))


def metric_mrr_gbp(mrr_daily: DataFrame, grain: str = "month") -> DataFrame:
    """Daily run-rate revenue summed per period (``metric_time``, ``mrr_gbp``)."""
    return query_metric(mrr_daily, "mrr_gbp", grain).withColumnRenamed(
        f"metric_time__{grain}", "metric_time")


def metric_dau(usage_daily: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct active users per period (``metric_time``, ``dau``), recounted at each grain.

    At day grain the usage fact already has one row per (user, day), so counting non-NULL
    users per day is exact and needs no distinct aggregation.
    """
    if grain == "day":
        return (usage_daily.filter((F.col("is_active") == 1) & F.col("date_day").isNotNull())
                .groupBy(F.col("date_day").alias("metric_time"))
                .agg(F.count("user_id").alias("dau")))
    return query_metric(usage_daily, "dau", grain).withColumnRenamed(
        f"metric_time__{grain}", "metric_time")


def metric_uptime_pct(uptime_daily: DataFrame, grain: str = "week") -> DataFrame:
    """Unweighted mean of asset-day uptime per period (``metric_time``, ``uptime_pct``)."""
    return query_metric(uptime_daily, "uptime_pct", grain).withColumnRenamed(
        f"metric_time__{grain}", "metric_time")


def _active_users(usage_daily: DataFrame) -> DataFrame:
    return usage_daily.filter((F.col("is_active") == 1) & F.col("date_day").isNotNull()
                              & F.col("user_id").isNotNull())


def metrics_by_dimension(stg_subscriptions: DataFrame, usage_daily: DataFrame, uptime_daily: DataFrame, stg_users: DataFrame,
                         stg_assets: DataFrame, grain: str = "month", as_of: dt.date | str | None = None) -> DataFrame:
    """All named metrics split by attributes of their users or assets (``metric``, ``dimension``,
    ``dimension_value``, ``metric_time``, ``value``).

    Revenue and active users are split by country and signup channel, uptime by region and asset
    type. Unknown users and assets, and those without the attribute, share the row whose value is
    NULL, so per dimension the parts of ``mrr_gbp`` and ``dau`` add up to the whole metric.

    Each fact is read once: it is first reduced to one row per day or period and pair of attributes
    (per user and period for ``dau``), and only these rows are repeated for each dimension.
    """
    period = lambda: period_start(F.col("date_day"), grain).alias("metric_time")
    attributes_of = lambda rows, key, names: rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*names)).alias("of")).select(key, "of.*")
    user_names, asset_names = ("country", "signup_channel"), ("region", "asset_type")
    users, assets = attributes_of(stg_users, "user_id", user_names), attributes_of(stg_assets, "asset_id", asset_names)

    def split(rows: DataFrame, metric: str, names: tuple[str, ...], value: Column) -> DataFrame:
        each = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("dimension_value")) for name in names))).alias("d")
        return (rows.select("*", each).groupBy("d.dimension", "d.dimension_value", "metric_time").agg(value.cast("double").alias("value"))
                .select(F.lit(metric).alias("metric"), "dimension", "dimension_value", "metric_time", "value"))

    revenue = mrr_daily_by(stg_subscriptions.join(users, "user_id", "left"), user_names, as_of)
    active = usage_daily.filter((F.col("is_active") == 1) & F.col("user_id").isNotNull() & F.col("date_day").isNotNull())
    uptime = (uptime_daily.join(assets, "asset_id", "left").groupBy(*asset_names, period())
              .agg(F.sum("uptime_pct").alias("uptime"), F.count("uptime_pct").alias("days")))
    return (split(revenue.select(*user_names, period(), "mrr_gbp"), "mrr_gbp", user_names, F.sum("mrr_gbp"))
            .unionByName(split(active.select("user_id", period()).distinct().join(users, "user_id", "left"), "dau", user_names, F.count(F.lit(1))))
            .unionByName(split(uptime, "uptime_pct", asset_names, F.sum("uptime") / F.sum("days"))))


def weekly_active_users(usage_daily: DataFrame) -> DataFrame:
    """Distinct active users per Monday-starting week (``week_start``, ``wau``)."""
    return (_active_users(usage_daily)
            .groupBy(F.trunc("date_day", "week").alias("week_start"))
            .agg(F.countDistinct("user_id").alias("wau")))


def monthly_active_users(usage_daily: DataFrame) -> DataFrame:
    """Distinct active users per calendar month (``month_start``, ``mau``)."""
    return (_active_users(usage_daily)
            .groupBy(F.trunc("date_day", "month").alias("month_start"))
            .agg(F.countDistinct("user_id").alias("mau")))


def uptime_by_asset_weekly(uptime_daily: DataFrame) -> DataFrame:
    """Each asset's unweighted mean daily uptime per Monday-starting week."""
    return (uptime_daily
            .groupBy("asset_id", F.trunc("date_day", "week").alias("week_start"))
            .agg(F.avg("uptime_pct").alias("uptime_pct")))


def _grain_periods(day: Column) -> Column:
    """One (grain, metric_time) struct per grain, to evaluate all grains in one pass."""
    return F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("metric_time"))
        for g in GRAINS]))


def metric_grid(mrr_daily: DataFrame, usage_daily: DataFrame,
                uptime_daily: DataFrame) -> DataFrame:
    """All three named metrics at every grain: (metric, grain, metric_time, value).

    Additive inputs are reduced to one row per day before the grains are expanded: revenue
    sums, and uptime as (sum, count) so that means stay unweighted over asset-days.
    Distinct users are recounted at every grain, never summed, in tiers (see
    ``_distinct_users_by_grain``).
    """
    revenue = (mrr_daily.filter(F.col("date_day").isNotNull())
               .select(_grain_periods(F.col("date_day")).alias("p"), "mrr_gbp")
               .groupBy("p.grain", "p.metric_time").agg(F.sum("mrr_gbp").alias("value"))
               .select(F.lit("mrr_gbp").alias("metric"), "grain", "metric_time", "value"))
    per_day = (uptime_daily.filter(F.col("date_day").isNotNull())
               .groupBy("date_day")
               .agg(F.sum("uptime_pct").alias("total"), F.count("uptime_pct").alias("n")))
    uptime = (per_day.select(_grain_periods(F.col("date_day")).alias("p"), "total", "n")
              .groupBy("p.grain", "p.metric_time")
              .agg((F.sum("total") / F.sum("n")).alias("value"))
              .select(F.lit("uptime_pct").alias("metric"), "grain", "metric_time", "value"))
    return reduce(DataFrame.unionByName, [revenue, _distinct_users_by_grain(usage_daily), uptime])


def _distinct_users_by_grain(usage_daily: DataFrame) -> DataFrame:
    """Distinct active users at every grain, recounted, in tiers: days count their (user,
    day) rows directly; weeks count distinct (user, week) pairs; months, quarters and years
    are counted together from the distinct (user, month) pairs, which are far fewer than
    (user, day) rows. Periods holding only NULL users count 0."""
    active = usage_daily.filter((F.col("is_active") == 1) & F.col("date_day").isNotNull())
    days = (active.groupBy(F.col("date_day").alias("metric_time"))
            .agg(F.count("user_id").alias("value"))
            .select(F.lit("day").alias("grain"), "metric_time", "value"))
    weeks = (active.groupBy(period_start(F.col("date_day"), "week").alias("metric_time"))
             .agg(F.countDistinct("user_id").alias("value"))
             .select(F.lit("week").alias("grain"), "metric_time", "value"))
    month_users = active.select(F.trunc("date_day", "month").alias("month"), "user_id").distinct()
    coarse = (month_users
              .select(F.explode(F.array(*[
                  F.struct(F.lit(g).alias("grain"), period_start(F.col("month"), g)
                           .alias("metric_time")) for g in ("month", "quarter", "year")]))
                      .alias("p"), "user_id")
              .groupBy("p.grain", "p.metric_time")
              .agg(F.countDistinct("user_id").alias("value")))
    return (reduce(DataFrame.unionByName, [days, weeks, coarse])
            .select(F.lit("dau").alias("metric"), "grain", "metric_time",
                    F.col("value").cast("double").alias("value")))


def kpi_daily_spine(mrr_daily: DataFrame, usage_daily: DataFrame,
                    uptime_daily: DataFrame) -> DataFrame:
    """One row per day of the time spine with revenue, paying users, daily actives and mean
    uptime; each is NULL on days its source has no row.

    Each fact is first reduced to one row per day. Those day tables have exactly the days of
    their facts, so the spine is built from them too, and each is computed once and shared
    by the spine bounds and the joins (the planner reuses the identical exchanges).
    """
    dau = metric_dau(usage_daily, "day").withColumnRenamed("metric_time", "date_day")
    uptime = (uptime_daily.filter(F.col("date_day").isNotNull()).groupBy("date_day")
              .agg(F.avg("uptime_pct").alias("avg_uptime_pct")))
    revenue = mrr_daily.select("date_day", "mrr_gbp", "paying_users")
    spine = dim_time_spine(revenue, dau, uptime)
    return (spine
            .join(revenue, "date_day", "left")
            .join(dau, "date_day", "left")
            .join(uptime, "date_day", "left")
            .select("date_day", "mrr_gbp", "paying_users", "dau", "avg_uptime_pct"))


def daily_user_sketches(stg_events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable distinct-user sketch per day (``date_day``, ``users_sketch``).

    Sketches are small and fixed-size whatever the event volume, and can be stored and
    unioned into any coarser period without rescanning events.
    """
    return (stg_events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy(day_of(F.col("event_ts")).alias("date_day"))
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("users_sketch")))


def approx_dau(stg_events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users per day (``date_day``, ``dau_approx``)."""
    return daily_user_sketches(stg_events, lg_k).select(
        "date_day", F.hll_sketch_estimate("users_sketch").alias("dau_approx"))


def approx_mau(stg_events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users per month, by unioning the daily sketches."""
    return (daily_user_sketches(stg_events, lg_k)
            .groupBy(F.trunc("date_day", "month").alias("month_start"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("mau_approx")))


def _period_sql(grain: str, col: str) -> str:
    return col if grain == "day" else f"cast(date_trunc('{grain}', {col}) as date)"


METRIC_MRR_GBP_SQL = f"""
select {_period_sql('month', 'date_day')} as metric_time, sum(mrr_gbp) as mrr_gbp
from fct_mrr_daily where date_day is not null group by 1
"""

METRIC_DAU_SQL = """
select date_day as metric_time, cast(count(distinct user_id) as bigint) as dau
from fct_usage_daily where is_active = 1 and date_day is not null group by 1
"""

METRIC_UPTIME_PCT_SQL = f"""
select {_period_sql('week', 'date_day')} as metric_time, avg(uptime_pct) as uptime_pct
from fct_asset_uptime_daily where date_day is not null group by 1
"""

WEEKLY_ACTIVE_USERS_SQL = """
select cast(date_trunc('week', date_day) as date) as week_start,
       cast(count(distinct user_id) as bigint) as wau
from fct_usage_daily
where is_active = 1 and date_day is not null and user_id is not null group by 1
"""

MONTHLY_ACTIVE_USERS_SQL = """
select cast(date_trunc('month', date_day) as date) as month_start,
       cast(count(distinct user_id) as bigint) as mau
from fct_usage_daily
where is_active = 1 and date_day is not null and user_id is not null group by 1
"""

UPTIME_BY_ASSET_WEEKLY_SQL = """
select asset_id, cast(date_trunc('week', date_day) as date) as week_start,
       avg(uptime_pct) as uptime_pct
from fct_asset_uptime_daily group by all
"""

METRIC_GRID_SQL = "\nunion all\n".join(
    [f"""select 'mrr_gbp' as metric, '{g}' as grain, {_period_sql(g, 'date_day')} as metric_time,
       sum(mrr_gbp) as value from fct_mrr_daily where date_day is not null group by all"""
     for g in GRAINS]
    + [f"""select 'dau', '{g}', {_period_sql(g, 'date_day')},
       cast(count(distinct user_id) as double) from fct_usage_daily
       where is_active = 1 and date_day is not null group by all""" for g in GRAINS]
    + [f"""select 'uptime_pct', '{g}', {_period_sql(g, 'date_day')}, avg(uptime_pct)
       from fct_asset_uptime_daily where date_day is not null group by all""" for g in GRAINS])

KPI_DAILY_SPINE_SQL = """
select s.date_day, m.mrr_gbp, m.paying_users, d.dau, u.avg_uptime_pct
from dim_time_spine s
left join fct_mrr_daily m on m.date_day = s.date_day
left join (select date_day, cast(count(distinct user_id) as bigint) as dau from fct_usage_daily
           where is_active = 1 group by 1) d on d.date_day = s.date_day
left join (select date_day, avg(uptime_pct) as avg_uptime_pct from fct_asset_uptime_daily
           group by 1) u on u.date_day = s.date_day
"""
