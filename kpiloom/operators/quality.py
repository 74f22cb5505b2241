"""Data-quality checks and the warehouse check suite.

Each generic check returns the violating rows (or values); an empty result passes. The
suite runs every configured check over the models and reports one row per check. Row-level
checks on one model (not-null, accepted values, ranges, interval order, non-negativity) are
fused into a single aggregate per model, so a model is scanned once for all of them; key
checks (uniqueness, grain, relationships) each need their own aggregate or anti join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def _repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once, with count ``n``.

    Nearly all keys are unique, so combining rows before the shuffle would save nothing and hold
    every key of a large file in memory. The rows are dealt by key first, over all shuffle
    partitions: a task holds only the keys of its own partition.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.select(*columns).repartition(partitions, *columns).groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count ``n``."""
    return _repeated(df.filter(F.col(column).isNotNull()), [column])


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (``value``, ``n``).

    Comparison is exact: a value with stray white space fails as its own value.
    """
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``field`` in the parent.

    Parent keys are reduced to distinct values first; the anti join is planned by size
    (broadcast under the threshold, else a sort-merge join whose hot keys adaptive
    execution splits).
    """
    keys = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_unique_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once, with count ``n``; NULLs group."""
    return _repeated(df, columns)


def _interval_violation(start: str, end: str) -> Column:
    return F.coalesce(F.col(end) <= F.col(start), F.lit(False))


def check_interval_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose end is at or before the start; a NULL bound passes."""
    return df.filter(_interval_violation(start, end))


def _range_violation(columns: Sequence[str], lo, hi) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(~F.col(c).between(lo, hi), F.lit(False))
                                       for c in columns])


def check_range(df: DataFrame, columns: Sequence[str], lo=0, hi=1) -> DataFrame:
    """Rows with any listed column outside the closed range [lo, hi]; NULL passes."""
    return df.filter(_range_violation(columns, lo, hi))


def _negative(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with any listed column below 0; NULL and 0 pass."""
    return df.filter(_negative(columns))


def not_null_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column, also when it passes: ``column_name``, ``failures``, ``passed``.

    All columns are counted in one aggregate over one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], list(columns), "column_name", "failures")
            .withColumn("passed", F.col("failures") == 0))


# ----------------------------------------------------------------------------- the suite

@dataclass(frozen=True)
class Check:
    """One configured check: its kind, model, columns and parameters."""
    model: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: str = ""
    parent_field: str = ""
    lo: float = 0
    hi: float = 1

    @property
    def name(self) -> str:
        if self.kind == "relationships":
            return f"relationships_{self.parent}"
        return self.kind


# Accepted values of the categorical columns.
SIGNUP_CHANNELS = ("organic", "paid_search", "referral", "partner", "direct")
PLAN_IDS = ("free", "basic", "pro", "enterprise")
EVENT_TYPES = ("login", "view_dashboard", "export_report", "create_alert", "billing_view")
ASSET_TYPES = ("turbine", "met_station", "edge_gateway")
REGIONS = ("north_sea", "irish_sea", "channel", "atlantic")
STATUSES = ("up", "down")
SEVERITIES = ("low", "medium", "high")
CAUSES = ("maintenance", "network", "hardware", "weather")
FLAG_VALUES = (0, 1)

# Required (not-NULL) columns per model.
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_users": ("user_id", "created_at", "signup_channel"),
    "stg_subscriptions": ("subscription_id", "user_id", "plan_id", "start_date"),
    "stg_events": ("event_id", "user_id", "event_ts", "event_type"),
    "stg_assets": ("asset_id", "asset_type", "region", "capacity_kw"),
    "stg_telemetry": ("asset_id", "ts", "status"),
    "stg_incidents": ("incident_id", "asset_id", "start_ts", "end_ts", "severity", "cause"),
    "fct_asset_uptime_hourly": ("asset_id", "ts", "is_up"),
    "dim_asset": ("asset_id", "asset_type", "region", "capacity_kw"),
    "fct_asset_uptime_daily": ("asset_id", "date_day", "uptime_pct", "downtime_hours",
                               "total_hours"),
    "mart_uptime_region_daily": ("date_day", "region", "asset_type", "avg_uptime_pct",
                                 "downtime_hours", "total_hours", "n_assets"),
    "mart_worst_assets_daily": ("date_day", "asset_id", "region", "asset_type", "uptime_pct",
                                "downtime_hours", "total_hours"),
    "fct_incidents": ("incident_id", "asset_id", "start_ts", "end_ts", "duration_hours",
                      "severity", "cause"),
    "mart_mttr_region_daily": ("date_day", "region", "asset_type", "mttr_hours",
                               "incident_count", "fleet_assets", "incidents_per_100_assets"),
    "dim_user": ("user_id", "created_at", "signup_channel"),
    "fct_usage_daily": ("user_id", "date_day", "event_count", "is_active"),
    "mart_retention_cohorts": ("cohort_month", "cohort_size", "retained_d7_rate",
                               "retained_d30_rate"),
    "fct_mrr_daily": ("date_day", "mrr_gbp", "paying_users"),
    "mart_revenue_summary_monthly": ("month_start", "avg_mrr_gbp", "end_of_month_mrr_gbp",
                                     "avg_paying_users", "end_of_month_paying_users"),
}

UNIQUE_COLUMNS = (
    ("stg_users", "user_id"), ("stg_subscriptions", "subscription_id"),
    ("stg_events", "event_id"), ("stg_assets", "asset_id"), ("stg_incidents", "incident_id"),
    ("dim_asset", "asset_id"), ("fct_incidents", "incident_id"), ("dim_user", "user_id"),
    ("fct_mrr_daily", "date_day"), ("mart_revenue_summary_monthly", "month_start"),
)

ACCEPTED_VALUES = (
    ("stg_users", "signup_channel", SIGNUP_CHANNELS),
    ("stg_subscriptions", "plan_id", PLAN_IDS),
    ("stg_events", "event_type", EVENT_TYPES),
    ("stg_assets", "asset_type", ASSET_TYPES),
    ("stg_assets", "region", REGIONS),
    ("stg_telemetry", "status", STATUSES),
    ("stg_incidents", "severity", SEVERITIES),
    ("stg_incidents", "cause", CAUSES),
    ("fct_asset_uptime_hourly", "is_up", FLAG_VALUES),
    ("fct_usage_daily", "is_active", FLAG_VALUES),
)

RELATIONSHIPS = (
    ("stg_telemetry", "asset_id", "stg_assets", "asset_id"),
    ("stg_incidents", "asset_id", "stg_assets", "asset_id"),
    ("fct_asset_uptime_hourly", "asset_id", "stg_assets", "asset_id"),
    ("fct_asset_uptime_daily", "asset_id", "dim_asset", "asset_id"),
    ("fct_incidents", "asset_id", "dim_asset", "asset_id"),
    ("fct_usage_daily", "user_id", "dim_user", "user_id"),
)

CUSTOM_CHECKS = (
    Check("stg_incidents", "interval_order", ("start_ts", "end_ts")),
    Check("fct_incidents", "interval_order", ("start_ts", "end_ts")),
    Check("fct_asset_uptime_hourly", "unique_grain", ("asset_id", "ts")),
    Check("fct_asset_uptime_daily", "unique_grain", ("asset_id", "date_day")),
    Check("fct_usage_daily", "unique_grain", ("user_id", "date_day")),
    Check("mart_worst_assets_daily", "unique_grain", ("date_day", "asset_id")),
    Check("fct_asset_uptime_daily", "range", ("uptime_pct",)),
    Check("mart_uptime_region_daily", "range", ("avg_uptime_pct",)),
    Check("mart_worst_assets_daily", "range", ("uptime_pct",)),
    Check("mart_retention_cohorts", "range", ("retained_d7_rate", "retained_d30_rate")),
    Check("fct_mrr_daily", "non_negative", ("mrr_gbp", "paying_users")),
    Check("mart_mttr_region_daily", "non_negative",
          ("mttr_hours", "incident_count", "fleet_assets", "incidents_per_100_assets")),
    Check("mart_revenue_summary_monthly", "non_negative",
          ("avg_mrr_gbp", "end_of_month_mrr_gbp", "avg_paying_users",
           "end_of_month_paying_users")),
)


def default_suite() -> list[Check]:
    """The full warehouse suite: 83 not-null, 10 unique, 10 accepted-values,
    6 relationship and 13 custom checks."""
    checks = [Check(model, "not_null", (c,)) for model, cols in NOT_NULL_COLUMNS.items()
              for c in cols]
    checks += [Check(model, "unique", (c,)) for model, c in UNIQUE_COLUMNS]
    checks += [Check(model, "accepted_values", (c,), values=v) for model, c, v in ACCEPTED_VALUES]
    checks += [Check(child, "relationships", (c,), parent=p, parent_field=f)
               for child, c, p, f in RELATIONSHIPS]
    checks += list(CUSTOM_CHECKS)
    return checks


# Kinds that become one term of the per-model aggregate.
_ROW_LEVEL = ("not_null", "accepted_values", "interval_order", "range", "non_negative")


def _row_level_term(check: Check) -> Column:
    cols = check.columns
    if check.kind == "not_null":
        return F.count_if(F.col(cols[0]).isNull())
    if check.kind == "accepted_values":
        bad = F.col(cols[0]).isNotNull() & ~F.col(cols[0]).isin(*check.values)
        return F.count_distinct(F.when(bad, F.col(cols[0])))
    if check.kind == "interval_order":
        return F.count_if(_interval_violation(*cols))
    if check.kind == "range":
        return F.count_if(_range_violation(cols, check.lo, check.hi))
    if check.kind == "non_negative":
        return F.count_if(_negative(cols))
    raise ValueError(check.kind)


def _key_check_failures(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    df = models[check.model]
    if check.kind == "unique":
        violations = check_unique(df, check.columns[0])
    elif check.kind == "unique_grain":
        violations = check_unique_grain(df, check.columns)
    elif check.kind == "relationships":
        # Rows are counted per key first, so that only distinct keys meet the parent.
        key = check.columns[0]
        known = models[check.parent].select(F.col(check.parent_field).alias(key))
        counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return counts.join(known, key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
    else:
        raise ValueError(check.kind)
    return violations.agg(F.count(F.lit(1)).alias("failures"))


def _labelled(check: Check, failures: Column) -> Column:
    return F.struct(F.lit(check.model).alias("model"), F.lit(check.name).alias("check"),
                    F.lit(",".join(check.columns)).alias("columns"),
                    failures.cast("long").alias("failures"))


def quality_report(models: Mapping[str, DataFrame],
                   suite: Sequence[Check] | None = None) -> DataFrame:
    """Run the checks and report ``(model, check, columns, failures, passed)``.

    ``failures`` counts violating rows, except for uniqueness and grain checks (repeated
    keys) and accepted values (distinct offending values). Checks on models missing from
    ``models`` are skipped. The report is one lazy DataFrame; nothing is collected.
    """
    suite = [c for c in (suite if suite is not None else default_suite())
             if c.model in models and (not c.parent or c.parent in models)]
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in suite:
        if check.kind in _ROW_LEVEL:
            by_model.setdefault(check.model, []).append(check)
        else:
            failures = _key_check_failures(check, models)
            parts.append(failures.select(_labelled(check, F.col("failures")).alias("r")))
    for model, checks in by_model.items():
        terms = [_row_level_term(c).alias(f"t{i}") for i, c in enumerate(checks)]
        fused = models[model].agg(*terms)
        parts.append(fused.select(F.explode(F.array(*[
            _labelled(c, F.col(f"t{i}")) for i, c in enumerate(checks)])).alias("r")))
    if not parts:
        session = next(iter(models.values())).sparkSession
        return session.createDataFrame([], REPORT_SCHEMA)
    report = reduce(DataFrame.unionByName, parts).select("r.*")
    return report.withColumn("passed", F.col("failures") == 0)


REPORT_SCHEMA = "model string, check string, columns string, failures bigint, passed boolean"


CHECK_NOT_NULL_SQL = """
select column_name, failures, failures = 0 as passed
from (select 'event_id' as column_name,
             cast(count(*) filter (where event_id is null) as bigint) as failures from stg_events
      union all select 'user_id', count(*) filter (where user_id is null) from stg_events
      union all select 'event_type', count(*) filter (where event_type is null) from stg_events
      union all select 'event_ts', count(*) filter (where event_ts is null) from stg_events)
"""

CHECK_UNIQUE_SQL = """
select event_id, cast(count(*) as bigint) as n from stg_events
where event_id is not null group by event_id having count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
select event_type as value, cast(count(*) as bigint) as n from stg_events
where event_type is not null
  and event_type not in ('login', 'view_dashboard', 'export_report', 'create_alert', 'billing_view')
group by event_type
"""

CHECK_RELATIONSHIPS_SQL = """
select t.asset_id, t.ts from stg_telemetry t
where t.asset_id is not null
  and not exists (select 1 from stg_assets a where a.asset_id = t.asset_id)
"""

CHECK_UNIQUE_GRAIN_SQL = """
select asset_id, ts, cast(count(*) as bigint) as n from fct_asset_uptime_hourly
group by asset_id, ts having count(*) > 1
"""

CHECK_INTERVAL_ORDER_SQL = """
select incident_id, start_ts, end_ts from stg_incidents where end_ts <= start_ts
"""

CHECK_RANGE_SQL = """
select asset_id, date_day, uptime_pct from fct_asset_uptime_daily
where uptime_pct < 0 or uptime_pct > 1
"""

CHECK_NON_NEGATIVE_SQL = """
select date_day, mrr_gbp, paying_users from fct_mrr_daily where mrr_gbp < 0 or paying_users < 0
"""
