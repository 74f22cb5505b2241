"""Dashboard loaders: the four data sets behind the KPI dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Allowed range of the trailing-window control, in days.
MIN_DAYS_BACK = 7
MAX_DAYS_BACK = 180


def monthly_revenue(revenue_summary: DataFrame) -> DataFrame:
    """The monthly revenue summary in month order, for the revenue chart."""
    return (revenue_summary
            .select("month_start", "avg_mrr_gbp", "end_of_month_mrr_gbp", "avg_paying_users",
                    "end_of_month_paying_users")
            .orderBy("month_start"))


def dau_trailing(usage_daily: DataFrame, as_of: dt.date | str | None = None,
                 days_back: int = 60) -> DataFrame:
    """Distinct active users per day from ``as_of - days_back`` onward, with no upper bound.

    ``as_of`` defaults to today. The usage fact has one row per (user, day), so counting
    non-NULL users per day is the exact distinct count.
    """
    if not MIN_DAYS_BACK <= days_back <= MAX_DAYS_BACK:
        raise ValueError(f"days_back must be within {MIN_DAYS_BACK}..{MAX_DAYS_BACK}")
    anchor = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return (usage_daily
            .filter((F.col("is_active") == 1)
                    & (F.col("date_day") >= F.date_sub(anchor, days_back)))
            .groupBy("date_day").agg(F.count("user_id").alias("dau"))
            .orderBy("date_day"))


def list_regions(dim_asset: DataFrame) -> DataFrame:
    """Distinct regions, ascending, with NULL last when an asset lacks one."""
    return dim_asset.select("region").distinct().orderBy(F.col("region").asc_nulls_last())


def uptime_by_region(region_daily: DataFrame, region: str = "north_sea",
                     days_back: int = 60) -> DataFrame:
    """Daily mean uptime of one region over the ``days_back + 1`` days ending on the latest
    day of the mart (over all non-NULL regions). One row per asset type, without that
    column, so dates repeat.

    The anchor is a window maximum over the whole mart, so the mart is computed once. The
    mart has one row per day, region and asset type, so that window is bounded by the date
    span, not by the volume of readings behind it.
    """
    whole_mart = Window.partitionBy()
    anchor = F.max(F.when(F.col("region").isNotNull(), F.col("date_day"))).over(whole_mart)
    return (region_daily
            .select("date_day", "region", "avg_uptime_pct", anchor.alias("anchor"))
            .filter((F.col("region") == region)
                    & F.col("date_day").between(F.date_sub("anchor", days_back), F.col("anchor")))
            .select("date_day", "avg_uptime_pct")
            .orderBy("date_day"))


MONTHLY_REVENUE_SQL = """
select month_start, avg_mrr_gbp, end_of_month_mrr_gbp, avg_paying_users, end_of_month_paying_users
from mart_revenue_summary_monthly order by month_start
"""

LIST_REGIONS_SQL = """
select distinct region from dim_asset order by region nulls last
"""

UPTIME_BY_REGION_SQL = """
select date_day, avg_uptime_pct from mart_uptime_region_daily
where region = 'north_sea'
  and date_day between (select max(date_day) from mart_uptime_region_daily
                        where region is not null) - 60
                   and (select max(date_day) from mart_uptime_region_daily
                        where region is not null)
order by date_day
"""
