"""Product usage: the daily usage fact, signup-cohort retention and subscriber flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import day_of

# Retention windows, in calendar days after signup, both ends included.
D7_WINDOW = (7, 13)
D30_WINDOW = (30, 36)
# A new user counts as activated when active within this many days of signup.
ACTIVATION_DAYS = 7


def fct_usage_daily(stg_events: DataFrame) -> DataFrame:
    """Per user and day: events, alerts created, reports exported, and the activity flag.

    Grouping is a hash aggregate with map-side partial aggregation, so a single very busy
    account (an integration sending a large share of events) is reduced to one partial row
    per task before the shuffle. NULL users and NULL days form their own groups. A day
    without events has no row, so ``is_active`` is always 1.
    """
    return (stg_events
            .groupBy("user_id", day_of(F.col("event_ts")).alias("date_day"))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("event_type") == "create_alert").alias("create_alert_count"),
                 F.count_if(F.col("event_type") == "export_report").alias("export_report_count"))
            .withColumn("is_active", F.lit(1)))


def mart_retention_cohorts(dim_user: DataFrame, usage_daily: DataFrame) -> DataFrame:
    """Per signup month: cohort size and users active on days 7-13 and 30-36 after signup.

    Each user is reduced to two 0/1 flags before counting, which avoids several distinct
    counts in one aggregate. The left join keeps never-active users in their cohort; the
    per-user aggregate reuses the join's partitioning on ``user_id``.
    """
    users = (dim_user.filter(F.col("user_id").isNotNull())
             .select("user_id", F.to_date("created_at").alias("signup_date")))
    active_days = (usage_daily.filter((F.col("is_active") == 1) & F.col("user_id").isNotNull())
                   .select("user_id", "date_day"))
    day_n = F.datediff(F.col("date_day"), F.col("signup_date"))

    def within(window: tuple[int, int]):
        return F.max(F.when(day_n.between(*window), 1).otherwise(0))

    per_user = (users.join(active_days, "user_id", "left")
                .groupBy("user_id", F.trunc("signup_date", "month").alias("cohort_month"))
                .agg(within(D7_WINDOW).alias("d7"), within(D30_WINDOW).alias("d30")))
    return (per_user.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("cohort_size"),
                 F.sum("d7").cast("long").alias("retained_d7_users"),
                 F.sum("d30").cast("long").alias("retained_d30_users"))
            .withColumn("retained_d7_rate",
                        F.col("retained_d7_users").cast("double") / F.col("cohort_size"))
            .withColumn("retained_d30_rate",
                        F.col("retained_d30_users").cast("double") / F.col("cohort_size")))


def activation_rate(dim_user: DataFrame, usage_daily: DataFrame,
                    days: int = ACTIVATION_DAYS) -> DataFrame:
    """Per signup month and channel: new users, users active within their first ``days``
    days (signup day included), and the share activated.

    As in the retention mart, each user is reduced to one 0/1 flag before counting, and the
    left join keeps never-active users in the denominator.
    """
    users = (dim_user.filter(F.col("user_id").isNotNull())
             .select("user_id", "signup_channel", F.to_date("created_at").alias("signup_date")))
    active_days = (usage_daily.filter((F.col("is_active") == 1) & F.col("user_id").isNotNull())
                   .select("user_id", "date_day"))
    day_n = F.datediff(F.col("date_day"), F.col("signup_date"))
    per_user = (users.join(active_days, "user_id", "left")
                .groupBy("user_id", F.trunc("signup_date", "month").alias("cohort_month"),
                         "signup_channel")
                .agg(F.max(F.when(day_n.between(0, days - 1), 1).otherwise(0)).alias("hit")))
    return (per_user.groupBy("cohort_month", "signup_channel")
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.sum("hit").cast("long").alias("activated_users"))
            .withColumn("activation_rate",
                        F.col("activated_users").cast("double") / F.col("new_users")))


def flag_subscribers(stg_users: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """One row per staged user with ``has_subscription``: holds at least one period.

    Subscription holders are first reduced to distinct ids (partial aggregation), so the
    join is against at most one row per user.
    """
    holders = (stg_subscriptions.filter(F.col("user_id").isNotNull())
               .select("user_id").distinct().withColumn("holds", F.lit(True)))
    return (stg_users.select("user_id").join(holders, "user_id", "left")
            .select("user_id", F.coalesce("holds", F.lit(False)).alias("has_subscription")))


def subscribers(stg_users: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """The staged users holding at least one subscription period (a semi join: each user
    row at most once, whatever the number of periods)."""
    holders = stg_subscriptions.filter(F.col("user_id").isNotNull()).select("user_id")
    return stg_users.join(holders, "user_id", "left_semi")


FCT_USAGE_DAILY_SQL = """
select user_id, cast(event_ts as date) as date_day,
       cast(count(*) as bigint) as event_count,
       cast(count(*) filter (where event_type = 'create_alert') as bigint) as create_alert_count,
       cast(count(*) filter (where event_type = 'export_report') as bigint) as export_report_count,
       1 as is_active
from stg_events
group by all
"""

ACTIVATION_RATE_SQL = """
with u as (
    select user_id, signup_channel, cast(created_at as date) as signup_date,
           cast(date_trunc('month', created_at) as date) as cohort_month
    from dim_user where user_id is not null
)
select u.cohort_month, u.signup_channel,
       cast(count(distinct u.user_id) as bigint) as new_users,
       cast(count(distinct case when f.date_day - u.signup_date between 0 and 6
                                then u.user_id end) as bigint) as activated_users,
       count(distinct case when f.date_day - u.signup_date between 0 and 6 then u.user_id end)
           / count(distinct u.user_id) as activation_rate
from u left join fct_usage_daily f on f.user_id = u.user_id and f.is_active = 1
group by all
"""

FLAG_SUBSCRIBERS_SQL = """
select u.user_id, exists (select 1 from stg_subscriptions s where s.user_id = u.user_id)
       as has_subscription
from stg_users u
"""
