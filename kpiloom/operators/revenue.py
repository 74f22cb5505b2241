"""Recurring revenue: the daily MRR fact, the monthly summary, and subscription-history
operations (plan pricing and plan changes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_of_column(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def monthly_rate_twelfths(billing_period: Column, price: Column) -> Column:
    """Monthly-equivalent rate in twelfths of a pound-unit, so sums stay exact integers.

    Annual plans bill their price per year (price / 12 per month = price twelfths), monthly
    plans their price per month (price * 12 twelfths); any other period contributes 0. A NULL
    price on an annual or monthly plan gives NULL.
    """
    price = price.cast("long")
    return (F.when(billing_period == "annual", price)
            .when(billing_period == "monthly", price * 12)
            .otherwise(F.lit(0).cast("long")))


def fct_mrr_daily(stg_subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily monthly recurring revenue and distinct paying users.

    The calendar runs from the earliest start to the day before the latest non-NULL end over
    all periods (``as_of``, default today, when nothing has ended). A period is active from
    its start day up to, not including, its end day. A day with at least one active period
    has a row: ``mrr_gbp`` sums the active monthly-equivalent rates (NULL rates skipped; NULL
    if all are NULL), and ``paying_users`` counts distinct users holding a positive rate.
    See ``mrr_daily_by`` for how it is computed.
    """
    return mrr_daily_by(stg_subscriptions, (), as_of)


def mrr_daily_by(stg_subscriptions: DataFrame, by: tuple[str, ...] = (),
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Daily MRR and distinct paying users, optionally split by subscription columns such as
    ``plan_id`` (``date_day``, *by, ``mrr_gbp``, ``paying_users``).

    Instead of joining every day to every period (days x periods), each period emits a +1/-1
    delta at its start and end. Deltas are summed per day with partial aggregation and a
    running sum restores the active totals; that final window holds one row per day with a
    delta (per group), so its size is bounded by the date span, not by the data volume.
    Distinct paying users need one more step because users do not add up: each user's
    positive-rate coverage is pre-aggregated per (user, day), and a per-user running sum
    marks the days coverage starts (+1) and stops (-1). Rates are summed as exact integer
    twelfths and divided once, so the result does not depend on summation order.
    """
    keys = list(by)
    # The calendar ends at the latest end date, which no period's end exceeds, so an
    # open period is simply closed there (or at as_of when nothing has ended).
    hi = stg_subscriptions.agg(F.coalesce(F.max("end_date"), _as_of_column(as_of))).scalar()
    periods = (stg_subscriptions
               .select("user_id", *keys,
                       F.col("start_date").alias("starts"),
                       F.coalesce(F.col("end_date"), hi).alias("ends"),
                       monthly_rate_twelfths(F.col("billing_period"),
                                             F.col("price_gbp")).alias("rate12"))
               .filter(F.col("starts").isNotNull() & (F.col("starts") < F.col("ends"))))

    # One +1 delta at each start and one -1 delta at each end.
    edges = (periods
             .select("user_id", *keys, "rate12", F.explode(F.array(
                 F.struct(F.col("starts").alias("date_day"), F.lit(1).alias("sign")),
                 F.struct(F.col("ends").alias("date_day"), F.lit(-1).alias("sign")))).alias("e"))
             .select("user_id", *keys, "rate12", "e.date_day", "e.sign"))
    sign = F.col("sign").cast("long")
    zero = F.lit(0).cast("long")
    period_deltas = edges.groupBy(*keys, "date_day").agg(
        F.sum(sign).alias("active"),
        F.sum(sign * F.col("rate12")).alias("rate12"),
        F.sum(F.when(F.col("rate12").isNotNull(), sign).otherwise(zero)).alias("priced"),
        F.lit(0).cast("long").alias("paying"))

    coverage = (edges.filter((F.col("rate12") > 0) & F.col("user_id").isNotNull())
                .groupBy("user_id", *keys, "date_day").agg(F.sum(sign).alias("d")))
    per_user = Window.partitionBy("user_id", *keys).orderBy("date_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    level = F.sum("d").over(per_user)
    user_changes = (coverage
                    .select(*keys, "date_day", level.alias("level"), F.col("d"))
                    .select(*keys, "date_day",
                            F.when((F.col("level") - F.col("d") <= 0) & (F.col("level") > 0), 1)
                            .when((F.col("level") - F.col("d") > 0) & (F.col("level") <= 0), -1)
                            .otherwise(0).cast("long").alias("paying"))
                    .filter(F.col("paying") != 0)
                    .select(*keys, "date_day", zero.alias("active"), zero.alias("rate12"),
                            zero.alias("priced"), "paying"))

    deltas = (period_deltas.unionByName(user_changes)
              .groupBy(*keys, "date_day")
              .agg(F.sum("active").alias("active"), F.sum("rate12").alias("rate12"),
                   F.sum("priced").alias("priced"), F.sum("paying").alias("paying")))

    # Totals change only on delta days; each delta day's totals hold until the next one.
    in_order = Window.partitionBy(*keys).orderBy("date_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = deltas.select(*keys, "date_day",
                           F.lead("date_day").over(in_order).alias("next_day"),
                           *[F.sum(c).over(so_far).alias(c)
                             for c in ("active", "rate12", "priced", "paying")])
    return (totals.filter((F.col("active") > 0) & F.col("next_day").isNotNull())
            .select(F.explode(F.sequence("date_day", F.date_sub("next_day", 1))).alias("date_day"),
                    *keys,
                    F.when(F.col("priced") > 0, F.col("rate12") / F.lit(12.0)).alias("mrr_gbp"),
                    F.col("paying").alias("paying_users")))


def mart_revenue_summary_monthly(mrr_daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per month with daily rows (and per ``by`` group): mean and last-day MRR, mean and
    last-day paying users.

    Means cover the days that have a row; the last-day MRR is taken from the latest day whose
    MRR is not NULL.
    """
    return (mrr_daily
            .groupBy(F.trunc("date_day", "month").alias("month_start"), *by)
            .agg(F.avg("mrr_gbp").alias("avg_mrr_gbp"),
                 F.max_by("mrr_gbp", F.when(F.col("mrr_gbp").isNotNull(), F.col("date_day")))
                 .alias("end_of_month_mrr_gbp"),
                 F.avg("paying_users").alias("avg_paying_users"),
                 F.max_by("paying_users", "date_day").alias("end_of_month_paying_users")))


def revenue_by_plan_monthly(stg_subscriptions: DataFrame,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Per month and plan: mean and last-day MRR, mean and last-day paying users, to show
    the revenue mix. A user holding two plans on a day counts once in each plan."""
    return mart_revenue_summary_monthly(mrr_daily_by(stg_subscriptions, ("plan_id",), as_of),
                                        ("plan_id",))


def churned_mrr_daily(stg_subscriptions: DataFrame) -> DataFrame:
    """Per day: recurring revenue and paying users lost (``date_day``, ``churned_mrr_gbp``,
    ``churned_users``).

    A user churns on day d when positive-rate periods of the user end on d and no other
    positive-rate period of the user is active on d, so a renewal or upgrade starting that
    day is a follow-on, not churn. ``churned_mrr_gbp`` is the monthly rate of the periods
    that ended. Open periods never end, and NULL users and empty or inverted periods are
    skipped.

    Like the daily MRR sweep, each period emits +1 at its start and -1 at its end (open
    periods only +1); the deltas are pre-aggregated per (user, day), so a per-user running
    level over at most one row per user-day finds the days a user's coverage drops to zero.
    """
    rate12 = monthly_rate_twelfths(F.col("billing_period"), F.col("price_gbp"))
    paying = (stg_subscriptions
              .select("user_id", "start_date", "end_date", rate12.alias("rate12"))
              .filter(F.col("user_id").isNotNull() & F.col("start_date").isNotNull()
                      & (F.col("rate12") > 0)
                      & (F.col("end_date").isNull() | (F.col("start_date") < F.col("end_date")))))
    opening = paying.select("user_id", F.col("start_date").alias("date_day"),
                            F.lit(1).cast("long").alias("d"), F.lit(0).cast("long").alias("ending"))
    closing = (paying.filter(F.col("end_date").isNotNull())
               .select("user_id", F.col("end_date").alias("date_day"),
                       F.lit(-1).cast("long").alias("d"), F.col("rate12").alias("ending")))
    per_day = (opening.unionByName(closing).groupBy("user_id", "date_day")
               .agg(F.sum("d").alias("d"), F.sum("ending").alias("ending")))
    so_far = Window.partitionBy("user_id").orderBy("date_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    churned = (per_day.select("date_day", "ending", F.sum("d").over(so_far).alias("level"))
               .filter((F.col("level") == 0) & (F.col("ending") > 0)))
    return (churned.groupBy("date_day")
            .agg((F.sum("ending") / F.lit(12.0)).alias("churned_mrr_gbp"),
                 F.count(F.lit(1)).alias("churned_users")))


def _calendar_end(stg_subscriptions: DataFrame, as_of: dt.date | str | None) -> Column:
    """The day after the last one of the revenue calendar."""
    return stg_subscriptions.agg(F.coalesce(F.max("end_date"), _as_of_column(as_of))).scalar()


def revenue_day_bounds(stg_subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """First and last active day of each period (``date_day``). Their bounds are those of the daily
    revenue, without computing it."""
    periods = (stg_subscriptions.select("start_date", F.coalesce("end_date", _calendar_end(stg_subscriptions, as_of)).alias("ends"))
               .filter(F.col("start_date") < F.col("ends")))
    return periods.select(F.explode(F.array("start_date", F.date_sub("ends", 1))).alias("date_day"))


def _closing_revenue(stg_subscriptions: DataFrame, hi: Column) -> DataFrame:
    """Each user's revenue in twelfths, above 0, on the closing day of each month, which is the
    month's latest day before ``hi`` (``user_id``, ``month_start``, ``rate12``, ``last_day``).

    Periods become one row per closing day they cover and are summed per user and month, so
    windows over a user see at most one row per month.
    """
    periods = (stg_subscriptions
               .select("user_id", "start_date", F.coalesce("end_date", hi).alias("ends"), F.date_sub(hi, 1).alias("last_day"),
                       monthly_rate_twelfths(F.col("billing_period"), F.col("price_gbp")).alias("rate12"))
               .filter(F.col("start_date").isNotNull() & (F.col("start_date") < F.col("ends"))))
    closing = F.least(F.last_day("month_start"), "last_day")
    return (periods.withColumn("month_start", F.explode(F.sequence(
                F.trunc("start_date", "month").cast("date"), F.trunc(F.date_sub("ends", 1), "month").cast("date"), F.expr("interval 1 month"))))
            .filter((F.col("start_date") <= closing) & (closing < F.col("ends")))
            .groupBy("user_id", "month_start").agg(F.sum("rate12").alias("rate12"), F.max("last_day").alias("last_day"))
            .filter(F.col("rate12") > 0))


def mrr_movements_monthly(stg_subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """What changed recurring revenue from one month's closing day to the next.

    One row per month of the revenue calendar. ``new_mrr`` comes from users who pay for the first
    time, ``returning_mrr`` from those who paid in an earlier month but not in the last one;
    ``expansion_mrr`` and ``contraction_mrr`` are rises and falls of users who paid in both, and
    ``churned_mrr`` is what users paid who no longer do. No amount is negative, and opening + new +
    returning + expansion - contraction - churned = closing.

    A user's months are compared through a window over that user's paying months only. Each of them
    adds to its own month, and to the next one as opening and possibly churned revenue, so
    months are only ever joined as sums.
    """
    hi = _calendar_end(stg_subscriptions, as_of)
    by_user = Window.partitionBy("user_id").orderBy("month_start")
    month, rate, zero = F.col("month_start"), F.col("rate12"), F.lit(0).cast("long")
    before = F.lag("month_start").over(by_user)
    held = (_closing_revenue(stg_subscriptions, hi)
            .select("month_start", "rate12", before.isNull().alias("is_first"),
                    F.when(before == F.add_months(month, -1), F.lag("rate12").over(by_user)).otherwise(zero).alias("was"),
                    F.coalesce(F.lead("month_start").over(by_user) == F.add_months(month, 1), F.lit(False)).alias("stays")))
    was, rises = F.col("was"), F.col("rate12") - F.col("was")
    parts = {"opening": (zero, rate), "new": (F.when(F.col("is_first"), rate), zero),
             "returning": (F.when(~F.col("is_first") & (was == 0), rate), zero),
             "expansion": (F.when((was > 0) & (rises > 0), rises), zero), "contraction": (F.when((was > 0) & (rises < 0), -rises), zero),
             "churned": (zero, F.when(~F.col("stays"), rate)), "closing": (rate, zero)}
    here, there = (F.struct(of_month.cast("date").alias("month_start"), *(F.coalesce(both[i], zero).alias(name) for name, both in parts.items()))
                   for i, of_month in enumerate((month, F.add_months(month, 1))))
    sums = held.select(F.explode(F.array(here, there)).alias("r")).select("r.*").groupBy("month_start").agg(*(F.sum(name).alias(name) for name in parts))
    first, last = F.trunc(F.min("start_date"), "month"), F.trunc(F.date_sub(hi, 1), "month")
    months = (stg_subscriptions.agg(first.alias("first"), F.when(F.min("start_date") < hi, last).alias("last")).filter(F.col("last").isNotNull())
              .select(F.explode(F.sequence(F.col("first").cast("date"), F.col("last").cast("date"), F.expr("interval 1 month"))).alias("month_start")))
    return months.join(sums, "month_start", "left").select(
        "month_start", *((F.coalesce(name, zero) / F.lit(12.0)).alias(f"{name}_mrr") for name in parts))


def account_health(stg_users: DataFrame, stg_subscriptions: DataFrame, stg_events: DataFrame,
                   as_of: dt.date | str = dt.date(2025, 6, 30)) -> DataFrame:
    """One row per account created up to ``as_of``: revenue on that day, the latest active day,
    active days among the last 30, and whether the account pays but has gone quiet (``at_risk``).

    Later events and subscriptions change nothing, and neither do repeated events. Events are
    reduced to two numbers per user before the join, so one very busy account is no large row group.
    """
    day = F.lit(str(as_of)).cast("date")
    rate12 = F.coalesce(monthly_rate_twelfths(F.col("billing_period"), F.col("price_gbp")), F.lit(0).cast("long"))
    paying = (stg_subscriptions.filter((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day)))
              .groupBy("user_id").agg(F.sum(rate12).alias("rate12")))
    days = (stg_events.select("user_id", F.to_date("event_ts").alias("date_day")).filter(F.col("date_day") <= day).distinct()
            .groupBy("user_id").agg(F.max("date_day").alias("last_active_day"), F.count_if(F.col("date_day") > F.date_sub(day, 30)).alias("active_days_30")))
    none = F.lit(0).cast("long")
    return (stg_users.filter(F.to_date("created_at") <= day).join(paying, "user_id", "left").join(days, "user_id", "left")
            .select("user_id", "country", "signup_channel", (F.coalesce("rate12", none) / F.lit(12.0)).alias("mrr_gbp"),
                    "last_active_day", F.coalesce("active_days_30", none).alias("active_days_30"))
            .withColumn("at_risk", (F.col("mrr_gbp") > 0) & (F.col("active_days_30") == 0)))


def net_revenue_retention_monthly(stg_subscriptions: DataFrame,
                                  as_of: dt.date | str | None = None) -> DataFrame:
    """For each month's paying users, the share of their revenue held 1, 3 and 12 months later.

    Revenue is taken on a month's closing day, its latest day in the calendar of the daily
    revenue. ``paying_users`` had revenue on that day and ``start_mrr_gbp`` is their sum.
    ``nrr_1m``, ``nrr_3m`` and ``nrr_12m`` divide what the same users pay on the later month's
    closing day by it: upgrades can lift them above 1, users who left count as 0, users who
    joined later never count. They are NULL where the calendar does not reach the later month.

    Periods become one row per closing day they cover, summed per user and month first, so the
    window that looks ahead holds at most one row per month of a user.
    """
    held = (_closing_revenue(stg_subscriptions.filter(F.col("user_id").isNotNull()), _calendar_end(stg_subscriptions, as_of))
            .withColumn("nth", F.year("month_start") * 12 + F.month("month_start")))
    ahead = Window.partitionBy("user_id").orderBy("nth")
    later = {n: F.coalesce(F.sum("rate12").over(ahead.rangeBetween(n, n)), F.lit(0)) for n in (1, 3, 12)}
    reached = lambda n: F.add_months("month_start", n) <= F.col("last_day")
    return (held.select("month_start", "last_day", "rate12", *(c.alias(f"later{n}") for n, c in later.items()))
            .groupBy("month_start", "last_day")
            .agg(F.count(F.lit(1)).alias("paying_users"), F.sum("rate12").alias("start12"), *(F.sum(f"later{n}").alias(f"later{n}") for n in later))
            .select("month_start", "paying_users", (F.col("start12") / F.lit(12.0)).alias("start_mrr_gbp"),
                    *(F.when(reached(n), F.col(f"later{n}") / F.col("start12")).alias(f"nrr_{n}m") for n in later)))


def attach_plan_pricing(stg_subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Billing period and price from the plan catalog; unmatched plans get NULL for both.

    The catalog is a lookup of a handful of plans, which the planner broadcasts by its size, so
    the subscriptions are not shuffled.
    """
    catalog = plans.select("plan_id", "billing_period", F.col("price_gbp").cast("long"))
    return (stg_subscriptions
            .select("subscription_id", "user_id", "plan_id", "start_date", "end_date")
            .join(catalog, "plan_id", "left")
            .select("subscription_id", "user_id", "plan_id", "start_date", "end_date",
                    "billing_period", "price_gbp"))


def plan_change_rows(stg_subscriptions: DataFrame, plan_changes: DataFrame,
                     plans: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The parts of a plan-change merge: ``(closed, opened, rejected)``.

    ``closed`` is every subscription row, with the end of each changed subscription moved
    to its first change day; ``opened`` has one new row per change; ``rejected`` lists the
    changes that name no subscription.
    """
    changes = plan_changes.select(
        "change_id", "subscription_id",
        F.lower("new_plan_id").alias("plan_id"),
        F.to_date("change_date").alias("change_day"))
    holders = stg_subscriptions.select("subscription_id", "user_id")
    matched = changes.join(holders, "subscription_id", "inner")
    rejected = changes.join(holders, "subscription_id", "left_anti")

    order = Window.partitionBy("subscription_id").orderBy("change_day", "change_id")
    sequenced = matched.select("*", F.lead("change_day").over(order).alias("next_day"),
                               F.row_number().over(order).alias("nth"))
    catalog = plans.select("plan_id", "billing_period", F.col("price_gbp").cast("int"))
    opened = (sequenced.join(catalog, "plan_id", "left")
              .select(F.col("change_id").alias("subscription_id"), "user_id", "plan_id",
                      F.col("change_day").alias("start_date"),
                      F.col("next_day").alias("end_date"), "billing_period", "price_gbp"))
    first_change = sequenced.filter(F.col("nth") == 1).select("subscription_id",
                                                              F.col("change_day").alias("cut"))
    closed = (stg_subscriptions.join(first_change, "subscription_id", "left")
              .withColumn("end_date", F.coalesce("cut", "end_date"))
              .select(*stg_subscriptions.columns))
    return closed, opened, rejected


def apply_plan_changes(stg_subscriptions: DataFrame, plan_changes: DataFrame,
                       plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply requested plan changes as type-2 history.

    For a subscription with changes c1..cn (ordered by change day, then change id), the
    original period now ends on c1's day, and each change opens a period keyed by its change
    id that ends on the next change's day (open for the last). Prices come from the catalog;
    changes dated before the start apply as given.

    Returns ``(history, rejected)``: the new history, and the changes that name no
    subscription.
    """
    closed, opened, rejected = plan_change_rows(stg_subscriptions, plan_changes, plans)
    return closed.unionByName(opened), rejected


MART_REVENUE_SUMMARY_MONTHLY_SQL = """
select cast(date_trunc('month', date_day) as date) as month_start,
       avg(mrr_gbp) as avg_mrr_gbp,
       arg_max(mrr_gbp, date_day) filter (where mrr_gbp is not null) as end_of_month_mrr_gbp,
       avg(paying_users) as avg_paying_users,
       arg_max(paying_users, date_day) as end_of_month_paying_users
from fct_mrr_daily
group by 1
"""


CHURNED_MRR_DAILY_SQL = """
with p as (
    select user_id, start_date, end_date,
           case when billing_period = 'annual' then price_gbp * 1
                when billing_period = 'monthly' then price_gbp * 12 else 0 end as rate12
    from stg_subscriptions
    where user_id is not null and start_date is not null
      and (end_date is null or start_date < end_date)
), paid as (select * from p where rate12 > 0),
ends as (
    select user_id, end_date as date_day, sum(rate12) as ending
    from paid where end_date is not null group by 1, 2
)
select e.date_day, sum(e.ending) / 12.0 as churned_mrr_gbp,
       cast(count(*) as bigint) as churned_users
from ends e
where not exists (select 1 from paid q
                  where q.user_id = e.user_id and q.start_date <= e.date_day
                    and (q.end_date is null or e.date_day < q.end_date))
group by e.date_day
"""

ATTACH_PLAN_PRICING_SQL = """
select s.subscription_id, s.user_id, s.plan_id, s.start_date, s.end_date,
       p.billing_period, p.price_gbp
from stg_subscriptions s left join plans p on p.plan_id = s.plan_id
"""

APPLY_PLAN_CHANGES_SQL = """
with ch as (
    select c.change_id, c.subscription_id, lower(c.new_plan_id) as plan_id,
           cast(c.change_date as date) as change_day, s.user_id
    from plan_changes c join stg_subscriptions s on s.subscription_id = c.subscription_id
), seq as (
    select *, lead(change_day) over (partition by subscription_id
                                     order by change_day, change_id) as next_day
    from ch
), firsts as (select subscription_id, min(change_day) as cut from ch group by 1)
select s.subscription_id, s.user_id, s.plan_id, s.start_date,
       coalesce(f.cut, s.end_date) as end_date, s.billing_period, s.price_gbp
from stg_subscriptions s left join firsts f on f.subscription_id = s.subscription_id
union all
select q.change_id, q.user_id, q.plan_id, q.change_day, q.next_day,
       p.billing_period, cast(p.price_gbp as integer)
from seq q left join plans p on p.plan_id = q.plan_id
"""
