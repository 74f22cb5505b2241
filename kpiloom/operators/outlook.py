"""What customers are worth and where revenue is heading: revenue earned per signup cohort, and a
forecast of recurring revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.operators.revenue import monthly_rate_twelfths


def lifetime_revenue_by_cohort(stg_users: DataFrame, stg_subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Revenue earned by the users of each signup month and channel, month by month since signup.

    A subscription earns a 365th of its yearly rate on each day it is active, up to and including
    ``as_of``. Months before a user's signup month earn nothing, nor do unknown users. A cohort has
    a row for each month up to that of ``as_of``, also without revenue; its size counts all its
    users. Subscriptions are summed per user and month before they meet the users, so an account
    with very many of them is a few rows in the join.
    """
    day = F.lit(str(as_of)).cast("date")
    month = lambda c: F.trunc(c, "month")
    cohort = ["signup_month", "signup_channel"]
    users = (stg_users.filter(F.to_date("created_at") <= day)
             .select("user_id", month(F.to_date("created_at")).alias("signup_month"), "signup_channel"))
    active = (stg_subscriptions
              .select("user_id", monthly_rate_twelfths(F.col("billing_period"), F.col("price_gbp")).alias("rate"), "start_date",
                      F.least("end_date", F.date_add(day, 1)).alias("stop"))
              .filter((F.col("rate") != 0) & (F.col("start_date") < F.col("stop"))))
    earned = (active.select("*", F.explode(F.sequence(month(F.col("start_date")), month(F.date_sub("stop", 1)), F.expr("interval 1 month"))).alias("month"))
              .withColumn("days", F.date_diff(F.least("stop", F.add_months("month", 1)), F.greatest("start_date", "month")))
              .groupBy("user_id", "month").agg(F.sum(F.col("rate") * F.col("days")).alias("earned")))
    revenue = (earned.join(users, "user_id").filter(F.col("month") >= F.col("signup_month"))
               .groupBy(*cohort, "month").agg(F.sum("earned").alias("earned"), F.lit(0).cast("long").alias("users")))
    # Every month of a cohort carries its size, and the revenue where there is some.
    calendar = (users.groupBy(*cohort).agg(F.count(F.lit(1)).alias("users"))
                .select(*cohort, F.explode(F.sequence("signup_month", month(day), F.expr("interval 1 month"))).alias("month"),
                        F.lit(0).cast("long").alias("earned"), "users"))
    so_far = Window.partitionBy(*cohort).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (revenue.select(calendar.columns).unionByName(calendar)
            .groupBy(*cohort, "month").agg(F.sum("earned").alias("earned"), F.sum("users").alias("cohort_users"))
            .select(*cohort, F.months_between("month", "signup_month").cast("int").alias("month_number"), "cohort_users",
                    (F.col("earned") / 365).alias("revenue_gbp"),
                    (F.sum("earned").over(so_far) / 365 / F.col("cohort_users")).alias("cumulative_gbp_per_user")))


def mrr_forecast(stg_subscriptions: DataFrame, as_of: dt.date | str, months: int = 6, history: int = 6) -> DataFrame:
    """Recurring revenue expected on the last day of each of the ``months`` after ``as_of``'s.

    Over the last ``history`` months, revenue gained is what started in a month and was still
    active at its end; the rest of the closing revenue was kept from the month before. The mean
    gain and the mean share kept carry today's revenue forward. Only what was known on ``as_of``
    counts: later starts are ignored, and periods that end later are open. Without any revenue the
    forecast is 0. One aggregation of the subscriptions yields all the sums, so nothing but one
    row per task is shuffled.
    """
    today = F.lit(str(as_of)).cast("date")
    rate = F.coalesce(monthly_rate_twelfths(F.col("billing_period"), F.col("price_gbp")), F.lit(0)) / 12.0
    sums = []
    for i in range(history + 1):
        at = F.add_months(today, -i)
        active = (F.col("start_date") <= at) & (F.col("end_date").isNull() | (F.col("end_date") > at))
        total = lambda which: F.coalesce(F.sum(F.when(which, rate)), F.lit(0.0))
        sums += [total(active).alias(f"held{i}"), total(active & (F.col("start_date") > F.add_months(today, -i - 1))).alias(f"gained{i}")]
    seen = stg_subscriptions.agg(*sums)
    over = lambda name, first: sum((F.col(f"{name}{i}") for i in range(first, history + first)), F.lit(0.0))
    before = over("held", 1)
    kept = F.when(before > 0, F.greatest(F.lit(0.0), over("held", 0) - over("gained", 0)) / before).otherwise(1.0)
    ahead = F.months_between(F.last_day("month_start"), today)
    left = F.pow("kept", ahead)
    gains = F.when(F.abs(1 - F.col("kept")) > 1e-9, (1 - left) / (1 - F.col("kept"))).otherwise(ahead)
    return (seen.select(F.col("held0").alias("held"), (over("gained", 0) / history).alias("gain"), kept.alias("kept"),
                        F.explode(F.sequence(F.lit(1), F.lit(months))).alias("step"))
            .withColumn("month_start", F.add_months(F.trunc(today, "month"), F.col("step")))
            .select("month_start", (F.col("held") * left + F.col("gain") * gains).alias("forecast_mrr_gbp")))
