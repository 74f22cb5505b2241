"""Churn risk: who pays today and is likely to have stopped a few months from now.

A logistic regression learns from earlier days on which the outcome is already known. For each of
them, users are described only by what was known then, exactly as they are described today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import day_of
from kpiloom.operators.revenue import monthly_rate_twelfths
from kpiloom.session import shared_folder

# Earlier days to learn from, each one horizon before the next.
LEARNING_DAYS = 4
# Days of paying after which the risk may change.
TENURE_STEPS = (30, 60, 90, 120, 180, 240, 365)
FEATURES = tuple(f"past_{n}_days" for n in TENURE_STEPS) + (
    "is_annual", "log_rate", "earlier_periods", "active_days_30", "was_active_30", "was_active_90",
    "log_account_days", "has_account")


def paying_users(stg_subscriptions: DataFrame, days: list[dt.date], horizon: int, known: dt.date) -> DataFrame:
    """Users who pay on each of ``days``, with what their subscriptions tell on that day, and
    whether they have ``stopped`` a ``horizon`` later.

    Starts after ``known`` are ignored and ends after it count as open. The outcome of a day is
    NULL if its horizon ends after ``known``.
    """
    periods = (stg_subscriptions
               .select("user_id", "start_date", F.when(F.col("end_date") <= F.lit(known), F.col("end_date")).alias("end_date"),
                       F.col("billing_period") == "annual", monthly_rate_twelfths(F.col("billing_period"), F.col("price_gbp")))
               .toDF("user_id", "start_date", "end_date", "is_annual", "rate12")
               .filter((F.col("start_date") <= F.lit(known)) & (F.col("rate12") > 0)
                       & (F.col("end_date").isNull() | (F.col("start_date") < F.col("end_date"))))
               .withColumn("day", F.explode(F.array(*map(F.lit, days)))))
    pays_on = lambda day: (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day))
    now, later = pays_on(F.col("day")), F.date_add("day", horizon)
    begun = F.col("start_date") <= F.col("day")
    tenure = F.datediff("day", F.min(F.when(now, F.col("start_date"))))
    return (periods.groupBy("user_id", "day")
            .agg(tenure.alias("tenure"), F.max(F.when(now, F.col("is_annual").cast("int"))).alias("is_annual"),
                 F.log1p(F.sum(F.when(now, F.col("rate12")))).alias("log_rate"),
                 F.count_if(begun & ~now).alias("earlier_periods"),
                 F.when(later <= F.lit(known), F.max(pays_on(later).cast("int")) == 0).alias("stopped"))
            .filter(F.col("tenure").isNotNull()))


def activity(stg_events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Distinct days with events in the 30 and the 90 days up to each of ``days``, per user.

    Events become one row per user and day before they meet the days asked for, so an account that
    sends a large share of all events weighs no more than others.
    """
    active = (stg_events.filter(F.col("user_id").isNotNull() & day_of(F.col("event_ts")).between(F.lit(min(days) - dt.timedelta(90)), F.lit(max(days))))
              .select("user_id", day_of(F.col("event_ts")).alias("date_day")).distinct())
    age = F.datediff("day", "date_day")
    return (active.withColumn("day", F.explode(F.array(*map(F.lit, days)))).filter(age.between(0, 89))
            .groupBy("user_id", "day").agg(F.count_if(age < 30).alias("active_days_30"), F.count(F.lit(1)).alias("active_days_90")))


def churn_risk_scores(stg_subscriptions: DataFrame, stg_events: DataFrame, stg_users: DataFrame,
                      as_of: dt.date | str = dt.date(2025, 6, 30), horizon: int = 90) -> DataFrame:
    """For each user who pays on ``as_of``, the probability of not paying ``horizon`` days later
    (``user_id``, ``churn_probability``).

    A user pays on a day when one of their periods with a positive rate is active, so a change to
    another paid plan is no churn. What happened after ``as_of`` plays no part. Users without an
    account row are scored too. While no earlier day has a known outcome, every score is 0.5.
    """
    as_of = dt.date.fromisoformat(str(as_of))
    days = [as_of - dt.timedelta(horizon * i) for i in range(LEARNING_DAYS + 1)]
    accounts = (stg_users.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.min(day_of(F.col("created_at"))).alias("signup_day")))
    account_days = F.when(F.col("signup_day") <= F.col("day"), F.datediff("day", "signup_day"))
    known = (paying_users(stg_subscriptions.filter(F.col("user_id").isNotNull()), days, horizon, as_of)
             .join(activity(stg_events, days), ["user_id", "day"], "left").join(accounts, "user_id", "left")
             .withColumns({
                 **{f"past_{n}_days": (F.col("tenure") >= n).cast("double") for n in TENURE_STEPS},
                 "active_days_30": F.coalesce("active_days_30", F.lit(0)),
                 "was_active_90": F.col("active_days_90").isNotNull().cast("double"),
                 "log_account_days": F.coalesce(F.log1p(account_days), F.lit(0.0)),
                 "has_account": account_days.isNotNull().cast("double")})
             .withColumn("was_active_30", (F.col("active_days_30") > 0).cast("double")))
    rows = (VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
            .select("user_id", "day", "features", F.col("stopped").cast("double").alias("stopped")))
    shared_folder(rows.sparkSession)
    rows = rows.checkpoint()  # learning reads them many times
    learned, asked = rows.filter(F.col("stopped").isNotNull()), rows.filter(F.col("day") == F.lit(as_of))
    if learned.isEmpty():
        return asked.select("user_id", F.lit(0.5).alias("churn_probability"))
    model = LogisticRegression(labelCol="stopped", regParam=0.001, maxIter=50).fit(learned)
    return model.transform(asked).select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
