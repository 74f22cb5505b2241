"""Revenue movements, account health, churn risk and metrics by segment against plain loops over the
sample rows, worked values, and the errors they may have."""

import datetime as dt
from collections import defaultdict

import pytest
from conftest import day, raw_tables
from pyspark.sql import functions as F

from kpiloom.operators import churn, metrics, revenue
from kpiloom.plans.models import Warehouse

DAY = dt.timedelta(1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(spark, request, data_root):
    return Warehouse.from_folder(spark, f"{data_root}/{request.param}")


def rate(s) -> float | None:
    share = {"annual": 1 / 12, "monthly": 1}.get(s.billing_period, 0)
    return None if share and s.price_gbp is None else share * (s.price_gbp or 0)


def active(s, on: dt.date) -> bool:
    return s.start_date is not None and s.start_date <= on and (s.end_date is None or on < s.end_date)


def test_movements_equal_a_month_by_month_loop(wh):
    subs = wh["stg_subscriptions"].collect()
    last = max(s.end_date for s in subs if s.end_date) - DAY
    month = min(s.start_date for s in subs if s.start_date).replace(day=1)
    before, ever, want = {}, set(), []
    while month <= last:
        following = (month + 31 * DAY).replace(day=1)
        closing, now = min(following - DAY, last), defaultdict(float)
        for s in subs:
            if active(s, closing):
                now[s.user_id] += rate(s) or 0
        now = {u: r for u, r in now.items() if r > 1e-9}
        rises = {u: r - before.get(u, 0) for u, r in now.items()}
        total = lambda chosen: sum(map(float, chosen))
        want.append((month, total(before.values()), total(r for u, r in now.items() if u not in before and u not in ever),
                     total(r for u, r in now.items() if u not in before and u in ever), total(r for u, r in rises.items() if u in before and r > 0),
                     total(-r for u, r in rises.items() if u in before and r < 0), total(r for u, r in before.items() if u not in now), total(now.values())))
        before, ever, month = now, ever | set(now), following
    got = sorted(map(tuple, revenue.mrr_movements_monthly(wh["stg_subscriptions"]).collect()))
    assert [r[0] for r in got] == [r[0] for r in want]
    for g, w in zip(got, want):
        assert g[1:] == pytest.approx(w[1:], abs=1e-6)
        opening, new, returning, expansion, contraction, churned, closing = g[1:]
        assert opening + new + returning + expansion - contraction - churned == pytest.approx(closing, abs=1e-6)


def test_movements_of_users_who_leave_return_and_change(spark):
    period = lambda user, price, start, end: dict(subscription_id=f"S{user}{start}", user_id=user, plan_id="pro", billing_period="monthly",
                                                  price_gbp=price, start_date=start, end_date=end)
    subs = [period("A", 10, day(1, 5), day(2, 3)), period("A", 30, day(4, 1), day(6, 1)), period("B", 20, day(1, 1), day(3, 1)),
            period("B", 5, day(3, 1), day(5, 1)), period("C", 7, day(2, 1), day(2, 20)), period("D", -9, day(1, 1), None)]
    got = revenue.mrr_movements_monthly(Warehouse(raw_tables(spark, subscriptions=subs))["stg_subscriptions"]).orderBy("month_start").collect()
    assert [tuple(r)[1:] for r in got] == [
        (0, 30, 0, 0, 0, 0, 30), (30, 0, 0, 0, 0, 10, 20), (20, 0, 0, 0, 15, 0, 5), (5, 0, 30, 0, 0, 0, 35), (35, 0, 0, 0, 0, 5, 30)]


def test_account_health_equals_a_loop(wh):
    on = dt.date(2025, 6, 30)
    paid, days = defaultdict(float), defaultdict(set)
    for s in wh["stg_subscriptions"].collect():
        paid[s.user_id] += (rate(s) or 0) if active(s, on) else 0
    for e in wh["stg_events"].filter("event_ts is not null").collect():
        if e.event_ts.date() <= on:
            days[e.user_id].add(e.event_ts.date())
    got = revenue.account_health(wh["stg_users"], wh["stg_subscriptions"], wh["stg_events"]).collect()
    assert len(got) == wh["stg_users"].filter("cast(created_at as date) <= '2025-06-30'").count()
    for r in got:
        recent = sum(on - 30 * DAY < d for d in days.get(r.user_id, ()))
        assert r.mrr_gbp == pytest.approx(paid.get(r.user_id, 0)) and r.last_active_day == max(days.get(r.user_id, ()), default=None)
        assert (r.active_days_30, r.at_risk) == (recent, r.mrr_gbp > 0 and not recent)


def test_churn_scores_rank_and_count_those_who_leave(spark, data_root):
    wh = Warehouse.from_folder(spark, f"{data_root}/sf0.1")
    subs, events, users = (wh[m] for m in ("stg_subscriptions", "stg_events", "stg_users"))
    got = {r.user_id: r.churn_probability for r in churn.churn_risk_scores(subs, events, users).collect()}
    rows, on = subs.collect(), dt.date(2025, 6, 30)
    paying = lambda day: {s.user_id for s in rows if active(s, day) and (rate(s) or 0) > 0}
    later = paying(on + 90 * DAY)
    assert set(got) == paying(on)
    gone, stayed = ([p for u, p in got.items() if (u in later) == kept] for kept in (False, True))
    assert len(gone) >= 100 and abs(sum(got.values()) / len(got) - len(gone) / len(got)) <= 0.05
    assert sum((g > s) + (g == s) / 2 for g in gone for s in stayed) / len(gone) / len(stayed) >= 0.7


def test_churn_scores_ignore_what_happened_later(wh):
    subs, events, users = (wh[m] for m in ("stg_subscriptions", "stg_events", "stg_users"))
    day = F.lit("2025-06-30").cast("date")
    known = (subs.filter(F.col("start_date") <= day).withColumn("end_date", F.when(F.col("end_date") <= day, F.col("end_date"))),
             events.filter(F.to_date("event_ts") <= day), users.filter(F.to_date("created_at") <= day))
    full, past = ({r.user_id: r.churn_probability for r in churn.churn_risk_scores(*t).collect()} for t in ((subs, events, users), known))
    assert full and full == pytest.approx(past, abs=1e-3) and all(0 <= p <= 1 for p in full.values())
    assert churn.churn_risk_scores(subs.limit(0), events, users).count() == 0


def test_segments_add_up_to_the_metrics(wh):
    got = metrics.metrics_by_dimension(wh["stg_subscriptions"], wh["fct_usage_daily"], wh["fct_asset_uptime_daily"], wh["stg_users"], wh["stg_assets"])
    rows = got.collect()
    assert len(rows) == len({tuple(r)[:4] for r in rows})
    whole = {"mrr_gbp": metrics.metric_mrr_gbp(wh["fct_mrr_daily"]), "dau": metrics.metric_dau(wh["fct_usage_daily"], "month")}
    for metric, table in whole.items():
        for dimension in ("country", "signup_channel"):
            parts = defaultdict(float)
            for r in rows:
                if (r.metric, r.dimension) == (metric, dimension):
                    parts[r.metric_time] += r.value or 0
            assert parts == pytest.approx({r.metric_time: r[1] or 0 for r in table.collect()})
    region = {a.asset_id: a.region for a in wh["stg_assets"].collect()}
    days = defaultdict(list)
    for r in wh["fct_asset_uptime_daily"].collect():
        days[region.get(r.asset_id), r.date_day.replace(day=1)].append(r.uptime_pct)
    assert {(r.dimension_value, r.metric_time): r.value for r in rows if r.dimension == "region"} == pytest.approx(
        {k: sum(v) / len(v) for k, v in days.items()})
