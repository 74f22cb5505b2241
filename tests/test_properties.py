"""Generated small inputs: the revenue sweep and the outage runs agree with brute-force
versions on edge cases such as one-day periods, equal start and end, NULL prices, zero
rates and readings exactly an hour apart."""

import datetime as dt

from conftest import raw_tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiloom.operators import incidents, revenue, staging
from test_invariants import BASE, _brute_force_mrr, _brute_force_runs

DAYS = st.integers(min_value=0, max_value=12)

period = st.fixed_dictionaries({
    "user_id": st.sampled_from(["U1", "U2", "U3", None]),
    "billing_period": st.sampled_from(["monthly", "annual", "none"]),
    "price_gbp": st.sampled_from([None, 0, 7, 120]),
    "start": st.one_of(st.none(), DAYS),
    "length": st.one_of(st.none(), st.integers(min_value=-2, max_value=6)),
})


def _rows(periods):
    rows = []
    for i, p in enumerate(periods):
        start = None if p["start"] is None else BASE + dt.timedelta(days=p["start"])
        end = None if start is None or p["length"] is None else start + dt.timedelta(days=p["length"])
        rows.append(dict(subscription_id=f"S{i}", user_id=p["user_id"], plan_id="basic",
                         billing_period=p["billing_period"], price_gbp=p["price_gbp"],
                         start_date=start, end_date=end))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(period, min_size=1, max_size=8).filter(lambda ps: any(p["start"] is not None
                                                                      for p in ps)))
def test_revenue_sweep_matches_day_loop(spark, periods):
    rows = _rows(periods)
    as_of = dt.date(2025, 1, 20)
    raw = raw_tables(spark, subscriptions=rows)
    got = revenue.fct_mrr_daily(staging.stg_subscriptions(raw["subscriptions"]), as_of)
    got = {r.date_day: (None if r.mrr_gbp is None else round(r.mrr_gbp, 6), r.paying_users)
           for r in got.collect()}
    assert got == _brute_force_mrr(rows, as_of)


reading = st.tuples(st.sampled_from(["A1", "A2"]),
                    st.integers(min_value=0, max_value=8 * 60).map(lambda m: m - m % 15),
                    st.sampled_from(["down", "DOWN", "up", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=25))
def test_outage_runs_match_scan(spark, readings):
    rows = [(a, BASE + dt.timedelta(minutes=m), s) for a, m, s in readings]
    raw = raw_tables(spark, telemetry=[dict(asset_id=a, ts=t, status=s) for a, t, s in rows])
    got = incidents.detect_outages(staging.stg_telemetry(raw["telemetry"])).collect()
    assert sorted(tuple(r) for r in got) == _brute_force_runs(rows)
