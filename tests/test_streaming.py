"""Streams and incremental loads end equal to the batch facts, survive a restart from their
checkpoint, and do not double-count a replayed batch or a rerun load."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kpiloom.operators import incidents
from kpiloom.plans.models import Warehouse
from kpiloom.sources.raw import RawTables, SchemaMismatch
from kpiloom.streaming import facts
from kpiloom.streaming.merged import MergedTable
from kpiloom.streaming.tables import BatchLogTable


def _land(source: str, folder, table: str, first: int, last: int, parts: int = 4):
    """Copy row slices ``first..last-1`` of ``parts`` equal slices of a raw file, in file
    order, into landing files ``<table>-<k>.parquet``."""
    data = pq.read_table(source)
    step = -(-data.num_rows // parts)
    for k in range(first, last):
        pq.write_table(data.slice(k * step, step), folder / f"{table}-{k:03d}.parquet")


def _sorted(df):
    return sorted(df.collect(), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def batch_wh(spark, small):
    return Warehouse(RawTables(spark, small))


def _two_runs(job, spark, small, tmp_path, table, **options):
    landing = tmp_path / "landing"
    landing.mkdir()
    args = dict(table_path=str(tmp_path / "table"), checkpoint=str(tmp_path / "checkpoint"),
                files_per_batch=1, **options)
    source = f"{small}/{table}.parquet"
    _land(source, landing, table, 0, 2)
    job(spark, str(landing), **args, pattern=f"{table}-*.parquet")
    _land(source, landing, table, 2, 4)
    return job(spark, str(landing), **args, pattern=f"{table}-*.parquet")


def test_usage_stream_restarts_and_matches_batch(spark, small, batch_wh, tmp_path):
    got = _two_runs(facts.stream_usage_daily, spark, small, tmp_path, "product_events")
    assert _sorted(got) == _sorted(batch_wh["fct_usage_daily"])
    # The stored files themselves hold one row per key, and a replayed batch changes nothing.
    stored = spark.read.parquet(str(tmp_path / "table"))
    assert stored.count() == stored.select("user_id", "date_day").distinct().count() == got.count()
    facts.usage_table(spark, str(tmp_path / "table")).merge_batch(facts.usage_counts(batch_wh["stg_events"]), 1)
    assert _sorted(facts.read_usage_daily(spark, str(tmp_path / "table"))) == _sorted(batch_wh["fct_usage_daily"])


def test_uptime_stream_matches_batch(spark, small, batch_wh, tmp_path):
    got = _two_runs(facts.stream_asset_uptime_daily, spark, small, tmp_path, "telemetry")
    assert _sorted(got) == _sorted(batch_wh["fct_asset_uptime_daily"])


def test_outage_stream_merges_late_readings(spark, small, batch_wh, tmp_path):
    got = _two_runs(facts.stream_outage_detection, spark, small, tmp_path, "telemetry")
    assert _sorted(got) == _sorted(incidents.detect_outages(batch_wh["stg_telemetry"]))


def test_dau_stream_matches_batch(spark, small, batch_wh, tmp_path):
    got = _two_runs(facts.stream_dau, spark, small, tmp_path, "product_events")
    want = (batch_wh["fct_usage_daily"].filter("user_id is not null and date_day is not null")
            .groupBy("date_day").count())
    assert _sorted(got) == _sorted(want)


def test_quarantine_splits_every_row(spark, small, batch_wh, tmp_path):
    got = _two_runs(facts.stream_event_quarantine, spark, small, tmp_path, "product_events")
    raw = batch_wh.raw["product_events"]
    accepted = BatchLogTable(spark, str(tmp_path / "table" / "accepted"))
    assert got.count() + accepted.rows().count() == raw.count()
    assert _sorted(accepted.rows().drop("batch")) == _sorted(batch_wh["stg_events"])
    assert {r.reason for r in got.collect()} <= {"missing_event_id", "missing_event_type"}


def test_incremental_loads_any_split_and_rerun(spark, small, batch_wh, tmp_path):
    events = batch_wh.raw["product_events"]
    first, second = events.randomSplit([0.3, 0.7], seed=3)
    table = str(tmp_path / "usage")
    facts.merge_usage_load(spark, table, first, load_id=1)
    facts.merge_usage_load(spark, table, second, load_id=2)
    got = facts.merge_usage_load(spark, table, second, load_id=2)
    assert _sorted(got) == _sorted(batch_wh["fct_usage_daily"])


def test_a_merge_that_stopped_halfway_is_finished(spark, tmp_path, monkeypatch):
    rows = lambda *r: spark.createDataFrame([(u, dt.date(2025, m, 1), n) for u, m, n in r], "user_id string, date_day date, n long")
    table = lambda: MergedTable(spark, str(tmp_path / "table"), "user_id string, date_day date, n long", {"n": F.sum})
    table().merge_batch(rows(("a", 1, 1), ("a", 2, 1)), 1)
    with monkeypatch.context() as m:
        def stop(*_):
            raise RuntimeError("stopped")
        m.setattr(MergedTable, "_put_in_place", stop)
        with pytest.raises(RuntimeError):
            table().merge_batch(rows(("a", 1, 10), ("b", 3, 10)), 2)
    table().merge_batch(rows(("a", 2, 100)), 3)
    table().merge_batch(rows(("a", 1, 10), ("b", 3, 10)), 2)  # rerun
    assert sorted((r.user_id, r.date_day.month, r.n) for r in table().read().collect()) == [("a", 1, 11), ("a", 2, 101), ("b", 3, 10)]
    # Only the months of a batch are written again.
    kept = sorted((tmp_path / "table" / "date_range=2025-03").iterdir())
    table().merge_batch(rows(("a", 1, 1)), 4)
    assert kept == sorted((tmp_path / "table" / "date_range=2025-03").iterdir())


def test_late_readings_join_outages_and_leave_other_months_alone(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def send(name, *times):
        """Run the stream on made-up down readings of one asset."""
        kinds = dict(asset_id=pa.string(), ts=pa.timestamp("us"), status=pa.string(), wind_speed_ms=pa.float64())
        values = (["A"] * len(times), [dt.datetime(2025, *t) for t in times], ["down"] * len(times), [1.0] * len(times))
        pq.write_table(pa.table({c: pa.array(v, kinds[c]) for c, v in zip(kinds, values)}), landing / name)
        got = facts.stream_outage_detection(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "checkpoint"), pattern="*.parquet")
        return sorted((r.start_ts, r.end_ts, r.duration_hours) for r in got.collect())

    at = lambda *t: dt.datetime(2025, *t)
    assert send("a.parquet", (1, 5, 1), (1, 31, 22), (2, 1, 0), (2, 1, 1)) == [
        (at(1, 5, 1), at(1, 5, 2), 1), (at(1, 31, 22), at(1, 31, 23), 1), (at(2, 1, 0), at(2, 1, 2), 2)]
    february = sorted((tmp_path / "table/runs/date_range=2025-02").iterdir())
    assert send("b.parquet", (1, 31, 23)) == [(at(1, 5, 1), at(1, 5, 2), 1), (at(1, 31, 22), at(2, 1, 2), 4)]
    assert february == sorted((tmp_path / "table/runs/date_range=2025-02").iterdir())


def test_stream_reads_a_landing_folder_of_part_files(spark, small, batch_wh, tmp_path):
    landing = str(tmp_path / "events")
    batch_wh.raw["product_events"].repartition(3).write.parquet(landing)
    got = facts.stream_usage_daily(spark, landing, str(tmp_path / "table"),
                                   str(tmp_path / "checkpoint"), files_per_batch=1,
                                   pattern="*.parquet")
    assert _sorted(got) == _sorted(batch_wh["fct_usage_daily"])


def _events(folder, name, rows, without=()):
    """Write made-up product events (id, user, type, time) as one landing file."""
    columns = dict(zip(("event_id", "user_id", "event_type", "event_ts"), zip(*rows)))
    kinds = dict(event_id=pa.string(), user_id=pa.string(), event_type=pa.string(), event_ts=pa.timestamp("us"))
    pq.write_table(pa.table({c: pa.array(v, kinds[c]) for c, v in columns.items() if c not in without}), folder / name)


def test_daily_actives_survive_an_empty_first_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    args = (spark, str(landing), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    _events(landing, "a.parquet", [("E1", None, "login", dt.datetime(2025, 1, 1))])
    assert facts.stream_dau(*args, pattern="*.parquet").count() == 0
    _events(landing, "b.parquet", [("E2", "U1", "login", dt.datetime(2025, 1, 1)), ("E3", "U2", "login", dt.datetime(2025, 1, 2))])
    facts.stream_dau(*args, pattern="*.parquet")
    _events(landing, "c.parquet", [("E4", u, "login", dt.datetime(2025, 1, 1, 5)) for u in ("U1", "U3")])
    got = facts.stream_dau(*args, pattern="*.parquet")
    assert sorted(got.collect()) == [(dt.date(2025, 1, 1), 2), (dt.date(2025, 1, 2), 1)]


def test_stream_rejects_files_without_a_declared_column(spark, tmp_path):
    _events(tmp_path, "a.parquet", [("E1", "U1", "login", dt.datetime(2025, 1, 1))], without=("event_type",))
    with pytest.raises(SchemaMismatch, match="event_type"):
        facts.stream_event_quarantine(spark, str(tmp_path), str(tmp_path / "t"), str(tmp_path / "c"), pattern="*.parquet")


@pytest.mark.parametrize("job, read", [
    (facts.stream_usage_daily, facts.read_usage_daily), (facts.stream_asset_uptime_daily, facts.read_asset_uptime_daily),
    (facts.stream_dau, facts.read_dau), (facts.stream_event_quarantine, facts.read_quarantine),
    (facts.stream_outage_detection, facts.read_outages)])
def test_running_stream_is_returned(spark, tmp_path, job, read):
    landing = tmp_path / "landing"
    landing.mkdir()
    query = job(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "checkpoint"), trigger={"processingTime": "1 second"})
    try:
        assert query.isActive and read(spark, str(tmp_path / "table")).count() == 0
    finally:
        query.stop()
