"""Facts kept current from streams and incremental loads.

Every stream here is stateless in Spark: each micro-batch is reduced to small partial
results (counts per key, first/last down reading per asset-hour, distinct user-days), which are merged
into a ``MergedTable`` with one row per key. Validated events are stored per batch in a
``BatchLogTable``. Late and repeated rows simply land in a later batch and merge like any other, so no
watermark is needed and nothing is dropped for arriving late. The stream checkpoint records
which files each batch read; a replayed batch is merged once or rewrites its own folder, so
restarts neither lose nor double-count input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiloom.functions.dates import day_of
from kpiloom.functions.dates import hours as hour_interval
from kpiloom.functions.text import clean_event_type, is_usable_type
from kpiloom.operators import incidents, staging
from kpiloom.streaming.merged import MergedTable
from kpiloom.streaming.tables import BatchLogTable, read_stream

USAGE_SCHEMA = "user_id string, date_day date, event_count bigint, create_alert_count bigint, export_report_count bigint"
USAGE_MEASURES = ("event_count", "create_alert_count", "export_report_count")
UPTIME_SCHEMA = "asset_id string, date_day date, total_hours bigint, downtime_hours bigint"
QUARANTINE_SCHEMA = ("event_id string, user_id string, event_type string, event_ts timestamp_ntz, "
                     "reason string, batch bigint")


def _run(stream: DataFrame, sink, checkpoint: str, trigger: dict | None,
         read: Callable[[], DataFrame]) -> DataFrame | StreamingQuery:
    """Start the stream. One that stops by itself is awaited, and ``read`` gives its table; one
    that keeps running is returned, for the caller to watch and stop."""
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
        return read()
    return query


# Daily usage ---------------------------------------------------------------------------

def usage_counts(stg_events: DataFrame) -> DataFrame:
    """Partial usage counts per (user, day) of some staged events."""
    return (stg_events.groupBy("user_id", day_of(F.col("event_ts")).alias("date_day"))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("event_type") == "create_alert").alias("create_alert_count"),
                 F.count_if(F.col("event_type") == "export_report").alias("export_report_count")))


def usage_table(spark: SparkSession, table_path: str) -> MergedTable:
    """The stored usage fact: one row per user and day."""
    return MergedTable(spark, table_path, USAGE_SCHEMA, {m: F.sum for m in USAGE_MEASURES})


def read_usage_daily(spark: SparkSession, table_path: str) -> DataFrame:
    return usage_table(spark, table_path).read().withColumn("is_active", F.lit(1))


def stream_usage_daily(spark: SparkSession, source_folder: str, table_path: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       trigger: dict | None = None, pattern: str | None = None) -> DataFrame | StreamingQuery:
    """Maintain the daily usage fact from product-event files landing in ``source_folder``.

    With the default trigger the stream processes what has landed and stops; pass e.g.
    ``{"processingTime": "1 minute"}`` to keep it running. Returns the current fact, or the
    running query; ``read_usage_daily`` reads the fact at any time.
    """
    table = usage_table(spark, table_path)
    events = staging.stg_events(read_stream(spark, source_folder, "product_events",
                                            files_per_batch, pattern))
    return _run(events, lambda batch, batch_id: table.merge_batch(usage_counts(batch), batch_id), checkpoint, trigger,
                lambda: read_usage_daily(spark, table_path))


def merge_usage_load(spark: SparkSession, table_path: str, product_events: DataFrame,
                     load_id: int) -> DataFrame:
    """Merge one load of raw product events into the usage fact at ``table_path``.

    Only the months that the load has events in are rewritten. A ``load_id`` that has been merged is
    not merged again, so a rerun changes nothing; send corrected events as a new load. Returns the
    merged fact, which equals the batch fact over all loads however the events were split.
    """
    usage_table(spark, table_path).merge_batch(usage_counts(staging.stg_events(product_events)), load_id)
    return read_usage_daily(spark, table_path)


# Daily uptime --------------------------------------------------------------------------

def uptime_counts(stg_telemetry: DataFrame) -> DataFrame:
    """Partial (total, down) reading counts per (asset, day) of some staged readings."""
    return (stg_telemetry.groupBy("asset_id", day_of(F.col("ts")).alias("date_day"))
            .agg(F.count(F.lit(1)).alias("total_hours"),
                 F.count_if(F.coalesce(F.col("status") != "up", F.lit(True)))
                 .alias("downtime_hours")))


def uptime_table(spark: SparkSession, table_path: str) -> MergedTable:
    """The stored reading counts: one row per asset and day."""
    return MergedTable(spark, table_path, UPTIME_SCHEMA, {"total_hours": F.sum, "downtime_hours": F.sum})


def read_asset_uptime_daily(spark: SparkSession, table_path: str) -> DataFrame:
    up = (F.col("total_hours") - F.col("downtime_hours")).cast("double")
    return uptime_table(spark, table_path).read().select(
        "asset_id", "date_day", (up / F.col("total_hours")).alias("uptime_pct"), "downtime_hours", "total_hours")


def stream_asset_uptime_daily(spark: SparkSession, source_folder: str, table_path: str,
                              checkpoint: str, files_per_batch: int | None = None,
                              trigger: dict | None = None, pattern: str | None = None) -> DataFrame | StreamingQuery:
    """Maintain the per-asset daily uptime fact from telemetry files landing in
    ``source_folder``. Late readings (any lateness) and repeats count as in batch."""
    table = uptime_table(spark, table_path)
    readings = staging.stg_telemetry(read_stream(spark, source_folder, "telemetry",
                                                 files_per_batch, pattern))
    return _run(readings, lambda batch, batch_id: table.merge_batch(uptime_counts(batch), batch_id), checkpoint, trigger,
                lambda: read_asset_uptime_daily(spark, table_path))


# Daily active users --------------------------------------------------------------------

def dau_table(spark: SparkSession, table_path: str) -> MergedTable:
    """The stored daily actives: one row per day. A day's count can only grow."""
    return MergedTable(spark, f"{table_path}/dau", "date_day date, dau bigint", {"dau": F.max}, ranges="yyyy")


def stream_dau(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
               files_per_batch: int | None = None, trigger: dict | None = None,
               pattern: str | None = None) -> DataFrame | StreamingQuery:
    """Keep daily distinct active users current from product-event files.

    Each batch merges its distinct (day, user) pairs into a table of their own, then recounts the
    days it touched. Only the months of these days are read. A repeated or late event never
    counts a user twice.
    """
    pairs = MergedTable(spark, f"{table_path}/user_days", "date_day date, user_id string", {})
    daily = dau_table(spark, table_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Used twice below; kept for the length of the batch so its files are read once.
        seen = (batch.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
                .select(day_of(F.col("event_ts")).alias("date_day"), "user_id").distinct()).persist()
        try:
            pairs.merge_batch(seen, batch_id)
            days = [r["date_day"] for r in seen.select("date_day").distinct().collect()]
        finally:
            seen.unpersist()
        recount = (pairs.stored().filter(F.col("date_range").isin(sorted({f"{d:%Y-%m}" for d in days})) & F.col("date_day").isin(days))
                   .groupBy("date_day").agg(F.count("user_id").alias("dau")))
        daily.merge_batch(recount, batch_id)

    events = staging.stg_events(read_stream(spark, source_folder, "product_events",
                                            files_per_batch, pattern))
    return _run(events, sink, checkpoint, trigger, lambda: read_dau(spark, table_path))


def read_dau(spark: SparkSession, table_path: str) -> DataFrame:
    return dau_table(spark, table_path).read()


# Event validation ----------------------------------------------------------------------

def quarantine_reason(event_id, event_type):
    """Why a raw event is rejected, or NULL when it is accepted."""
    return (F.when(event_id.isNull(), F.lit("missing_event_id"))
            .when(~is_usable_type(clean_event_type(event_type)), F.lit("missing_event_type")))


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The rejected events with their reasons."""
    return BatchLogTable(spark, f"{table_path}/quarantine").rows(QUARANTINE_SCHEMA).drop("batch")


def stream_event_quarantine(spark: SparkSession, source_folder: str, table_path: str,
                            checkpoint: str, files_per_batch: int | None = None,
                            trigger: dict | None = None,
                            pattern: str | None = None) -> DataFrame | StreamingQuery:
    """Validate product events as they land: accepted rows, cleaned as staged events, go to
    ``<table_path>/accepted``; rejected rows go, unchanged and with a reason, to
    ``<table_path>/quarantine``. Returns the quarantine."""
    accepted = BatchLogTable(spark, f"{table_path}/accepted")
    quarantine = BatchLogTable(spark, f"{table_path}/quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Split into two outputs; kept for the length of the batch so its files are read once.
        batch.persist()
        try:
            accepted.write_batch(staging.stg_events(batch), batch_id)
            rejected = (batch.withColumn("reason", quarantine_reason(F.col("event_id"),
                                                                     F.col("event_type")))
                        .filter(F.col("reason").isNotNull()))
            quarantine.write_batch(rejected, batch_id)
        finally:
            batch.unpersist()

    raw = read_stream(spark, source_folder, "product_events", files_per_batch, pattern)
    return _run(raw, sink, checkpoint, trigger, lambda: read_quarantine(spark, table_path))


# Outage runs ---------------------------------------------------------------------------

def down_hours_table(spark: SparkSession, table_path: str) -> MergedTable:
    """First and last down reading: one row per asset and hour."""
    return MergedTable(spark, f"{table_path}/down_hours", "asset_id string, hour timestamp_ntz, first_ts timestamp_ntz, last_ts timestamp_ntz",
                       {"first_ts": F.min, "last_ts": F.max}, date="hour")


def outage_table(spark: SparkSession, table_path: str) -> MergedTable:
    """The stored outages, in one part for each month that they touch."""
    return MergedTable(spark, f"{table_path}/runs", "asset_id string, start_ts timestamp_ntz, last_ts timestamp_ntz", {"last_ts": F.max}, date="start_ts")


def read_outages(spark: SparkSession, table_path: str) -> DataFrame:
    """The outage runs, with those put together that go on from one month into the next."""
    parts = outage_table(spark, table_path).read()
    return incidents.runs_from_hours(parts.select("asset_id", F.col("start_ts").alias("hour"), F.col("start_ts").alias("first_ts"), "last_ts"))


def stream_outage_detection(spark: SparkSession, source_folder: str, table_path: str,
                            checkpoint: str, files_per_batch: int | None = None,
                            trigger: dict | None = None, pattern: str | None = None) -> DataFrame | StreamingQuery:
    """Keep the outage-run table current from telemetry files as they land.

    Each batch merges the first and last down reading per asset-hour into the stored hours, then
    finds the runs of the months it touched anew from their hours. A late reading can so join or
    extend earlier runs, and the work for a batch does not grow with what is stored of other months.
    """
    hours, runs = down_hours_table(spark, table_path), outage_table(spark, table_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Used twice below; kept for the length of the batch so its files are read once.
        seen = incidents.down_hours(batch).persist()
        try:
            hours.merge_batch(seen, batch_id)
            touched = [r[0] for r in seen.select(hours.range_of).distinct().collect()]
        finally:
            seen.unpersist()
        found = incidents.runs_from_hours(hours.stored().filter(F.col("date_range").isin(touched)), within=("date_range",))
        runs.merge_batch(found.select("asset_id", "start_ts", (F.col("end_ts") - hour_interval(1)).alias("last_ts")), batch_id, whole_ranges=True)

    readings = staging.stg_telemetry(read_stream(spark, source_folder, "telemetry",
                                                 files_per_batch, pattern))
    return _run(readings, sink, checkpoint, trigger, lambda: read_outages(spark, table_path))


__all__ = ["stream_usage_daily", "merge_usage_load", "stream_asset_uptime_daily", "stream_dau",
           "stream_event_quarantine", "stream_outage_detection", "read_usage_daily",
           "read_asset_uptime_daily", "read_dau", "read_outages", "read_quarantine"]


# DuckDB statements of the streamed results over the whole table, to cross-check them.
STREAM_DAU_SQL = """
select cast(event_ts as date) as date_day, cast(count(distinct user_id) as bigint) as dau
from stg_events where user_id is not null and event_ts is not null group by 1
"""

STREAM_EVENT_QUARANTINE_SQL = """
select event_id, user_id, event_type, event_ts,
       case when event_id is null then 'missing_event_id' else 'missing_event_type' end as reason
from product_events
where event_id is null
   or coalesce(nullif(trim(lower(event_type), ' '), '') in ('none', 'nan', 'null'), true)
"""
