"""Row counts of the incoming feeds, compared with what is usual for each segment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.dates import day_of

USUAL_DAYS = 28
# Fewer rows than this vary too much by chance to tell anything.
MIN_ROWS = 100
MAX_RATIO = 1.5


def source_volume_alerts(stg_users: DataFrame, stg_events: DataFrame, stg_telemetry: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Days on which a signup channel, event type or region delivered far more or fewer rows than usual.

    Usual is the median of the ``USUAL_DAYS`` days before, days without rows included; a feed's
    first days have none yet. Repeated rows count, as double deliveries are to be found; rows
    without a time do not. Days with neither rows nor an expectation have no row. Readings are
    counted per asset and day before they meet the assets, and all that follows works on a few
    rows per segment and day.
    """
    per_day = lambda rows, segment, time: rows.groupBy(F.col(segment).alias("segment"), day_of(F.col(time)).alias("date_day")).agg(F.count(F.lit(1)).alias("n"))
    regions = stg_assets.select(F.col("asset_id").alias("segment"), "region")
    by_region = per_day(stg_telemetry, "asset_id", "ts").join(regions, "segment", "left").select(F.col("region").alias("segment"), "date_day", "n")
    feeds = {"stg_users": per_day(stg_users, "signup_channel", "created_at"), "stg_events": per_day(stg_events, "event_type", "event_ts"),
             "stg_telemetry": by_region}
    rows = reduce(DataFrame.unionByName, (feed.select(F.lit(model).alias("model"), "segment", "date_day", "n") for model, feed in feeds.items()))
    counts = rows.filter(F.col("date_day").isNotNull()).groupBy("model", "segment", "date_day").agg(F.sum("n").alias("row_count"))

    feed = Window.partitionBy("model")
    bounds = (counts.groupBy("model", "segment").agg(F.min("date_day").alias("first"), F.max("date_day").alias("last"))
              .select("model", "segment", "first", F.min("first").over(feed).alias("feed_first"),
                      F.least(F.max("last").over(feed), F.date_add("last", USUAL_DAYS)).alias("until")))
    days = bounds.select("model", "segment", F.explode(F.sequence("first", "until")).alias("date_day"), F.lit(0).cast("long").alias("row_count"), "feed_first")
    filled = (counts.withColumn("feed_first", F.lit(None).cast("date")).unionByName(days)
              .groupBy("model", "segment", "date_day").agg(F.sum("row_count").alias("row_count"), F.max("feed_first").alias("feed_first")))
    before = Window.partitionBy("model", "segment").orderBy("date_day").rowsBetween(-USUAL_DAYS, -1)
    known = F.array_sort(F.collect_list("row_count").over(before))
    # Days before a segment's first row had none, so they come first in order.
    middle = lambda i: F.coalesce(F.get("known", F.size("known") - USUAL_DAYS + i), F.lit(0))
    expected = F.when(F.col("date_day") >= F.date_add("feed_first", USUAL_DAYS), (middle(USUAL_DAYS // 2 - 1) + middle(USUAL_DAYS // 2)) / 2.0)
    more, less = F.greatest("row_count", "expected_rows"), F.least("row_count", "expected_rows")
    return (filled.withColumn("known", known).withColumn("expected_rows", expected)
            .filter((F.col("row_count") > 0) | (F.col("expected_rows") > 0))
            .select("model", "segment", "date_day", "row_count", "expected_rows",
                    (F.col("expected_rows").isNotNull() & (more >= MIN_ROWS) & (more > MAX_RATIO * less)).alias("is_alert")))
