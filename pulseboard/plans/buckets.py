"""15-minute activity buckets for the feed and the messenger.

Each bucket is one grouped aggregation over the events; the exact distinct user
count is planned by Spark as a two-level aggregation (bucket, user) then bucket,
with partial aggregation on the map side, so hot users or posts collapse before
the shuffle.  The output has one row per non-empty bucket: its size depends on
the time span, not on the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import bucket_start, hour_minute
from pulseboard.sources.tables import time_between

FEED_SERIES = ("users", "views", "likes")
MESSAGE_SERIES = ("users", "messages_sent")


def _finish(grouped: DataFrame, measures: list[str]) -> DataFrame:
    return grouped.select(
        "t15",
        F.to_date("t15").alias("day"),
        hour_minute("t15").alias("hm"),
        *measures,
    )


def feed_buckets(feed: DataFrame, start=None, end=None, minutes: int = 15) -> DataFrame:
    """Per bucket with ``start < time < end``: distinct users, views and likes."""
    rows = feed.filter(time_between(F.col("time"), start, end))
    grouped = rows.groupBy(bucket_start("time", minutes).alias("t15")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    return _finish(grouped, ["users", "views", "likes"])


def message_buckets(messages: DataFrame, start=None, end=None, minutes: int = 15) -> DataFrame:
    """Per bucket with ``start < time < end``: distinct senders and messages sent."""
    rows = messages.filter(time_between(F.col("time"), start, end))
    grouped = rows.groupBy(bucket_start("time", minutes).alias("t15")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.col("receiver_id")).alias("messages_sent"),
    )
    return _finish(grouped, ["users", "messages_sent"])


def long_series(service: str, buckets: DataFrame, metrics) -> DataFrame:
    """Unpivot bucket measures to ``(service, metric, t15, value)``."""
    return buckets.select(
        F.lit(service).alias("service"),
        F.col("t15"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics])
        ).alias("_m"),
    ).select("service", "_m.metric", "t15", "_m.value")


def all_series(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """The five watched series, long form: feed users, views, likes; messenger users, messages_sent."""
    return long_series("feed", feed_buckets(feed, start, end), FEED_SERIES).unionByName(
        long_series("messenger", message_buckets(messages, start, end), MESSAGE_SERIES)
    )


def fill_gaps(series: DataFrame, minutes: int = 15) -> DataFrame:
    """Give every series a row for each bucket between its service's first and last bucket.

    Missing buckets get value 0, so a total outage shows up as a drop instead of
    a missing row.  The grid is generated per service from its time range only.
    """
    # Bucket-level rows, reused three times below: store once instead of re-reading events.
    series = series.checkpoint(eager=True)
    span = series.groupBy("service").agg(F.min("t15").alias("_first"), F.max("t15").alias("_last"))
    metrics = series.select("service", "metric").distinct()
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    grid = (
        span.join(metrics, "service")
        .select("service", "metric", F.explode(F.sequence("_first", "_last", step)).alias("t15"))
    )
    return (
        grid.join(series, ["service", "metric", "t15"], "left")
        .select("service", "metric", "t15", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    )
