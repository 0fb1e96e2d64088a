"""Running counters for each day from the feed stream.

Every micro-batch stores what it adds to each day: counts, and Apache DataSketches HyperLogLog sketches
of users and posts with 2^14 buckets (relative standard error about 0.8%, exact for small
counts).  These merge, so a day's counters are the union of its stored parts, and no state
grows with the audience.  Parts lie under their batch id and are overwritten if a micro-batch is
repeated.

A row that arrives after its day has closed is dropped: once the greatest time seen is
``lateness`` past the day's end (see :mod:`pulseboard.streaming.arrival`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.columns import ratio
from pulseboard.streaming.arrival import greatest_times, in_time

COUNTS = ["events", "views", "likes"]
SKETCHES = {"users": "user_id", "posts": "post_id"}


def day_parts(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: events, views, likes, and sketches of users and posts."""
    return events.groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        *[F.hll_sketch_agg(source, lg_k).alias(name) for name, source in SKETCHES.items()],
    )


def start_today_stream(
    events: DataFrame, out_path: str, checkpoint: str, lateness: str = "1 day", available_now: bool = True
) -> StreamingQuery:
    """Start the day counters; the greatest time seen lies in ``<checkpoint>-state``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        before, _ = greatest_times(batch, f"{checkpoint.rstrip('/')}-state", batch_id)
        day_end = F.date_trunc("day", "time") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 0.000001 SECONDS")
        parts = day_parts(in_time(batch, before, lateness, due=day_end))
        parts.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_today(spark: SparkSession, out_path: str) -> DataFrame:
    """The counters of each day so far: events, views, likes, estimated users and posts, and CTR."""
    stored = spark.read.option("basePath", out_path).parquet(f"{out_path.rstrip('/')}/batch_id=*")
    days = stored.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in SKETCHES],
    )
    return days.select("day", *COUNTS, *SKETCHES, ratio("likes", "views").alias("ctr"))
