"""Streaming 15-minute bucket counts with exact distinct users.

A row is dropped if, on arrival, its time is more than ``lateness`` before the greatest time seen so
far (see :mod:`pulseboard.streaming.arrival`).  A bucket closes once that greatest time is
``lateness`` past its end: no later row can then be accepted into it.  The newest buckets
stay open until such events arrive.

Open buckets are kept as one row per bucket and user, so users are counted exactly, and the state
grows with the users of the lateness period only.  Each micro-batch adds its rows to what the one
before left, and writes the buckets that it closes to a folder named by its batch id, with
overwrite: restarts and repeated micro-batches never duplicate or lose a bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.columns import bucket_start
from pulseboard.plans.buckets import FEED_SERIES, MESSAGE_SERIES, long_series
from pulseboard.streaming.arrival import greatest_times, in_time, read_state, write_state

SERIES = {"feed": FEED_SERIES, "messenger": MESSAGE_SERIES}
BUCKET_MINUTES = 15


def user_buckets(events: DataFrame, service: str) -> DataFrame:
    """What each event adds to the counts of its bucket and user."""
    if service == "feed":
        adds = {"views": F.col("action") == "view", "likes": F.col("action") == "like"}
    elif service == "messenger":
        adds = {"messages_sent": F.col("receiver_id").isNotNull()}
    else:
        raise ValueError(f"unknown service {service!r}; use 'feed' or 'messenger'")
    counts = [F.when(added, 1).otherwise(0).cast("long").alias(name) for name, added in adds.items()]
    return events.select(bucket_start("time", BUCKET_MINUTES).alias("t15"), "user_id", *counts)


def finish_buckets(user_rows: DataFrame, service: str) -> DataFrame:
    """Series values ``(service, metric, t15, value)`` from one row per bucket and user."""
    measures = [m for m in SERIES[service] if m != "users"]
    per_bucket = user_rows.groupBy("t15").agg(F.count("user_id").alias("users"), *[F.sum(m).alias(m) for m in measures])
    return long_series(service, per_bucket, SERIES[service])


def batch_folder(root: str, service: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/service={service}/batch_id={batch_id}"


def start_bucket_stream(
    events: DataFrame,
    service: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "15 minutes",
    available_now: bool = True,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the bucket stream of one service; each micro-batch stores the buckets it closes.

    State between micro-batches lies beside the checkpoint, in ``<checkpoint>-state``.
    """
    state = f"{checkpoint.rstrip('/')}-state"
    allowance = F.expr(f"INTERVAL {lateness}")
    ends = F.col("t15") + F.expr(f"INTERVAL {BUCKET_MINUTES} MINUTES")
    measures = [m for m in SERIES[service] if m != "users"]
    schema = T.StructType(
        [T.StructField("t15", T.TimestampType()), T.StructField("user_id", events.schema["user_id"].dataType)]
        + [T.StructField(m, T.LongType()) for m in measures]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = greatest_times(batch, f"{state}/seen", batch_id)
        still_open = read_state(spark, f"{state}/users", batch_id, schema)
        if before is not None:
            still_open = still_open.filter(ends > F.lit(before) - allowance)
        counts = still_open.unionByName(user_buckets(in_time(batch, before, lateness), service))
        counts = counts.groupBy("t15", "user_id").agg(*[F.sum(m).alias(m) for m in measures])
        stored = write_state(counts, f"{state}/users", batch_id)
        closed = finish_buckets(stored.filter(ends <= F.lit(after).cast("timestamp") - allowance), service)
        folder = batch_folder(out_path, service, batch_id)
        closed.drop("service").write.mode("overwrite").parquet(folder)
        if on_batch is not None:
            on_batch(spark.read.schema(closed.drop("service").schema).parquet(folder).withColumn("service", F.lit(service)), batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bucket_stream(spark: SparkSession, out_path: str) -> DataFrame:
    """All buckets the stream has closed so far: ``(service, metric, t15, value)``."""
    stored = spark.read.option("basePath", out_path).parquet(f"{out_path.rstrip('/')}/service=*/batch_id=*")
    return stored.select("service", "metric", "t15", "value")
