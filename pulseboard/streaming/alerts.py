"""Streaming anomaly alerts: score each closed bucket live and record every alert once.

The bucket stream (see :mod:`pulseboard.streaming.buckets`) closes buckets in order of time,
micro-batch by micro-batch.  For each micro-batch this job

1. scores the closed buckets with the live band, together with the ``CONTEXT`` buckets of each series
   before them, which are all that a verdict depends on;
2. stores the alerts under the batch id and appends their messages to the outbox, whose key
   (kind, service, metric, bucket) lets each alert through once even if a micro-batch is repeated;
3. leaves the last ``CONTEXT`` buckets of each series for the next micro-batch, so the work does not
   grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseboard.operators.detector import score_series, with_previous
from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.plans.alerts import SERIES_KEYS, alert_message
from pulseboard.sources.sinks import append_outbox
from pulseboard.streaming.arrival import read_state, write_state
from pulseboard.streaming.buckets import batch_folder, start_bucket_stream

ALERT_COLUMNS = ["service", "metric", "t15", "value", "previous", "change"]
#: The live band looks at four rows, each with quartiles of the seven before it.
CONTEXT = 10
RECENT_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("t15", T.TimestampType()),
        T.StructField("value", T.LongType()),
    ]
)


def start_alert_stream(
    spark: SparkSession,
    events: DataFrame,
    service: str,
    alert_series: DataFrame,
    root: str,
    checkpoint: str,
    lateness: str = "15 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the live alert stream of one service; tables are stored under ``root``."""
    recent = f"{checkpoint.rstrip('/')}-recent"
    info = broadcast_if_small(alert_series.dropDuplicates(SERIES_KEYS).select(*SERIES_KEYS, "title", "dashboard_url"))
    latest_first = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("t15"))

    def on_batch(closed: DataFrame, batch_id: int) -> None:
        past = read_state(spark, recent, batch_id, RECENT_SCHEMA)
        series = past.withColumn("_new", F.lit(False)).unionByName(closed.withColumn("_new", F.lit(True)))
        last = series.withColumn("_age", F.row_number().over(latest_first)).filter(F.col("_age") <= CONTEXT)
        write_state(last.select(*RECENT_SCHEMA.fieldNames()), recent, batch_id)
        scored = with_previous(score_series(series, SERIES_KEYS, mode="live"), SERIES_KEYS)
        folder = batch_folder(f"{root}/alerts", service, batch_id)
        found = scored.filter(F.col("_new") & F.col("is_alert")).select(*ALERT_COLUMNS)
        found.drop("service").write.mode("overwrite").parquet(folder)
        fresh = spark.read.schema(found.drop("service").schema).parquet(folder).withColumn("service", F.lit(service))
        if not fresh.isEmpty():
            messages = fresh.join(info, SERIES_KEYS, "left").select(
                F.lit("alert").alias("kind"),
                *SERIES_KEYS,
                F.col("t15").alias("period"),
                alert_message().alias("message"),
            )
            append_outbox(spark, messages, f"{root}/outbox")

    return start_bucket_stream(events, service, f"{root}/history", checkpoint, lateness, available_now, on_batch)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/alerts"
    stored = spark.read.option("basePath", path).parquet(f"{path}/service=*/batch_id=*")
    return stored.select(*ALERT_COLUMNS)
