"""Readers for the event tables and the small reference tables.

Every reader conforms its input to an explicit schema once, at the source, so
that later operators can rely on names and types.  The readers only project
and cast; filters written afterwards on the raw ``time`` column still reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.sources.sinks import shared_dir

PROFILE_FIELDS = [
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        *PROFILE_FIELDS,
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Messages are stored with the recipient spelled ``reciever_id`` by the source
# system; readers accept that spelling or ``receiver_id`` and expose the latter.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        *PROFILE_FIELDS,
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("treatment_group", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

ALERT_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("dashboard_url", T.StringType()),
    ]
)

RECEIVER_SPELLINGS = ("receiver_id", "reciever_id")


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: all dates and buckets in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same names, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan view and like events from a Parquet file or folder."""
    return conform(spark.read.parquet(path), FEED_SCHEMA)


def with_receiver(df: DataFrame) -> DataFrame:
    """Rename whichever recipient spelling is present to ``receiver_id``."""
    present = [c for c in RECEIVER_SPELLINGS if c in df.columns]
    if not present:
        raise ValueError("message table has no recipient column (receiver_id or reciever_id)")
    if present[0] != "receiver_id":
        df = df.withColumnRenamed(present[0], "receiver_id")
    return df


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Scan message events, accepting either spelling of the recipient column."""
    return conform(with_receiver(spark.read.parquet(path)), MESSAGE_SCHEMA)


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), EXPERIMENT_SCHEMA)


def read_alert_series(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), ALERT_SERIES_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The four tables of the product, read lazily from one folder."""

    spark: SparkSession
    root: str

    @property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, table_path(self.root, "feed_actions"))

    @property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, table_path(self.root, "message_actions"))

    @property
    def experiments(self) -> DataFrame:
        return read_experiments(self.spark, table_path(self.root, "experiments"))

    @property
    def alert_series(self) -> DataFrame:
        return read_alert_series(self.spark, table_path(self.root, "alert_series"))


def open_tables(spark: SparkSession, root: str) -> Tables:
    """Pin UTC, make sure checkpoints have a folder, and return lazy readers for the tables under ``root``."""
    use_utc(spark)
    shared_dir(spark)
    return Tables(spark, root)


def time_between(time: Column, start, end) -> Column:
    """``start < time < end`` with either bound optional (both exclusive)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (time > F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (time < F.lit(end).cast("timestamp"))
    return cond


def on_days(time: Column, first, last) -> Column:
    """Rows whose UTC date of ``time`` lies in ``[first, last]``.

    Written as a half-open range on the raw timestamp so that it reaches the
    Parquet scan as a pushed filter instead of a per-row ``to_date``.
    """
    lo = F.lit(first).cast("date").cast("timestamp")
    hi = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp")
    return (time >= lo) & (time < hi)
