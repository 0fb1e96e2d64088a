"""Conforming loads: read raw events with the declared schema, quarantine bad rows,
store clean rows partitioned by UTC date.

Every input row lands in exactly one output.  Clean rows keep their values as
logged (no trimming, case folding or repair) and gain ``event_date``; bad rows
keep theirs and gain a ``reason``.  Stored partitions are keyed by the day of arrival too: rows
arrive up to days late, so one event date is filled by several loads.  A load holds whole days of
arrival; loading one again replaces exactly its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.sources.sinks import replace_loads
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, RECEIVER_SPELLINGS, conform


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with an explicit schema instead of trusting the files' own.

    For messages the recipient may be stored as ``reciever_id`` or
    ``receiver_id``; the spelling present in the files is read and renamed.
    """
    fields = list(schema.fields)
    if "receiver_id" in schema.fieldNames():
        stored = spark.read.parquet(path).columns
        spelling = next((c for c in RECEIVER_SPELLINGS if c in stored), "receiver_id")
        fields = [T.StructField(spelling, f.dataType) if f.name == "receiver_id" else f for f in fields]
    raw = spark.read.schema(T.StructType(fields)).parquet(path)
    if "reciever_id" in raw.columns:
        raw = raw.withColumnRenamed("reciever_id", "receiver_id")
    return conform(raw, schema)


def _reason(checks: list[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for bad, text in reversed(checks):
        out = F.when(bad, F.lit(text)).otherwise(out)
    return out


def feed_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("time").isNull(), "null time"),
        (F.col("user_id").isNull(), "null user_id"),
        (F.col("action").isNull() | ~F.col("action").isin("view", "like"), "action not view or like"),
    ]


def message_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("time").isNull(), "null time"),
        (F.col("user_id").isNull(), "null user_id"),
    ]


def split_rows(df: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: good rows gain ``event_date``, bad rows a ``reason``."""
    tagged = df.withColumn("_reason", _reason(checks))
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason").withColumn("event_date", F.to_date("time"))
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def _store(good: DataFrame, bad: DataFrame, clean_path: str | None, quarantine_path: str | None) -> None:
    if not clean_path and not quarantine_path:
        return
    good, bad = (rows.withColumn("arrival_date", F.to_date("received_at")) for rows in (good, bad))
    days = good.select("arrival_date").unionByName(bad.select("arrival_date")).distinct()
    loaded = [r["arrival_date"] for r in days.collect()]  # one per day
    if clean_path:
        replace_loads(good, clean_path, "event_date", "arrival_date", loaded)
    if quarantine_path:
        # Bad rows may lack a time, so they are grouped by reason instead of event date.
        replace_loads(bad, quarantine_path, "reason", "arrival_date", loaded)


def conform_feed_actions(
    spark: SparkSession, path: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load raw feed events; return the good rows (all columns plus ``event_date``)."""
    good, bad = split_rows(read_declared(spark, path, FEED_SCHEMA), feed_checks())
    _store(good, bad, clean_path, quarantine_path)
    return good


def conform_message_actions(
    spark: SparkSession, path: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load raw message events; ``receiver_id`` replaces the stored spelling; return the good rows."""
    good, bad = split_rows(read_declared(spark, path, MESSAGE_SCHEMA), message_checks())
    _store(good, bad, clean_path, quarantine_path)
    return good
