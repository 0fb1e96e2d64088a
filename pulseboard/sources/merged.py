"""Stored tables that hold one row per key and take in each day's arrivals.

Events are loaded by the UTC date on which they arrived.  A load sums its events up to one row per key
and merges them with the stored rows, so earlier events are never read again.  The table keeps a log of the
loads with their row counts: an arrival day is loaded once, and again only if its row count
has changed since (rows that a store received after the load).

Merges must give the same result when a row is merged twice (smallest, largest, union), so a repeated
load changes nothing, and the result does not depend on the order or size of the loads.  Rows taken out of the source after
their load stay counted; build the table anew for that.

The table lies in two folders used in turn.  A load writes the older one, rows first and the log last;
the valid folder is the one whose log has the greatest version.  A load that stops halfway is thus
simply repeated, and readers of the previous version are undisturbed until the next load but one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.sources.sinks import path_exists
from pulseboard.sources.tables import on_days

LOG_SCHEMA = T.StructType(
    [
        T.StructField("arrival_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def arrived_on(first: dt.date, last: dt.date) -> Column:
    """Rows that arrived on the days ``[first, last]``; those without a time of arrival came at their event time.

    Written on the stored columns, so that it reaches the Parquet scan.
    """
    return on_days(F.col("received_at"), first, last) | (F.col("received_at").isNull() & on_days(F.col("time"), first, last))


def arrival_day() -> Column:
    return F.to_date(F.coalesce("received_at", "time"))


def _valid_turn(spark: SparkSession, path: str) -> tuple[int | None, DataFrame]:
    """The folder in use (None before the first load) and its log."""
    logs = [
        spark.read.schema(LOG_SCHEMA).parquet(f"{path}/turn={turn}/loads").withColumn("turn", F.lit(turn))
        for turn in (0, 1)
        if path_exists(spark, f"{path}/turn={turn}/loads/_SUCCESS")
    ]
    if not logs:
        return None, spark.createDataFrame([], LOG_SCHEMA)
    both = logs[0] if len(logs) == 1 else logs[0].unionByName(logs[1])
    turn = both.orderBy(F.col("version").desc()).first()["turn"]
    return turn, both.filter(F.col("turn") == turn).drop("turn")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table as its last finished load left it."""
    turn, _ = _valid_turn(spark, path)
    if turn is None:
        raise ValueError(f"nothing has been loaded into {path}")
    return spark.read.parquet(f"{path}/turn={turn}/rows")


def load_arrivals(
    spark: SparkSession,
    path: str,
    events: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    days_per_load: int = 14,
) -> DataFrame:
    """Load the arrival days of ``events`` that the table at ``path`` lacks; return the table.

    ``summarize`` turns events into rows of the table, ``merge`` brings several rows of one key together.
    Run daily, this is one load of one day.  A table that is far behind catches up in loads of at most
    ``days_per_load`` days, so that a stopped run has little to repeat.
    """
    turn, log = _valid_turn(spark, path)
    known = {r["arrival_day"]: r["rows"] for r in log.collect()}  # one row per day
    version = max((r["version"] for r in log.select("version").distinct().collect()), default=0)
    arrived = events.groupBy(arrival_day().alias("arrival_day")).agg(F.count(F.lit(1)).alias("rows"))
    due = sorted((r["arrival_day"], r["rows"]) for r in arrived.collect() if known.get(r["arrival_day"]) != r["rows"])
    for i in range(0, len(due), days_per_load):
        part = dict(due[i : i + days_per_load])
        rows = summarize(events.filter(arrived_on(min(part), max(part)) & arrival_day().isin(list(part))))
        if turn is not None:
            rows = spark.read.parquet(f"{path}/turn={turn}/rows").unionByName(rows)
        turn = 0 if turn is None else 1 - turn
        version += 1
        known |= part
        merge(rows).write.mode("overwrite").parquet(f"{path}/turn={turn}/rows")
        entries = spark.createDataFrame([(day, n, version) for day, n in known.items()], LOG_SCHEMA)
        entries.coalesce(1).write.mode("overwrite").parquet(f"{path}/turn={turn}/loads")
    return read_merged(spark, path)
