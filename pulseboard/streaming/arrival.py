"""Which rows of a stream arrive in time, decided row by row, and state kept between micro-batches.

Spark moves a watermark only between micro-batches, so what it drops depends on how rows are dealt
into them.  Here a row is held against the greatest event time seen up to its own arrival, so
any split into micro-batches gives the same result.  Rows are taken in order of
``received_at`` (those without one arrive at their event time); rows that arrive at the same
moment are seen together.

State between micro-batches lies in two folders used in turn: a micro-batch reads what the one
before left and overwrites the older folder, so a repeated micro-batch finds its input unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.sizing import broadcast_if_small

SEEN_SCHEMA = T.StructType([T.StructField("greatest", T.TimestampType())])


def read_state(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What the micro-batch before ``batch_id`` left; nothing before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/turn={(batch_id - 1) % 2}")


def write_state(state: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Leave ``state`` for the next micro-batch; return it as stored."""
    path = f"{root}/turn={batch_id % 2}"
    state.write.mode("overwrite").parquet(path)
    return state.sparkSession.read.schema(state.schema).parquet(path)


def greatest_times(batch: DataFrame, root: str, batch_id: int) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The greatest event time seen before this micro-batch and after it."""
    spark = batch.sparkSession
    earlier = read_state(spark, root, batch_id, SEEN_SCHEMA)
    before = earlier.agg(F.max("greatest").alias("t")).first()["t"]
    top = batch.agg(F.max("time").alias("t")).first()["t"]
    after = max((t for t in (before, top) if t is not None), default=None)
    write_state(spark.createDataFrame([(after,)], SEEN_SCHEMA), root, batch_id)
    return before, after


def in_time(batch: DataFrame, before: dt.datetime | None, lateness: str, due: Column | None = None) -> DataFrame:
    """Rows whose ``due`` time (their event time) is at most ``lateness`` before the greatest time seen.

    The greatest times before and at the end of a row's minute of arrival settle almost every row, and are few
    enough to be sent to all tasks, so these rows are not shuffled.  Only rows that are due between
    the two are held against the moments of arrival, those of their minutes.
    """
    moment = F.coalesce("received_at", "time")
    rows = batch.filter(F.col("time").isNotNull()).withColumns({"_moment": moment, "_minute": F.date_trunc("minute", moment)})
    past = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    first = F.lit(before).cast("timestamp")
    minutes = rows.groupBy("_minute").agg(F.max("time").alias("_top"))
    minutes = minutes.withColumn("_low", F.greatest(F.max("_top").over(past), first)).checkpoint()
    allowance = F.expr(f"INTERVAL {lateness}")
    dated = rows.withColumn("_due", F.col("time") if due is None else due).join(broadcast_if_small(minutes), "_minute")
    sure = F.col("_due") >= F.greatest("_low", "_top") - allowance
    kept = dated.filter(sure).select(*batch.columns)
    open_rows = dated.filter(~sure & F.coalesce(F.col("_due") >= F.col("_low") - allowance, F.lit(True)))
    unsettled = open_rows.select("_minute").distinct().checkpoint()
    if unsettled.isEmpty():
        return kept
    return kept.unionByName(_in_time_by_moment(rows.join(unsettled, "_minute", "left_semi"), open_rows, allowance).select(*batch.columns))


def _in_time_by_moment(rows: DataFrame, open_rows: DataFrame, allowance: Column) -> DataFrame:
    """Those of ``open_rows`` that are in time by the greatest time up to their own moment; ``rows`` are all of their minutes.

    Rows are counted together before they are compared: first within each second, which has at most a million
    moments, then over the seconds of the minute.
    """
    second = F.date_trunc("second", "_moment").alias("_second")
    moments = rows.groupBy("_minute", "_moment").agg(F.max("time").alias("_upto")).select("_minute", "_moment", "_upto", second)
    seconds = moments.groupBy("_minute", "_second").agg(F.max("_upto").alias("_upto"))
    earlier = Window.partitionBy("_minute").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.select("_second", F.max("_upto").over(earlier).alias("_earlier"))
    within = F.max("_upto").over(Window.partitionBy("_second").orderBy("_moment")).alias("_within")
    judged = open_rows.join(moments.select("_moment", "_second", within).join(seconds, "_second"), "_moment")
    return judged.filter(F.col("_due") >= F.greatest("_within", "_earlier", "_low") - allowance)
