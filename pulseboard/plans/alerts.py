"""Anomaly alerts on the five 15-minute series.

The alert job runs every 15 minutes.  It buckets both services since the
midnight that starts yesterday, scores the series with a smoothed
interquartile band plus a jump rule, and alerts on each series whose last
closed bucket is anomalous.  Alerts go to the outbox keyed by series and
bucket, so a rerun never sends one twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import bucket_start, signed_percent
from pulseboard.operators.detector import SCORE_COLUMNS, last_rows, score_series, with_last_flag, with_previous
from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.plans.buckets import all_series, fill_gaps
from pulseboard.plans.dashboards import stack_dimensions
from pulseboard.sources.sinks import append_outbox, replace_partitions

SERIES_KEYS = ["service", "metric"]


def anomaly_scores(
    feed: DataFrame,
    messages: DataFrame,
    mode: str = "centered",
    gap_fill: bool = False,
    start=None,
    end=None,
    a: float = 2.5,
    n: int = 7,
    min_change: float = 25.0,
) -> DataFrame:
    """Score every bucket of the five series.

    ``mode="centered"`` smooths the band over rows t-3..t+3, as the alert chart
    shows it; ``mode="live"`` over t-3..t only, so verdicts never change later.
    ``gap_fill`` adds zero rows for empty buckets before scoring.
    """
    series = all_series(feed, messages, start, end)
    if gap_fill:
        series = fill_gaps(series)
    scored = score_series(series, SERIES_KEYS, "t15", "value", a=a, n=n, min_change=min_change, mode=mode)
    return scored.select(*SERIES_KEYS, "t15", "value", *SCORE_COLUMNS)


def alert_window(as_of) -> tuple[Column, Column]:
    """Bounds of the job's scan: after the midnight starting the day before ``as_of``,
    before the start of ``as_of``'s own bucket (both exclusive)."""
    moment = F.lit(as_of).cast("timestamp")
    start = F.date_sub(F.to_date(moment), 1).cast("timestamp")
    end = bucket_start(moment)
    return start, end


def scored_window(feed: DataFrame, messages: DataFrame, as_of, **kw) -> DataFrame:
    start, end = alert_window(as_of)
    scored = anomaly_scores(feed, messages, mode="centered", start=start, end=end, **kw)
    return with_previous(scored, SERIES_KEYS)


def latest_alerts(feed: DataFrame, messages: DataFrame, as_of, **kw) -> DataFrame:
    """Series whose last closed bucket before ``as_of`` alerts, with previous value and change."""
    last = last_rows(scored_window(feed, messages, as_of, **kw), SERIES_KEYS)
    return last.filter("is_alert").select(*SERIES_KEYS, "t15", "value", "previous", "change")


def alert_context(feed: DataFrame, messages: DataFrame, as_of, **kw) -> DataFrame:
    """Chart data for each alerting series: every scored bucket of the window and a last-point flag."""
    scored = with_last_flag(scored_window(feed, messages, as_of, **kw), SERIES_KEYS)
    return scored.filter("last_alert").select(*SERIES_KEYS, "t15", "value", "low", "up", "is_alert", "is_last")


def alert_message(service="service", title="title", t15="t15", value="value", change="change",
                  url="dashboard_url") -> Column:
    """The alert text: service, metric title, bucket time, value and change, plus a link."""
    return F.format_string(
        "Alert [%s] %s at %s UTC: value %d, %s against the previous bucket (band of 2.5 IQR, jump over 25%%). %s",
        F.col(service),
        F.col(title),
        F.date_format(F.col(t15), "yyyy-MM-dd HH:mm"),
        F.col(value),
        signed_percent(F.col(change)),
        F.coalesce(F.col(url), F.lit("")),
    )


def alert_replay(feed: DataFrame, messages: DataFrame, alert_series: DataFrame, **kw) -> DataFrame:
    """Every alert the live job would have sent over the whole period, with its text."""
    scored = with_previous(anomaly_scores(feed, messages, mode="live", **kw), SERIES_KEYS)
    alerts = scored.filter("is_alert")
    info = broadcast_if_small(alert_series.dropDuplicates(SERIES_KEYS))
    return (
        alerts.join(info, SERIES_KEYS, "left")
        .withColumn("message", alert_message())
        .select(*SERIES_KEYS, "t15", "value", "previous", "change", "title", "dashboard_url", "message")
    )


DRIVER_DIMENSIONS = ("country", "city", "os", "source", "gender", "age")


def _segment_counts(events: DataFrame, service: str, buckets: DataFrame, dims: Sequence[str]) -> DataFrame:
    """``(service, metric, t15, dimension, dimension_value, n)`` for the given buckets of one service."""
    if service == "feed":
        measures = {a + "s": F.count_if(F.col("action") == a) for a in ("view", "like")}
    else:
        measures = {"messages_sent": F.count("receiver_id")}
    wanted = buckets.filter(F.col("service") == service).select("t15")
    rows = events.withColumn("t15", bucket_start("time")).join(broadcast_if_small(wanted), "t15", "left_semi")
    # Events shrink to one row per user and profile before each row is laid out by dimension.
    per_user = rows.groupBy("t15", "user_id", *dims).agg(*[m.alias(name) for name, m in measures.items()])
    counts = (
        stack_dimensions(per_user, list(dims), ["t15", "user_id", *measures])
        .groupBy("t15", "dimension", "dimension_value")
        .agg(F.count_distinct("user_id").alias("users"), *[F.sum(name).alias(name) for name in measures])
    )
    long = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("n")) for m in ("users", *measures)]))
    return counts.select(F.lit(service).alias("service"), "t15", "dimension", "dimension_value", long.alias("_m")).select(
        "service", "_m.metric", "t15", "dimension", "dimension_value", "_m.n"
    )


def alert_drivers(feed: DataFrame, messages: DataFrame, dims: Sequence[str] = DRIVER_DIMENSIONS, **kw) -> DataFrame:
    """What each alert is made of: every dimension value's part of the jump from the bucket before.

    Alerts come from live scoring.  The buckets that alert and the ones before them are found first, from one
    row per bucket; only their events are then counted by value.  ``rank`` 1 is the value that moved most
    in the alert's own direction.
    """
    before = Window.partitionBy(*SERIES_KEYS).orderBy("t15")
    scored = with_previous(anomaly_scores(feed, messages, mode="live", **kw), SERIES_KEYS)
    alerts = (
        scored.withColumn("before", F.lag("t15").over(before))
        .filter("is_alert")
        .select(*SERIES_KEYS, F.col("t15").alias("alert"), "before", (F.col("value") > F.col("previous")).alias("rose"))
        .checkpoint(eager=True)
    )
    both = F.explode(F.array(F.struct(F.col("alert").alias("t15"), F.lit(1).alias("now")), F.struct(F.col("before").alias("t15"), F.lit(0).alias("now"))))
    sides = alerts.select(*SERIES_KEYS, "alert", "rose", both.alias("_b")).select(*SERIES_KEYS, "alert", "rose", "_b.*")
    buckets = sides.select("service", "t15").distinct()
    counts = _segment_counts(feed, "feed", buckets, dims).unionByName(_segment_counts(messages, "messenger", buckets, dims))
    keys = [*SERIES_KEYS, "alert", "rose", "dimension", "dimension_value"]
    jumps = (
        counts.join(broadcast_if_small(sides), [*SERIES_KEYS, "t15"])
        .groupBy(*keys)
        .agg(F.sum(F.col("n") * F.col("now")).alias("value"), F.sum(F.col("n") * (1 - F.col("now"))).alias("previous"))
        .withColumn("change", F.col("value") - F.col("previous"))
    )
    order = F.when(F.col("rose"), -F.col("change")).otherwise(F.col("change"))
    rank = F.dense_rank().over(Window.partitionBy(*SERIES_KEYS, "alert", "dimension").orderBy(order))
    return jumps.withColumn("rank", rank).select(
        *SERIES_KEYS, F.col("alert").alias("t15"), "dimension", "dimension_value", "value", "previous", "change", "rank"
    )


def run_alert_job(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    alert_series: DataFrame,
    as_of,
    outbox_path: str,
    chart_path: str,
    **kw,
) -> DataFrame:
    """One run of the 15-minute job.

    Appends one message per alerting series and bucket to the outbox (never the
    same key twice), stores the scored window for the alert chart under the
    run's moment, and returns the alerts with their dashboard links.
    """
    scored = scored_window(feed, messages, as_of, **kw).checkpoint(eager=True)
    run_key = F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH:mm")
    replace_partitions(scored.withColumn("run_at", run_key), chart_path, "run_at")
    last = last_rows(scored, SERIES_KEYS).filter("is_alert")
    info = broadcast_if_small(alert_series.dropDuplicates(SERIES_KEYS))
    alerts = last.join(info, SERIES_KEYS, "left")
    append_outbox(
        spark,
        alerts.select(
            F.lit("alert").alias("kind"),
            *SERIES_KEYS,
            F.col("t15").alias("period"),
            alert_message().alias("message"),
        ),
        outbox_path,
    )
    return alerts.select(*SERIES_KEYS, "t15", "value", "previous", "change", "dashboard_url")
