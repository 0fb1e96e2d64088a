"""Streaming jobs against their batch counterparts on small landed files.

Events are made up for the tests and landed as one Parquet file per arrival
slice, read one file per micro-batch.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.plans.buckets import all_series
from pulseboard.streaming import alerts as stream_alerts
from pulseboard.streaming import buckets as stream_buckets
from pulseboard.streaming import today as stream_today
from pulseboard.streaming.arrival import in_time
from pulseboard.streaming.reader import read_event_stream
from tests.builders import at, feed, messages


def land(df, folder, slices):
    """Write each arrival slice (a list of row predicates over received_at) as its own file."""
    for i, (lo, hi) in enumerate(slices):
        part = df.filter((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        part.coalesce(1).write.parquet(f"{folder}/slice={i:05d}")


def feed_events(spark):
    rows = []
    for minute in range(0, 240, 7):
        for u in range(1 + minute % 3):
            rows.append({"time": at(0, minute), "user_id": u, "action": "like" if u == 1 else "view"})
    # Arrives with the third slice but belongs to the first hour: 2 hours late.
    rows.append({"time": at(0, 20), "user_id": 9, "received_at": at(0, 140)})
    # Arrives 10 minutes late: within a 15-minute allowance.
    rows.append({"time": at(0, 75), "user_id": 8, "received_at": at(0, 85)})
    # Closing event, well after the rest; its own bucket never closes.
    rows.append({"time": at(1, 0), "user_id": 7})
    return feed(spark, rows)


SLICES = [(at(0, 0), at(0, 60)), (at(0, 60), at(0, 120)), (at(0, 120), at(0, 180)),
          (at(0, 180), at(0, 240)), (at(0, 240), at(2, 0))]


def expected_buckets(spark, events, drop_late):
    df = events.filter(F.col("user_id") != 7)
    if drop_late:
        df = df.filter(F.col("user_id") != 9)
    empty = messages(spark, [{"time": at(5), "user_id": 1}]).limit(0)
    return all_series(df, empty).filter("service = 'feed'")


def run_buckets(spark, scratch, events, lateness, stop_after=None):
    landing = f"{scratch}/landing"
    land(events, landing, SLICES)
    stream = read_event_stream(spark, f"{landing}/slice=*", "feed", files_per_trigger=1)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    if stop_after is not None:
        # A first run that stops early, as after a failure; the rerun resumes from the checkpoint.
        q = stream_buckets.start_bucket_stream(stream, "feed", out, ck, lateness, available_now=False)
        while q.lastProgress is None or q.lastProgress["batchId"] < stop_after:
            q.awaitTermination(0.5)
        q.stop()
    q = stream_buckets.start_bucket_stream(stream, "feed", out, ck, lateness)
    q.awaitTermination()
    return stream_buckets.read_bucket_stream(spark, out)


@pytest.mark.parametrize("lateness, drop_late", [("3 hours", False), ("15 minutes", True)])
def test_bucket_stream_equals_batch(spark, scratch, lateness, drop_late):
    events = feed_events(spark)
    got = sorted(run_buckets(spark, scratch, events, lateness).collect())
    want = sorted(expected_buckets(spark, events, drop_late).select("service", "metric", "t15", "value").collect())
    assert got == want


def test_bucket_stream_survives_restart(spark, scratch):
    events = feed_events(spark)
    got = sorted(run_buckets(spark, scratch, events, "3 hours", stop_after=1).collect())
    want = sorted(expected_buckets(spark, events, False).select("service", "metric", "t15", "value").collect())
    assert got == want


def test_replayed_batch_overwrites_itself(spark, scratch):
    events = feed_events(spark)
    run_buckets(spark, scratch, events, "3 hours")
    first = sorted(stream_buckets.read_bucket_stream(spark, f"{scratch}/out").collect())
    stored = spark.read.option("basePath", f"{scratch}/out").parquet(f"{scratch}/out/service=feed/batch_id=*")
    bid = stored.agg(F.max("batch_id")).first()[0]
    rows = stored.filter(F.col("batch_id") == bid).select("metric", "t15", "value").collect()
    # Replaying a micro-batch rewrites its own folder with the same closed buckets.
    replay = spark.createDataFrame(rows, "metric string, t15 timestamp, value long")
    replay.write.mode("overwrite").parquet(stream_buckets.batch_folder(f"{scratch}/out", "feed", bid))
    assert sorted(stream_buckets.read_bucket_stream(spark, f"{scratch}/out").collect()) == first


def test_today_counters(spark, scratch):
    events = feed_events(spark).filter(F.col("user_id") != 7)
    landing = f"{scratch}/landing"
    land(events, landing, SLICES)
    q = stream_today.start_today_stream(read_event_stream(spark, f"{landing}/slice=*", "feed", files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    got = stream_today.read_today(spark, f"{scratch}/out").collect()
    assert len(got) == 1
    day = got[0]
    exact = events.agg(F.count(F.lit(1)).alias("e"), F.count_if(F.col("action") == "view").alias("v"),
                       F.count_if(F.col("action") == "like").alias("l"), F.count_distinct("user_id").alias("u"),
                       F.count_distinct("post_id").alias("p")).first()
    assert (day.events, day.views, day.likes) == (exact.e, exact.v, exact.l)
    assert abs(day.users - exact.u) <= 3 and abs(day.posts - exact.p) <= 3
    assert day.ctr == pytest.approx(exact.l / exact.v)


def test_alert_stream_records_live_alerts_once(spark, scratch):
    rows = []
    values = [10, 12, 11, 13, 12, 14, 13, 12, 40, 13, 12, 11]
    for i, n in enumerate(values):
        rows += [{"time": at(0, 15 * i + 1), "user_id": 1000 + u} for u in range(n)]
    rows.append({"time": at(1, 0), "user_id": 1})  # closing event
    events = feed(spark, rows)
    landing = f"{scratch}/landing"
    land(events, landing, [(at(0, 15 * i), at(0, 15 * (i + 1))) for i in range(12)] + [(at(0, 180), at(2, 0))])
    info = spark.createDataFrame([("feed", m, m.title(), "https://dash.invalid/feed") for m in ("users", "views", "likes")],
                                 "service string, metric string, title string, dashboard_url string")
    stream = read_event_stream(spark, f"{landing}/slice=*", "feed", files_per_trigger=1)
    q = stream_alerts.start_alert_stream(spark, stream, "feed", info, f"{scratch}/alerts", f"{scratch}/ck")
    q.awaitTermination()
    got = stream_alerts.read_alerts(spark, f"{scratch}/alerts").collect()
    assert sorted((r.metric, r.t15, r.value, r.previous) for r in got) == [
        ("users", at(0, 120), 40, 12),
        ("views", at(0, 120), 40, 12),
    ]
    outbox = spark.read.parquet(f"{scratch}/alerts/outbox")
    assert outbox.count() == 2


def test_rows_clearly_in_time_or_late_are_not_shuffled(spark):
    before = dt.datetime(2026, 3, 1, 12)
    rows = [{"time": at(0, i), "user_id": i, "received_at": at(0, i + (60 if i % 9 == 0 else 1))} for i in range(1, 90)]
    got = in_time(feed(spark, rows), before, "15 minutes")
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.user_id for r in got.collect()) == [i for i in range(1, 90) if i % 9 or i > 73]
