"""Visits: how long people stay, and what they do in one sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_visits(feed: DataFrame, messages: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per visit to either service; a visit ends after more than ``minutes`` without a feed row or message sent.

    Receiving messages is no activity.  Visits may cross midnight.  ``posts`` are the distinct posts of
    feed rows of any action; repeated rows count in ``views``, ``likes`` and ``messages_sent``.
    """
    nothing = F.lit(None)
    events = feed.select("user_id", "time", "action", "post_id", nothing.cast("long").alias("receiver_id")).unionByName(
        messages.select("user_id", "time", nothing.cast("string").alias("action"), nothing.cast("long").alias("post_id"), "receiver_id")
    )
    # Session windows that only touch are merged, so a gap of exactly ``minutes`` stays within a visit.
    window = F.session_window("time", f"{minutes} minutes")
    return (
        events.groupBy("user_id", window)
        .agg(
            F.min("time").alias("visit_start"),
            F.max("time").alias("visit_end"),
            F.count_if(F.col("action") == "view").alias("views"),
            F.count_if(F.col("action") == "like").alias("likes"),
            F.size(F.collect_set("post_id")).cast("long").alias("posts"),
            F.count("receiver_id").alias("messages_sent"),
        )
        .drop("session_window")
    )
