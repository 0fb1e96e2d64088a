"""User profiles derived from events.

There is no user table: attributes are copied onto every event.  Two views of a
profile are used.  ``user_profiles`` keeps every distinct attribute combination
a user ever had, which is how the daily report joins them (a user whose OS
changed counts once per profile).  ``user_profiles_latest`` keeps one profile per
user, from the latest event, for dashboards that count each user once.

``update_profile_snapshot`` keeps the distinct combinations of both services in a stored table that takes in
each day's arrivals, so that daily jobs need not scan all history for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import gender_label
from pulseboard.sources.merged import load_arrivals

LATEST_ATTRS = ["gender", "age", "os", "country", "city", "source"]


def user_profiles(events: DataFrame, attrs: Sequence[str] = ("gender", "age", "os")) -> DataFrame:
    """Distinct ``(user_id, *attrs)`` over all rows; nulls are values and text is compared as stored."""
    return events.select("user_id", *attrs).distinct()


def labelled_profiles(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, gender label, age, os)``, labelled before the distinct as the report joins them."""
    return events.select("user_id", gender_label("gender").alias("gender"), "age", "os").distinct()


def latest_by_time(events: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Attributes taken together from each key's row with the greatest ``(time, received_at)``.

    ``max_by`` is a partial aggregate, so a user with a huge share of the rows is
    reduced on the map side before the shuffle.
    """
    # Rows tied on (time, received_at) are broken by the attributes themselves
    # (largest first, nulls lowest), so reruns give the same answer.
    picked = events.groupBy(*keys).agg(
        F.max_by(F.struct(*attrs), F.struct("time", "received_at", *attrs)).alias("_p")
    )
    return picked.select(*keys, *[F.col(f"_p.{a}").alias(a) for a in attrs])


def user_profiles_latest(feed: DataFrame) -> DataFrame:
    """One profile per user from the latest feed event (then latest arrival)."""
    return latest_by_time(feed, ["user_id"], LATEST_ATTRS)


def user_first_seen(feed: DataFrame) -> DataFrame:
    """Each user's first UTC day in the feed, with the source of the earliest row."""
    # Rows tied on (time, received_at) are broken by preferring a stored source,
    # then the smallest, so reruns give the same answer.
    order = F.struct("time", "received_at", F.col("source").isNull(), F.coalesce("source", F.lit("")))
    first = feed.groupBy("user_id").agg(
        F.min_by(F.col("source"), order).alias("first_source"),
        F.min("time").alias("_t"),
    )
    return first.select("user_id", F.to_date("_t").alias("start_date"), "first_source")


SNAPSHOT_KEYS = ["service", "user_id", "gender", "age", "os"]


def _merge_profiles(rows: DataFrame) -> DataFrame:
    # Grouping treats nulls as equal, so rows with nulls in the same places are one profile.
    return rows.groupBy(*SNAPSHOT_KEYS).agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def update_profile_snapshot(spark: SparkSession, feed: DataFrame, messages: DataFrame, path: str) -> DataFrame:
    """Bring the stored profiles at ``path`` up to date with what has arrived; return them.

    One row per service (``feed`` or ``messenger``), user and distinct ``(gender, age, os)`` as stored, with
    the first and last UTC day on which the user had it.  Messenger profiles are the sender's.
    """
    columns = ["user_id", "gender", "age", "os", "time", "received_at"]
    events = feed.select(F.lit("feed").alias("service"), *columns).unionByName(
        messages.select(F.lit("messenger").alias("service"), *columns)
    )
    day = F.to_date("time")

    def summarize(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SNAPSHOT_KEYS).agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))

    return load_arrivals(spark, path, events, summarize, _merge_profiles)


def snapshot_profiles(snapshot: DataFrame, service: str) -> DataFrame:
    """One service's profiles from the snapshot, in the form of :func:`labelled_profiles`."""
    return labelled_profiles(snapshot.filter(F.col("service") == service))
