"""Daily dimension report: feed and messenger measures per user, summed by OS, gender and age.

Per user and day: likes and views from the feed; messages sent, distinct
recipients, messages received and distinct senders from the messenger.  Each
user is joined to every distinct (gender label, age, OS) profile they have
over all history, so a user with k profiles counts k times.  The merged rows
are summed per dimension value and stored as the day's partition of the report
table.

Every function takes a day range and keys its rows by ``event_date``, so one
plan computes one day or a backfill of many; a day's rows depend only on that
day's events and the profile history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.plans.dashboards import stack_dimensions
from pulseboard.plans.kpis import as_date
from pulseboard.plans.profiles import labelled_profiles
from pulseboard.sources.sinks import ensure_table, replace_days
from pulseboard.sources.tables import on_days

PROFILE_KEYS = ["gender", "age", "os"]
FEED_MEASURES = ["likes", "views"]
MESSAGE_MEASURES = ["messages_sent", "users_sent", "messages_received", "users_received"]
REPORT_MEASURES = ["views", "likes", *MESSAGE_MEASURES]
REPORT_DIMENSIONS = ["os", "gender", "age"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        *[T.StructField(m, T.LongType()) for m in REPORT_MEASURES],
    ]
)


def _days(df: DataFrame, first, last) -> DataFrame:
    return df.filter(on_days(F.col("time"), as_date(first), as_date(last or first)))


def feed_user_daily(feed: DataFrame, first, last=None, profiles: DataFrame | None = None) -> DataFrame:
    """Likes and views per user and day in ``[first, last]``, one row per user profile."""
    counts = _days(feed, first, last).groupBy("user_id", F.to_date("time").alias("event_date")).agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
    )
    prof = profiles if profiles is not None else labelled_profiles(feed)
    return counts.join(prof, "user_id").select("user_id", "event_date", *PROFILE_KEYS, *FEED_MEASURES)


def message_user_daily(
    messages: DataFrame,
    first,
    last=None,
    how: str = "inner",
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Messages sent and received per user and day, with the user's sender profiles.

    ``how="inner"`` keeps users who both sent and received that day;
    ``how="full"`` keeps everyone, with zeros for the missing side and one row
    with null profile for a user who never sent.
    """
    rows = _days(messages, first, last).withColumn("event_date", F.to_date("time"))
    sent = rows.groupBy("user_id", "event_date").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )
    received = (
        rows.filter(F.col("receiver_id").isNotNull())
        .groupBy(F.col("receiver_id").alias("user_id"), "event_date")
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )
    prof = profiles if profiles is not None else labelled_profiles(messages)
    if how == "inner":
        both = sent.join(received, ["user_id", "event_date"], "inner")
        joined = both.join(prof, "user_id", "inner")
    elif how == "full":
        both = sent.join(received, ["user_id", "event_date"], "full").na.fill(0, MESSAGE_MEASURES)
        joined = both.join(prof, "user_id", "left")
    else:
        raise ValueError(f"unknown join {how!r}; use 'inner' or 'full'")
    return joined.select("user_id", "event_date", *PROFILE_KEYS, *MESSAGE_MEASURES)


def user_daily_activity(feed_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Merge feed and message rows on (user, day, profile); missing measures are 0.

    Grouping treats null keys as equal, so this is the null-matching full merge
    in one shuffle, without a full outer join.
    """
    keys = ["user_id", "event_date", *PROFILE_KEYS]
    zero = F.lit(0).cast("long")
    f = feed_daily.select(*keys, *FEED_MEASURES, *[zero.alias(m) for m in MESSAGE_MEASURES])
    m = message_daily.select(*keys, *[zero.alias(x) for x in FEED_MEASURES], *MESSAGE_MEASURES)
    measures = [*FEED_MEASURES, *MESSAGE_MEASURES]
    return f.unionByName(m).groupBy(*keys).agg(*[F.sum(x).cast("long").alias(x) for x in measures])


def dimension_report(activity: DataFrame, dims=REPORT_DIMENSIONS) -> DataFrame:
    """Six measure sums per (event_date, dimension, value); null values are labelled 'unknown'."""
    stacked = stack_dimensions(activity, list(dims), ["event_date", *REPORT_MEASURES])
    return stacked.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(m).cast("long").alias(m) for m in REPORT_MEASURES]
    )


def report_rows(
    feed: DataFrame,
    messages: DataFrame,
    first,
    last=None,
    feed_profiles: DataFrame | None = None,
    message_profiles: DataFrame | None = None,
) -> DataFrame:
    """Report rows for every day in ``[first, last]`` (one day when ``last`` is omitted).

    Profiles are derived from the whole history of each table unless a stored snapshot of its
    :func:`~pulseboard.plans.profiles.labelled_profiles` is given; with both, only the
    requested days' events are read.
    """
    activity = user_daily_activity(
        feed_user_daily(feed, first, last, feed_profiles),
        message_user_daily(messages, first, last, how="inner", profiles=message_profiles),
    )
    return dimension_report(activity).select(*REPORT_SCHEMA.fieldNames())


def run_dimension_report(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    first,
    last=None,
    target: str = "",
    feed_profiles: DataFrame | None = None,
    message_profiles: DataFrame | None = None,
) -> DataFrame:
    """Compute the days ``[first, last]`` and replace exactly those partitions of ``target``.

    Creating the table if absent and overwriting partitions dynamically makes a
    rerun, or a restart of a stopped backfill, produce the same table; days
    outside the range are untouched, and a day that no longer has rows becomes empty.
    Returns the stored rows of the range.  Profile snapshots are used as in :func:`report_rows`.
    """
    ensure_table(spark, target, REPORT_SCHEMA, "event_date")
    lo, hi = as_date(first), as_date(last or first)
    replace_days(report_rows(feed, messages, first, last, feed_profiles, message_profiles), target, "event_date", lo, hi)
    stored = spark.read.schema(REPORT_SCHEMA).parquet(target)
    return stored.filter(F.col("event_date").between(F.lit(lo), F.lit(hi))).select(*REPORT_SCHEMA.fieldNames())
