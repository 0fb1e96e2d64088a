"""Dashboard queries over the feed and the messenger.

Each function returns a small table a BI tool can chart directly.  Distinct
user counts are exact; wherever several figures need the same distinct pairs
(user and period, user and day), those pairs are aggregated once and reused, so
the shuffle carries pre-aggregated rows rather than events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import bucket_start, hour_minute, period_start, ratio
from pulseboard.operators.ranking import exact_quantiles
from pulseboard.plans.kpis import as_date
from pulseboard.plans.profiles import user_profiles_latest
from pulseboard.sources.tables import on_days


def _view() -> F.Column:
    return F.col("action") == "view"


def _like() -> F.Column:
    return F.col("action") == "like"


def feed_overview(feed: DataFrame, grain: str = "day") -> DataFrame:
    """Views, likes, CTR and exact users per period, plus a total row with null period."""
    return (
        feed.rollup(period_start("time", grain).alias("period_start"))
        .agg(
            F.count_if(_view()).alias("views"),
            F.count_if(_like()).alias("likes"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("period_start", "views", "likes", ratio("likes", "views").alias("ctr"), "users")
    )


def apply_filters(
    feed: DataFrame,
    countries: Sequence[str] | None = None,
    genders: Sequence[int] | None = None,
    oss: Sequence[str] | None = None,
    post_ids: Sequence[int] | None = None,
    first_day=None,
    last_day=None,
) -> DataFrame:
    """Dashboard filters: each given list keeps exact, case-sensitive matches (null never passes)."""
    cond = F.lit(True)
    for column, values in (("country", countries), ("gender", genders), ("os", oss), ("post_id", post_ids)):
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    if first_day is not None:
        cond = cond & (F.col("time") >= F.lit(as_date(first_day)).cast("timestamp"))
    if last_day is not None:
        cond = cond & (F.col("time") < F.lit(as_date(last_day) + dt.timedelta(days=1)).cast("timestamp"))
    return feed.filter(F.coalesce(cond, F.lit(False)))


def filtered_feed_overview(feed: DataFrame, grain: str = "day", **filters) -> DataFrame:
    return feed_overview(apply_filters(feed, **filters), grain)


def active_users(feed: DataFrame) -> DataFrame:
    """DAU, plus distinct users of the day's calendar week (Monday start) and month.

    One grouping-sets aggregation over distinct (user, day) pairs computes all
    three counts, so the events are read once.
    """
    pairs = feed.select(
        "user_id",
        F.to_date("time").alias("day"),
        period_start("time", "week").alias("week"),
        period_start("time", "month").alias("month"),
    ).distinct()
    counts = (
        pairs.groupingSets([["day"], ["week"], ["month"]], "day", "week", "month")
        .agg(F.count_distinct("user_id").alias("users"))
        .checkpoint(eager=True)
    )
    dau = counts.filter(F.col("day").isNotNull()).select("day", F.col("users").alias("dau"))
    wau = counts.filter(F.col("week").isNotNull()).select("week", F.col("users").alias("wau"))
    mau = counts.filter(F.col("month").isNotNull()).select("month", F.col("users").alias("mau"))
    return (
        dau.withColumn("week", period_start("day", "week"))
        .withColumn("month", period_start("day", "month"))
        .join(wau, "week")
        .join(mau, "month")
        .select("day", "dau", "wau", "mau")
    )


def weekday_activity(feed: DataFrame) -> DataFrame:
    """Mean daily users, events, views and likes per weekday (0 Monday .. 6 Sunday)."""
    daily = feed.groupBy(F.to_date("time").alias("day")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_view()).alias("views"),
        F.count_if(_like()).alias("likes"),
    )
    return daily.groupBy(F.weekday("day").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("users").alias("mean_users"),
        F.avg("events").alias("mean_events"),
        F.avg("views").alias("mean_views"),
        F.avg("likes").alias("mean_likes"),
    )


def traffic_sources(feed: DataFrame, grain: str = "day") -> DataFrame:
    """Users, events, views, likes, CTR and user share per period and source (null is a source)."""
    per = feed.groupBy(period_start("time", grain).alias("period_start"), "source").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_view()).alias("views"),
        F.count_if(_like()).alias("likes"),
    )
    total = F.sum("users").over(Window.partitionBy("period_start"))
    return per.select(
        "period_start",
        "source",
        "users",
        "events",
        "views",
        "likes",
        ratio("likes", "views").alias("ctr"),
        ratio(F.col("users"), total).alias("user_share"),
    )


def _as_text(column: str) -> F.Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("unknown"))


def stack_dimensions(df: DataFrame, dims: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and dimension: ``dimension, dimension_value`` (null as 'unknown')."""
    return df.select(
        *keep,
        F.explode(
            F.array(
                *[F.struct(F.lit(d).alias("dimension"), _as_text(d).alias("dimension_value")) for d in dims]
            )
        ).alias("_d"),
    ).select(*keep, "_d.dimension", "_d.dimension_value")


def demographics(feed: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Users by gender, age, country and OS from each user's latest profile, plus an 'all' row with mean age.

    The 'all' row is stacked with the dimensions, so one aggregation computes everything.
    """
    latest = profiles if profiles is not None else user_profiles_latest(feed)
    dims = ["gender", "age", "country", "os"]
    stacked = latest.select(
        F.col("age").cast("double").alias("_age"),
        F.explode(
            F.array(
                *[F.struct(F.lit(d).alias("dimension"), _as_text(d).alias("dimension_value")) for d in dims],
                F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("dimension_value")),
            )
        ).alias("_d"),
    ).select("_d.dimension", "_d.dimension_value", "_age")
    return stacked.groupBy("dimension", "dimension_value").agg(
        F.count(F.lit(1)).alias("users"),
        F.when(F.col("dimension") == "all", F.avg("_age")).alias("mean_age"),
    )


def intraday_comparison(feed: DataFrame, day) -> DataFrame:
    """Per 15-minute bucket of ``day``: events, views, likes, users, posts and CTR,
    beside views, users and CTR of the same bucket one and seven days earlier."""
    d = as_date(day)
    days = [d, d - dt.timedelta(days=1), d - dt.timedelta(days=7)]
    cond = F.lit(False)
    for x in days:
        cond = cond | on_days(F.col("time"), x, x)
    per = (
        feed.filter(cond)
        .groupBy(F.to_date("time").alias("day"), hour_minute(bucket_start("time")).alias("hm"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(_view()).alias("views"),
            F.count_if(_like()).alias("likes"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("post_id").alias("posts"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )

    def on(x: dt.date, c: str):
        return F.max(F.when(F.col("day") == F.lit(x), F.col(c)))

    out = per.groupBy("hm").agg(
        *[on(d, c).alias(c) for c in ("events", "views", "likes", "users", "posts", "ctr")],
        on(days[1], "views").alias("views_1d"),
        on(days[1], "users").alias("users_1d"),
        on(days[1], "ctr").alias("ctr_1d"),
        on(days[2], "views").alias("views_7d"),
        on(days[2], "users").alias("users_7d"),
        on(days[2], "ctr").alias("ctr_7d"),
    )
    return out.filter(F.col("events").isNotNull())


def _user_periods(feed: DataFrame, messages: DataFrame, grain: str) -> DataFrame:
    f = feed.select(period_start("time", grain).alias("period_start"), "user_id", F.lit(1).alias("f"), F.lit(0).alias("m"))
    m = messages.select(period_start("time", grain).alias("period_start"), "user_id", F.lit(0).alias("f"), F.lit(1).alias("m"))
    return (
        f.unionByName(m)
        .groupBy("period_start", "user_id")
        .agg(F.max("f").alias("f"), F.max("m").alias("m"))
    )


def service_overlap(feed: DataFrame, messages: DataFrame, grain: str = "day") -> DataFrame:
    """Users of the feed only, the messenger only (as senders), both and either, per period."""
    up = _user_periods(feed, messages, grain)
    f, m = F.col("f") == 1, F.col("m") == 1
    return up.groupBy("period_start").agg(
        F.count_if(f & ~m).alias("feed_only"),
        F.count_if(m & ~f).alias("messenger_only"),
        F.count_if(f & m).alias("both"),
        F.count(F.lit(1)).alias("either"),
    )


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Views, likes and messages sent per (user, day) with any feed row or sent message."""
    f = feed.select(
        "user_id",
        F.to_date("time").alias("day"),
        _view().cast("long").alias("views"),
        _like().cast("long").alias("likes"),
        F.lit(0).cast("long").alias("messages"),
    )
    m = messages.select(
        "user_id",
        F.to_date("time").alias("day"),
        F.lit(0).cast("long").alias("views"),
        F.lit(0).cast("long").alias("likes"),
        F.col("receiver_id").isNotNull().cast("long").alias("messages"),
    )
    return (
        f.unionByName(m)
        .groupBy("user_id", "day")
        .agg(
            F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
            F.coalesce(F.sum("likes"), F.lit(0)).alias("likes"),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        )
    )


def activity_intensity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily views, likes and messages sent, in total and per active user."""
    daily = user_days(feed, messages).groupBy("day").agg(
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("messages").alias("messages_sent"),
        F.count(F.lit(1)).alias("active_users"),
    )
    return daily.select(
        "day",
        "views",
        "likes",
        "messages_sent",
        "active_users",
        ratio("views", "active_users").alias("views_per_user"),
        ratio("likes", "active_users").alias("likes_per_user"),
        ratio("messages_sent", "active_users").alias("messages_per_user"),
    )


def typical_user_day(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Mean and exact median of views, likes and messages per active user-day."""
    ud = user_days(feed, messages)
    long = ud.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in ("views", "likes", "messages")]
            )
        ).alias("_m")
    ).select("_m.measure", "_m.v")
    stats = exact_quantiles(long, ["measure"], "v", {"median": 0.5})
    return stats.select("measure", F.col("n").alias("user_days"), "mean", "median")
