"""Cohort retention by traffic source.

A user's cohort is their first UTC day in the feed over all rows of any source;
activity is then counted per source.  The plan deduplicates events to
(user, day, source) once, then takes each user's first day with a window
partitioned by user: that window holds at most days x sources rows per user,
however many events a heavy user logs, and the events are read only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio, round_even
from pulseboard.plans.kpis import as_date

SOURCES = ("ads", "organic")


def user_day_sources(feed: DataFrame) -> DataFrame:
    """Distinct (user, day, source) with each user's first day (all sources) as ``start_date``."""
    uds = feed.select("user_id", F.to_date("time").alias("date"), "source").distinct()
    return uds.withColumn("start_date", F.min("date").over(Window.partitionBy("user_id")))


def cohort_activity(feed: DataFrame, as_of, lookback: int = 20, sources=SOURCES) -> DataFrame:
    """Active users per source, first-seen date and activity date, for cohorts from ``as_of - lookback``."""
    since = as_date(as_of) - dt.timedelta(days=lookback)
    uds = user_day_sources(feed)
    return (
        uds.filter((F.col("start_date") >= F.lit(since)) & F.col("source").isin(list(sources)))
        .groupBy("source", "start_date", "date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def with_day_of_using(activity: DataFrame) -> DataFrame:
    return activity.withColumn("day_of_using", (F.datediff("date", "start_date") + 1).cast("int"))


def retention_rates(activity: DataFrame) -> DataFrame:
    """Each cell over its cohort's day-1 count (null if that cell is missing), plus a 2-decimal copy."""
    cells = with_day_of_using(activity)
    day1 = F.max(F.when(F.col("day_of_using") == 1, F.col("active_users"))).over(
        Window.partitionBy("source", "start_date")
    )
    return cells.withColumn("retention", ratio(F.col("active_users"), day1)).withColumn(
        "rounded", round_even("retention", 2)
    )


def cohort_matrix(activity: DataFrame, max_day: int = 21) -> DataFrame:
    """Cohort by day-of-use table of active users; empty cells stay null."""
    cells = with_day_of_using(activity)
    days = list(range(1, max_day + 1))
    wide = cells.groupBy("source", "start_date").pivot("day_of_using", days).agg(F.first("active_users"))
    return wide.select("source", "start_date", *[F.col(str(d)).cast("long").alias(f"d{d}") for d in days])


def retention_gap(rates: DataFrame, a: str = "organic", b: str = "ads") -> DataFrame:
    """Mean gap ``a - b`` in percentage points per cohort over cells present for both,
    and a row with null ``start_date`` holding the unweighted mean of the cohort means."""
    cells = rates.groupBy("start_date", "day_of_using").agg(
        F.max(F.when(F.col("source") == a, F.col("retention"))).alias("_a"),
        F.max(F.when(F.col("source") == b, F.col("retention"))).alias("_b"),
    )
    gaps = cells.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull()).withColumn(
        "gap", (F.col("_a") - F.col("_b")) * 100.0
    )
    per_cohort = (
        gaps.groupBy("start_date")
        .agg(F.avg("gap").alias("mean_gap"), F.count(F.lit(1)).alias("cells"))
        .checkpoint(eager=True)
    )
    overall = per_cohort.groupBy().agg(
        F.lit(None).cast("date").alias("start_date"),
        F.avg("mean_gap").alias("mean_gap"),
        F.sum("cells").cast("long").alias("cells"),
    )
    return per_cohort.unionByName(overall.filter(F.col("cells").isNotNull()))


def retention_by_source(feed: DataFrame, as_of, lookback: int = 20) -> DataFrame:
    """The retention report: cells with day of use and unrounded retention."""
    rates = retention_rates(cohort_activity(feed, as_of, lookback))
    return rates.select("source", "start_date", "date", "day_of_using", "active_users", "retention")


def campaign_quality(feed: DataFrame, campaign_day, last_day, source: str = "ads", horizon: int = 14) -> DataFrame:
    """A campaign day's cohort against all other cohorts of ``source``.

    For each group and day of use 1..horizon: users active under ``source`` on
    that day of their life, the day-1 cohort size, retention, and mean active
    days within the horizon per day-1 user.  For the other cohorts, a day counts
    only for cohorts whose calendar day exists in the data (up to ``last_day``).
    """
    c = as_date(campaign_day)
    end = as_date(last_day)
    uds = user_day_sources(feed).withColumn(
        "cohort", F.when(F.col("start_date") == F.lit(c), "campaign").otherwise("others")
    )
    active = (
        uds.filter(F.col("source") == source)
        .withColumn("day_of_using", (F.datediff("date", "start_date") + 1).cast("int"))
        .filter(F.col("day_of_using").between(1, horizon))
        .select("user_id", "cohort", "start_date", "day_of_using")
        .checkpoint(eager=True)
    )
    per_user = active.groupBy("user_id", "cohort", "start_date").agg(
        F.max((F.col("day_of_using") == 1).cast("int")).alias("day1"),
        F.count(F.lit(1)).alias("active_days"),
    )
    day1 = per_user.filter(F.col("day1") == 1)
    # Day-1 users per cohort start date: one row per group and start date.
    starts = day1.groupBy("cohort", "start_date").agg(F.count(F.lit(1)).alias("n"))
    grid = starts.select(
        "cohort", "start_date", "n", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_of_using")
    )
    exists = F.date_add(F.col("start_date"), F.col("day_of_using") - 1) <= F.lit(end)
    eligible = (F.col("cohort") == "campaign") | exists
    sizes = grid.filter(eligible).groupBy("cohort", "day_of_using").agg(F.sum("n").alias("cohort_size"))
    counts = (
        active.withColumn("day_of_using", F.col("day_of_using"))
        .filter((F.col("cohort") == "campaign") | (F.date_add(F.col("start_date"), F.col("day_of_using") - 1) <= F.lit(end)))
        .groupBy("cohort", "day_of_using")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    means = day1.groupBy("cohort").agg(F.avg("active_days").alias("mean_active_days"))
    groups = means.select("cohort").withColumn("day_of_using", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return (
        groups.join(sizes, ["cohort", "day_of_using"], "left")
        .join(counts, ["cohort", "day_of_using"], "left")
        .join(means, "cohort", "left")
        .select(
            "cohort",
            "day_of_using",
            F.coalesce("cohort_size", F.lit(0)).cast("long").alias("cohort_size"),
            F.coalesce("active", F.lit(0)).cast("long").alias("active"),
            ratio(F.coalesce("active", F.lit(0)), "cohort_size").alias("retention"),
            "mean_active_days",
        )
    )
