"""Daily KPI report: per-day feed KPIs, day and week comparisons, the message and the plotted series.

The report compares yesterday (``as_of - 1``) with the day before and with the
same weekday a week earlier.  The daily table has one row per day, so the
comparisons are conditional aggregations over it; no join on shifted dates is
needed, and a missing comparison day simply gives null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import fixed, integer_text, ratio, round_even, signed_percent
from pulseboard.sources.sinks import append_outbox, replace_partitions
from pulseboard.sources.tables import on_days

KPI_METRICS = ["dau", "views", "likes", "ctr", "likes_per_user", "likes_per_post"]
TREND_SERIES = ["views", "likes", "ctr_pct", "dau"]
REPORT_KIND = "kpi_report"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def daily_kpis(feed: DataFrame, as_of, days: int = 8, approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Per day of ``as_of - days .. as_of - 1``: posts, views, likes, CTR (4 decimals) and DAU.

    ``approx=True`` estimates the two distinct counts with DataSketches
    HyperLogLog sketches of ``2^lg_k`` buckets (relative standard error about
    ``1.04 / sqrt(2^lg_k)``, 0.8% by default) instead of counting exactly; the
    sketches merge map-side, so no per-user rows are shuffled.
    """
    a = as_date(as_of)
    rows = feed.filter(on_days(F.col("time"), a - dt.timedelta(days=days), a - dt.timedelta(days=1)))
    if approx:
        posts = F.hll_sketch_estimate(F.hll_sketch_agg("post_id", lg_k))
        dau = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
    else:
        posts = F.count_distinct("post_id")
        dau = F.count_distinct("user_id")
    return (
        rows.groupBy(F.to_date("time").alias("day"))
        .agg(
            posts.alias("posts"),
            F.count_if(F.col("action") == "view").alias("views"),
            F.count_if(F.col("action") == "like").alias("likes"),
            dau.alias("dau"),
        )
        .select(
            "day",
            "posts",
            "views",
            "likes",
            round_even(ratio("likes", "views"), 4).alias("ctr"),
            "dau",
        )
        .orderBy("day")
    )


def report_changes(daily: DataFrame) -> DataFrame:
    """Six metrics per report date, against the day before and the same weekday a week before.

    Each day's figures are sent to the three reports that use them: its own, the next day's and the next
    week's.  Any number of report dates thus takes one aggregation over the daily table.  Changes are relative,
    except for CTR where they are differences of the rounded CTRs.  A missing day or a
    zero divisor gives null.
    """
    metrics = {
        "dau": F.col("dau").cast("double"),
        "views": F.col("views").cast("double"),
        "likes": F.col("likes").cast("double"),
        "ctr": F.col("ctr"),
        "likes_per_user": ratio("likes", "dau"),
        "likes_per_post": ratio("likes", "posts"),
    }
    places = {"value": 0, "prev_day": 1, "prev_week": 7}
    figures = F.array(
        *[F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), e.alias("v")) for i, (m, e) in enumerate(metrics.items())]
    )
    reports = F.array(
        *[F.struct(F.date_add("day", days).alias("report_date"), F.lit(place).alias("place")) for place, days in places.items()]
    )
    sent = (
        daily.select(figures.alias("_m"), F.explode(reports).alias("_r"))
        .select("_r.*", F.explode("_m").alias("_m"))
        .select("report_date", "place", "_m.*")
    )
    agg = sent.groupBy("report_date", "position", "metric").agg(
        *[F.max(F.when(F.col("place") == place, F.col("v"))).alias(place) for place in places]
    )

    def change(prev: str):
        relative = F.try_divide(F.col("value") - F.col(prev), F.col(prev))
        return F.when(F.col("metric") == "ctr", F.col("value") - F.col(prev)).otherwise(relative)

    return agg.select(
        "report_date",
        "position",
        "metric",
        *places,
        change("prev_day").alias("day_change"),
        change("prev_week").alias("week_change"),
    )


def kpi_changes(daily: DataFrame, as_of) -> DataFrame:
    """The changes reported for ``as_of - 1``: against ``as_of - 2`` and ``as_of - 8``."""
    report_date = F.lit(as_date(as_of) - dt.timedelta(days=1))
    return report_changes(daily).filter(F.col("report_date") == report_date).drop("report_date")


def kpi_trend(daily: DataFrame) -> DataFrame:
    """The four plotted series per day, long form, labelled ``dd/MM/yyyy``."""
    series = {
        "views": F.col("views").cast("double"),
        "likes": F.col("likes").cast("double"),
        "ctr_pct": F.col("ctr") * 100.0,
        "dau": F.col("dau").cast("double"),
    }
    return daily.select(
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("series"), e.alias("value")) for s, e in series.items()])
        ).alias("_s"),
        F.date_format("day", "dd/MM/yyyy").alias("label"),
    ).select("day", "_s.series", "_s.value", "label")


METRIC_NAMES = {
    "dau": "DAU",
    "views": "Views",
    "likes": "Likes",
    "ctr": "CTR",
    "likes_per_user": "Likes per user",
    "likes_per_post": "Likes per post",
}


def report_lines(changes: DataFrame) -> DataFrame:
    """One text line per report date and metric: ``name: value (day change, week change)``."""
    name = F.coalesce(
        *[F.when(F.col("metric") == m, F.lit(n)) for m, n in METRIC_NAMES.items()], F.col("metric")
    )
    value_text = (
        F.when(F.col("metric").isin("dau", "views", "likes"), integer_text("value"))
        .when(F.col("metric") == "ctr", fixed("value", 4))
        .otherwise(fixed("value", 2))
    )
    line = F.format_string(
        "%s: %s (%s on the day, %s on the week)",
        name,
        value_text,
        signed_percent("day_change"),
        signed_percent("week_change"),
    )
    return changes.select(
        "report_date",
        F.col("position").cast("int").alias("position"),
        "metric",
        "value",
        "day_change",
        "week_change",
        line.alias("line"),
    )


def report_messages(lines: DataFrame) -> DataFrame:
    """One message per report date: a heading with the dates, then its lines in order."""
    day = [F.date_format(F.date_sub("report_date", n), "yyyy-MM-dd") for n in (0, 1, 7)]
    heading = F.format_string("Feed report for %s (comparisons with %s and %s)", *day)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda s: s["line"])
    return lines.groupBy("report_date").agg(ordered.alias("_lines")).select(
        "report_date", F.concat_ws("\n", heading, "_lines").alias("message")
    )


def run_kpi_reports(
    spark: SparkSession, feed: DataFrame, report_dates: Sequence[dt.date], outbox_path: str, trend_path: str
) -> DataFrame:
    """Send the reports of ``report_dates``, each once, and store the series that each plots.

    All dates are computed together from one read of the events.  The outbox takes a report date only
    once, so repeating a run, or running dates that overlap with an earlier run, adds nothing for them.
    """
    first, last = min(report_dates), max(report_dates)
    wanted = F.col("report_date").isin(list(report_dates))
    daily = daily_kpis(feed, last + dt.timedelta(days=1), days=(last - first).days + 8).checkpoint(eager=True)
    rows = report_lines(report_changes(daily).filter(wanted))
    append_outbox(
        spark,
        report_messages(rows).select(
            F.lit(REPORT_KIND).alias("kind"),
            F.lit("feed").alias("service"),
            F.lit("daily").alias("metric"),
            F.col("report_date").cast("timestamp").alias("period"),
            "message",
        ),
        outbox_path,
    )
    # A report plots its own day and the seven before, so a day's points belong to eight reports.
    uses = F.explode(F.sequence("day", F.date_add("day", 7))).alias("report_date")
    trend = kpi_trend(daily).select("*", uses).filter(wanted)
    replace_partitions(trend.withColumn("report_date", F.col("report_date").cast("string")), trend_path, "report_date")
    return rows.orderBy("report_date", "position")


def run_kpi_report(spark: SparkSession, feed: DataFrame, as_of, outbox_path: str, trend_path: str) -> DataFrame:
    """The 11:00 job: the report of the day before ``as_of``."""
    return run_kpi_reports(spark, feed, [as_date(as_of) - dt.timedelta(days=1)], outbox_path, trend_path)


def sent_reports(outbox: DataFrame, due: DataFrame) -> DataFrame:
    """How many messages each ``report_date`` of ``due`` got, and their text: 0 and null where none was sent."""
    stored = outbox.filter((F.col("kind") == REPORT_KIND) & (F.col("service") == "feed")).groupBy(
        F.to_date("period").alias("report_date")
    )
    stored = stored.agg(F.count(F.lit(1)).alias("messages"), F.max("message").alias("message"))
    return due.join(stored, "report_date", "left").select(
        "report_date", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), "message"
    )


def report_restatement(feed: DataFrame, report_hour: int = 11) -> DataFrame:
    """Each day's figures as its report on the next day at ``report_hour`` UTC saw them, and as they stand now.

    A user or post counts in the report if its first row of the day had arrived by then, so the
    earliest arrival per user and per post gives both exact distinct counts from one read of the events.
    Rows without a time of arrival came at their event time.
    """
    day = F.to_date("time")
    cutoff = F.date_add("day", 1).cast("timestamp") + F.expr(f"INTERVAL {report_hour} HOURS")
    rows = feed.select(day.alias("day"), "user_id", "post_id", "action", F.coalesce("received_at", "time").alias("arrived"))
    rows = rows.withColumn("late", F.col("arrived") >= cutoff)
    sides = F.array(*[F.struct(F.lit(c).alias("side"), F.col(c).alias("id")) for c in ("user_id", "post_id")])
    per_id = (
        rows.select("day", "action", "late", F.explode(sides).alias("_s"))
        .groupBy("day", "_s.side", "_s.id")
        .agg(
            F.min("late").alias("all_late"),
            F.count_if("late").alias("late_rows"),
            *[F.count_if(F.col("action") == a).alias(f"final_{a}s") for a in ("view", "like")],
            *[F.count_if((F.col("action") == a) & ~F.col("late")).alias(f"reported_{a}s") for a in ("view", "like")],
        )
    )
    user, post = F.col("side") == "user_id", (F.col("side") == "post_id") & F.col("id").isNotNull()

    def total(name: str) -> Column:
        return F.sum(F.when(user, F.col(name)).otherwise(0)).cast("long").alias(name)

    counted = per_id.groupBy("day").agg(
        total("reported_views"),
        total("final_views"),
        total("reported_likes"),
        total("final_likes"),
        F.count_if(user & ~F.col("all_late")).alias("reported_dau"),
        F.count_if(user).alias("final_dau"),
        F.count_if(post & ~F.col("all_late")).alias("reported_posts"),
        F.count_if(post).alias("final_posts"),
        total("late_rows"),
    )
    changed = F.lit(False)
    for figure in ("views", "likes", "dau", "posts"):
        changed = changed | (F.col(f"reported_{figure}") != F.col(f"final_{figure}"))
    return counted.withColumn("changed", changed)
