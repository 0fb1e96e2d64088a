"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``feed_actions``, ``message_actions``, ``experiments`` and
``alert_series`` as Parquet.  Parameters that a scheduler would normally pass
(the report day, the alert moment, the experiment) default to values derived
from the data itself, each as one small aggregate:

* ``as_of`` for daily jobs: the day after the last event day, so "yesterday" is
  the last day with data;
* the alert moment: just after the last bucket that alerts under live scoring,
  or the end of the data when nothing alerts;
* experiments: every row of the experiments table, or the earliest-starting
  ``ab`` experiment where a job drills into a single one;
* the investigated bad day: the day on which one city lost the most users
  against the seven days before it;
* the campaign day: the day that brought the most new users through ads above
  the seven days before it.

Jobs that store results (report tables, the outbox, stream checkpoints) write
below ``spark.checkpoint.dir``, in a folder named after the data folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.plans import (
    alerts,
    audience,
    buckets,
    churn,
    daily_report,
    dashboards,
    experiments,
    exposure,
    kpis,
    outages,
    profiles,
    related,
    retention,
    standing,
    visits,
)
from pulseboard.sources import conform
from pulseboard.sources.sinks import read_outbox, work_path
from pulseboard.sources.tables import open_tables, table_path, time_between

# ---------------------------------------------------------------- defaults


def last_event_day(feed: DataFrame) -> dt.date:
    return feed.agg(F.max("time").alias("t")).first()["t"].date()


def first_event_day(feed: DataFrame) -> dt.date:
    return feed.agg(F.min("time").alias("t")).first()["t"].date()


def default_as_of(feed: DataFrame) -> dt.date:
    return last_event_day(feed) + dt.timedelta(days=1)


def default_alert_moment(feed: DataFrame, messages: DataFrame, days: int = 7) -> dt.datetime:
    """Just after the last bucket that alerts under live scoring, else the end of the data.

    Searches backwards in steps of ``days``, so usually only the last days are read.  Each step also
    reads the day before it, which live scoring looks back on.
    """
    last_moment = stop = dt.datetime.combine(default_as_of(feed), dt.time())
    start = None
    while start is None or stop > start:
        begin = stop - dt.timedelta(days=days)
        recent = time_between(F.col("time"), begin - dt.timedelta(days=1), stop)
        live = alerts.anomaly_scores(feed.filter(recent), messages.filter(recent), mode="live")
        found = live.filter(F.col("is_alert") & (F.col("t15") >= F.lit(begin))).agg(F.max("t15").alias("t")).first()["t"]
        if found is not None:
            return found + dt.timedelta(minutes=15)
        start = start or dt.datetime.combine(first_event_day(feed), dt.time())
        stop = begin
    return last_moment


def first_ab_experiment(experiment_rows: DataFrame) -> str:
    row = (
        experiment_rows.filter(F.col("kind") == "ab")
        .orderBy("start_date", "experiment")
        .select("experiment")
        .first()
    )
    if row is None:
        row = experiment_rows.orderBy("start_date", "experiment").select("experiment").first()
    return row["experiment"]


def experiment_dates(experiment_rows: DataFrame, name: str) -> tuple[dt.date, dt.date]:
    row = experiment_rows.filter(F.col("experiment") == name).select("start_date", "end_date").first()
    return row["start_date"], row["end_date"]


def worst_day(feed: DataFrame, baseline_days: int = 7) -> dt.date:
    """The day on which one city lost the most users against its mean of the days before.

    An outage often hits one place and hardly shows in the total.  The loss is measured in standard
    deviations of a count of that size, so small cities don't win by chance.
    """
    city = F.trim("city").alias("city")
    daily = feed.filter(F.col("city").isNotNull()).groupBy(city, F.to_date("time").alias("day")).agg(F.count_distinct("user_id").alias("users"))
    daily = daily.checkpoint(eager=True)  # one row per city and day
    low, high = daily.agg(F.min("day"), F.max("day")).first()
    if low is None:
        return last_event_day(feed)
    days = daily.select("city").distinct().withColumn("day", F.explode(F.sequence(F.lit(low), F.lit(high))))
    w = Window.partitionBy("city").orderBy("day").rowsBetween(-baseline_days, -1)
    usual = F.avg(F.coalesce("users", F.lit(0))).over(w)
    scored = days.join(daily, ["city", "day"], "left").withColumn("usual", usual).filter(F.col("usual") > 0)
    loss = (F.col("usual") - F.coalesce("users", F.lit(0))) / F.sqrt("usual")
    row = scored.filter(F.col("day") >= F.date_add(F.lit(low), baseline_days)).orderBy(loss.desc(), "day").first()
    return row["day"] if row is not None else last_event_day(feed)


def campaign_day(feed: DataFrame, source: str = "ads", baseline_days: int = 7) -> dt.date:
    """The day whose new users through ``source`` exceed the mean of the days before it the most.

    The first days of the data are left out: everyone looks new there.
    """
    first = profiles.user_first_seen(feed).filter(F.col("first_source") == source)
    daily = first.groupBy("start_date").agg(F.count("*").alias("users"))
    # One row per day: this window is over the daily table, whose size is the number of days.
    w = Window.orderBy("start_date").rowsBetween(-baseline_days, -1)
    scored = daily.withColumn("usual", F.avg("users").over(w)).withColumn("days", F.count("users").over(w))
    row = scored.filter(F.col("days") == baseline_days).orderBy((F.col("users") - F.col("usual")).desc(), "start_date").first()
    return row["start_date"] if row is not None else first_event_day(feed)


def store_root(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, f"store-{tag}")


# ---------------------------------------------------------------- buckets and alerts


def feed_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.feed_buckets(open_tables(spark, data_dir).feed)


def message_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.message_buckets(open_tables(spark, data_dir).messages)


def anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return alerts.anomaly_scores(t.feed, t.messages, mode="centered")


def anomaly_scores_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return alerts.anomaly_scores(t.feed, t.messages, mode="live")


def anomaly_scores_gap_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return alerts.anomaly_scores(t.feed, t.messages, mode="live", gap_fill=True)


def latest_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return alerts.latest_alerts(t.feed, t.messages, default_alert_moment(t.feed, t.messages))


def alert_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return alerts.alert_context(t.feed, t.messages, default_alert_moment(t.feed, t.messages))


def alert_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return alerts.alert_replay(t.feed, t.messages, t.alert_series)


def anomaly_alert_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    root = store_root(spark, data_dir)
    return alerts.run_alert_job(
        spark,
        t.feed,
        t.messages,
        t.alert_series,
        default_alert_moment(t.feed, t.messages),
        outbox_path=f"{root}/outbox",
        chart_path=f"{root}/alert_charts",
    )


def alert_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return alerts.alert_drivers(t.feed, t.messages)


# ---------------------------------------------------------------- KPI report


def daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return kpis.daily_kpis(feed, default_as_of(feed))


def daily_kpis_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return kpis.daily_kpis(feed, default_as_of(feed), approx=True)


def kpi_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    a = default_as_of(feed)
    return kpis.kpi_changes(kpis.daily_kpis(feed, a), a).drop("position")


def kpi_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return kpis.kpi_trend(kpis.daily_kpis(feed, default_as_of(feed)))


def daily_kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    root = store_root(spark, data_dir)
    return kpis.run_kpi_report(spark, feed, default_as_of(feed), f"{root}/outbox", f"{root}/kpi_trend")


def kpi_report_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the reports of all days, then all of them again, and read back what was stored for each."""
    feed = open_tables(spark, data_dir).feed
    root = store_root(spark, data_dir)
    due = feed.select(F.to_date("time").alias("report_date")).distinct().checkpoint(eager=True)
    dates = [r["report_date"] for r in due.collect()]  # one per day
    for _ in range(2):
        kpis.run_kpi_reports(spark, feed, dates, f"{root}/outbox", f"{root}/kpi_trend")
    return kpis.sent_reports(read_outbox(spark, f"{root}/outbox"), due)


def report_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.report_restatement(open_tables(spark, data_dir).feed)


# ---------------------------------------------------------------- dashboards


def feed_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.feed_overview(open_tables(spark, data_dir).feed, "day")


def active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.active_users(open_tables(spark, data_dir).feed)


def weekday_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.weekday_activity(open_tables(spark, data_dir).feed)


def traffic_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.traffic_sources(open_tables(spark, data_dir).feed, "week")


def demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.demographics(open_tables(spark, data_dir).feed)


def intraday_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return dashboards.intraday_comparison(feed, last_event_day(feed))


def service_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return dashboards.service_overlap(t.feed, t.messages, "day")


def activity_intensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return dashboards.activity_intensity(t.feed, t.messages)


def typical_user_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return dashboards.typical_user_day(t.feed, t.messages)


def user_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return visits.user_visits(t.feed, t.messages)


# Filters a dashboard user would pick: both platforms as spelled by the apps,
# the two main gender codes, weekly grain.
DASHBOARD_FILTERS = {"oss": ["iOS", "Android"], "genders": [0, 1]}


def filtered_feed_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.filtered_feed_overview(open_tables(spark, data_dir).feed, "week", **DASHBOARD_FILTERS)


# ---------------------------------------------------------------- profiles and daily ETL


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_profiles(open_tables(spark, data_dir).feed)


def user_profiles_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_profiles_latest(open_tables(spark, data_dir).feed)


def user_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_first_seen(open_tables(spark, data_dir).feed)


def feed_user_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return daily_report.feed_user_daily(feed, last_event_day(feed))


def message_user_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return daily_report.message_user_daily(t.messages, last_event_day(t.feed), how="inner")


def message_user_daily_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return daily_report.message_user_daily(t.messages, last_event_day(t.feed), how="full")


def user_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    d = last_event_day(t.feed)
    return daily_report.user_daily_activity(
        daily_report.feed_user_daily(t.feed, d), daily_report.message_user_daily(t.messages, d)
    )


def profile_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return profiles.update_profile_snapshot(spark, t.feed, t.messages, f"{store_root(spark, data_dir)}/profiles")


def _dimension_report(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """The report of some days, with profiles from the stored snapshot, which takes in new arrivals first."""
    t = open_tables(spark, data_dir)
    snapshot = profile_snapshot_job(spark, data_dir)
    feed_profiles, message_profiles = (profiles.snapshot_profiles(snapshot, s) for s in ("feed", "messenger"))
    target = f"{store_root(spark, data_dir)}/dimension_report"
    return daily_report.run_dimension_report(spark, t.feed, t.messages, first, last, target, feed_profiles, message_profiles)


def daily_dimension_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = last_event_day(open_tables(spark, data_dir).feed)
    return _dimension_report(spark, data_dir, d, d)


def dimension_report_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return _dimension_report(spark, data_dir, first_event_day(feed), last_event_day(feed))


def conform_feed_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = store_root(spark, data_dir)
    return conform.conform_feed_actions(
        spark, table_path(data_dir, "feed_actions"), f"{root}/clean/feed_actions", f"{root}/quarantine/feed_actions"
    )


def conform_message_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = store_root(spark, data_dir)
    return conform.conform_message_actions(
        spark,
        table_path(data_dir, "message_actions"),
        f"{root}/clean/message_actions",
        f"{root}/quarantine/message_actions",
    )


# ---------------------------------------------------------------- retention


def cohort_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return retention.cohort_activity(feed, default_as_of(feed))


def cohort_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return retention.cohort_matrix(retention.cohort_activity(feed, default_as_of(feed)))


def retention_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    rates = retention.retention_rates(retention.cohort_activity(feed, default_as_of(feed)))
    return rates.select("source", "start_date", "day_of_using", "active_users", "retention", "rounded")


def retention_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return retention.retention_gap(retention.retention_rates(retention.cohort_activity(feed, default_as_of(feed))))


def retention_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return retention.retention_by_source(feed, default_as_of(feed))


def campaign_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return retention.campaign_quality(feed, campaign_day(feed), last_event_day(feed))


# ---------------------------------------------------------------- audience and investigations


def audience_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return audience.audience_churn(t.feed, t.messages, "week")


def audience_churn_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return audience.audience_churn(t.feed, t.messages, "month")


def trailing_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return standing.trailing_active_users(standing.update_active_days(spark, feed, f"{store_root(spark, data_dir)}/active_days"))


def service_overlap_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    sketches = standing.update_user_sketches(spark, t.feed, t.messages, f"{store_root(spark, data_dir)}/user_sketches")
    return standing.overlap_ranges(sketches)


def audience_composition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return audience.audience_composition(t.feed, t.messages, "week")


def drop_diagnosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return audience.drop_diagnosis(feed, worst_day(feed))


def missing_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = open_tables(spark, data_dir).feed
    return audience.missing_users(feed, worst_day(feed))


def outage_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.outage_segments(open_tables(spark, data_dir).feed)


# ---------------------------------------------------------------- experiments


def _users(spark: SparkSession, data_dir: str, names=None, kind=None) -> DataFrame:
    t = open_tables(spark, data_dir)
    return experiments.user_ctr(t.feed, t.experiments, names, kind)


def _ab_users(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = open_tables(spark, data_dir)
    name = first_ab_experiment(t.experiments)
    return experiments.user_ctr(t.feed, t.experiments, [name]), t.feed


def assign_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.assign_groups(open_tables(spark, data_dir).feed)


def split_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.split_sizes(open_tables(spark, data_dir).feed)


def experiment_user_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _users(spark, data_dir).select("experiment", "exp_group", "user_id", "likes", "views", "ctr")


def welch_ctr_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.welch_ctr_test(_users(spark, data_dir))


def mann_whitney_ctr_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.mann_whitney_ctr_test(_users(spark, data_dir))


def smoothed_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.smoothed_ctr(_users(spark, data_dir)).select(
        "experiment", "exp_group", "user_id", "likes", "views", "pooled_ctr", "smoothed_ctr"
    )


def smoothed_ctr_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.welch_ctr_test(experiments.smoothed_ctr(_users(spark, data_dir)), "smoothed_ctr")


def poisson_bootstrap_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.poisson_bootstrap(_users(spark, data_dir)).select("experiment", "exp_group", "replicate", "ctr")


def bootstrap_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.bootstrap_compare(experiments.poisson_bootstrap(_users(spark, data_dir)))


def bootstrap_diff_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.bootstrap_diff_histogram(experiments.poisson_bootstrap(_users(spark, data_dir)))


def bucket_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.bucket_ctr(_users(spark, data_dir)).select(
        "experiment", "exp_group", "bucket", "users", "likes", "views", "bucket_ctr"
    )


def bucket_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.two_tests(experiments.bucket_ctr(_users(spark, data_dir)), "bucket_ctr")


def linearized_likes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    first, last = experiment_dates(t.experiments, first_ab_experiment(t.experiments))
    return experiments.linearized_likes(t.feed, first, last)


def bucket_ctr_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.bucket_ctr_histogram(_users(spark, data_dir))


def smoothed_ctr_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.smoothed_ctr_histogram(_users(spark, data_dir))


def linearized_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    first, last = experiment_dates(t.experiments, first_ab_experiment(t.experiments))
    return experiments.linearized_histogram(experiments.linearized_likes(t.feed, first, last))


def linearized_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    first, last = experiment_dates(t.experiments, first_ab_experiment(t.experiments))
    return experiments.linearized_tests(spark, experiments.linearized_likes(t.feed, first, last))


def aa_resample_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.aa_resample(_users(spark, data_dir, kind="aa"))


def aa_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.aa_calibration(experiments.aa_resample(_users(spark, data_dir, kind="aa")))


def treatment_segment_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    users, feed = _ab_users(spark, data_dir)
    return experiments.segment_ctr(users, feed)


def ctr_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.ctr_histogram(_users(spark, data_dir))


def ctr_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.ctr_box_stats(_users(spark, data_dir))


def age_gender_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    users, feed = _ab_users(spark, data_dir)
    return experiments.age_gender_ctr(users, feed)


def experiment_table_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.two_tests(_users(spark, data_dir), "ctr")


def experiment_polarization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return exposure.experiment_polarization(t.feed, t.experiments)


def experiment_post_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return exposure.experiment_post_exposure(t.feed, t.experiments)


def experiment_length_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.experiment_length_plan(open_tables(spark, data_dir).feed)


def related_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_posts(open_tables(spark, data_dir).feed)


def churn_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    last = max(last_event_day(t.feed), last_event_day(t.messages))
    return churn.churn_risk(t.feed, t.messages, last - dt.timedelta(days=churn.WEEK - 1))


def experiment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_summary(_users(spark, data_dir))


__all__ = [name for name in dir() if name.endswith("_job")]
