"""Plan-level cases on small built frames, and properties on the sf0.01 tables."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from pulseboard import jobs
from pulseboard.plans import alerts, buckets, daily_report, experiments, kpis, retention
from pulseboard.sources import conform
from pulseboard.sources.sinks import append_outbox, read_outbox
from pulseboard.sources.tables import open_tables
from tests.builders import at, feed, messages


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def by_key(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


# ---------------------------------------------------------------- daily report


def test_message_sides_inner_and_full(spark):
    m = messages(spark, [
        {"time": at(0, 1), "user_id": 1, "receiver_id": 2},
        {"time": at(0, 2), "user_id": 2, "receiver_id": 1},
        {"time": at(0, 3), "user_id": 1, "receiver_id": 3},   # 3 only receives
        {"time": at(0, 4), "user_id": 4, "receiver_id": 1},   # 4 only sends
        {"time": at(0, 5), "user_id": 5, "receiver_id": 5},   # self message counts on both sides
        {"time": at(0, 6), "user_id": 6, "receiver_id": None},  # a null recipient belongs to nobody
        {"time": at(1, 0), "user_id": 3, "receiver_id": 1, "os": "Android"},  # 3 sends only on another day
    ])
    inner = by_key(daily_report.message_user_daily(m, at(0).date()).collect(), "user_id")
    assert set(inner) == {(1,), (2,), (5,)}
    assert (inner[(1,)].messages_sent, inner[(1,)].users_sent, inner[(1,)].messages_received, inner[(1,)].users_received) == (2, 2, 2, 2)
    assert (inner[(5,)].messages_sent, inner[(5,)].messages_received) == (1, 1)
    full = daily_report.message_user_daily(m, at(0).date(), how="full").collect()
    users = {r.user_id for r in full}
    assert users == {1, 2, 3, 4, 5, 6}
    three = [r for r in full if r.user_id == 3]
    assert len(three) == 1 and three[0].os == "Android" and three[0].messages_sent == 0 and three[0].messages_received == 1
    six = [r for r in full if r.user_id == 6][0]
    assert (six.messages_sent, six.users_sent, six.messages_received) == (0, 0, 0)


def test_profiles_multiply_and_null_keys_merge(spark):
    f = feed(spark, [
        {"time": at(0, 1), "user_id": 1, "action": "like", "age": None},
        {"time": at(0, 2), "user_id": 1, "action": "view", "age": None},
        {"time": at(0, 3), "user_id": 1, "action": None, "age": None},
        {"time": at(1, 0), "user_id": 1, "os": "ios", "age": None},  # another profile, another day
        {"time": at(0, 4), "user_id": 2, "gender": 2},
        {"time": at(0, 5), "user_id": 2, "gender": 1},  # codes 1 and 2 are both 'female': one profile
    ])
    m = messages(spark, [
        {"time": at(0, 1), "user_id": 1, "receiver_id": 2, "age": None},
        {"time": at(0, 2), "user_id": 2, "receiver_id": 1},
    ])
    d = at(0).date()
    act = daily_report.user_daily_activity(daily_report.feed_user_daily(f, d), daily_report.message_user_daily(m, d))
    rows = act.collect()
    one = [r for r in rows if r.user_id == 1]
    assert len(one) == 2  # iOS and ios profiles, both with null age
    merged = [r for r in one if r.os == "iOS"][0]
    assert (merged.likes, merged.views, merged.messages_sent, merged.messages_received) == (1, 1, 1, 1)
    other = [r for r in one if r.os == "ios"][0]
    assert (other.likes, other.views, other.messages_sent) == (1, 1, 0)
    assert len([r for r in rows if r.user_id == 2]) == 1
    report = by_key(daily_report.dimension_report(act).collect(), "dimension", "dimension_value")
    assert report[("age", "unknown")].likes == 2 and report[("os", "ios")].views == 1


def test_dimensions_sum_to_the_same_totals(spark, sf):
    t = open_tables(spark, sf)
    d = jobs.last_event_day(t.feed)
    rows = daily_report.report_rows(t.feed, t.messages, d).groupBy("dimension").agg(
        *[F.sum(m).alias(m) for m in daily_report.REPORT_MEASURES]
    ).collect()
    assert len(rows) == 3
    assert len({tuple(r[m] for m in daily_report.REPORT_MEASURES) for r in rows}) == 1


def test_rerun_replaces_only_its_day(spark, sf, scratch):
    t = open_tables(spark, sf)
    last = jobs.last_event_day(t.feed)
    before = last - dt.timedelta(days=1)
    target = f"{scratch}/report"
    daily_report.run_dimension_report(spark, t.feed, t.messages, before, before, target)
    first = daily_report.run_dimension_report(spark, t.feed, t.messages, last, last, target).collect()
    again = daily_report.run_dimension_report(spark, t.feed, t.messages, last, last, target).collect()
    assert sorted(first) == sorted(again)
    stored = spark.read.parquet(target)
    assert stored.filter(F.col("event_date") == F.lit(last)).count() == len(first)
    assert stored.filter(F.col("event_date") == F.lit(before)).count() > 0


def test_backfill_day_equals_single_day(spark, sf):
    t = open_tables(spark, sf)
    last = jobs.last_event_day(t.feed)
    one = daily_report.report_rows(t.feed, t.messages, last).collect()
    many = daily_report.report_rows(t.feed, t.messages, last - dt.timedelta(days=3), last)
    assert sorted(one) == sorted(many.filter(F.col("event_date") == F.lit(last)).collect())


# ---------------------------------------------------------------- KPI report


def test_kpi_changes_missing_day_and_zero_views(spark):
    f = feed(spark, [
        {"time": at(8), "user_id": 1, "action": "like"},  # report day: likes but no views
        {"time": at(7), "user_id": 1, "action": "view"},
        {"time": at(7), "user_id": 2, "action": "like"},
    ])
    as_of = at(9).date()
    daily = kpis.daily_kpis(f, as_of)
    ch = by_key(kpis.kpi_changes(daily, as_of).collect(), "metric")
    assert ch[("ctr",)].value is None
    assert ch[("dau",)].prev_week is None and ch[("dau",)].week_change is None
    assert ch[("dau",)].day_change == pytest.approx(-0.5)
    assert ch[("likes",)].day_change == pytest.approx(0.0)


def test_kpi_report_sent_once(spark, sf, scratch):
    feed_df = open_tables(spark, sf).feed
    as_of = jobs.default_as_of(feed_df)
    outbox = f"{scratch}/outbox"
    rows = kpis.run_kpi_report(spark, feed_df, as_of, outbox, f"{scratch}/trend").collect()
    kpis.run_kpi_report(spark, feed_df, as_of, outbox, f"{scratch}/trend").collect()
    assert [r.metric for r in rows] == kpis.KPI_METRICS
    sent = read_outbox(spark, outbox).collect()
    assert len(sent) == 1 and sent[0].message.count("\n") == 6


def test_outbox_never_sends_a_key_twice(spark, scratch):
    path = f"{scratch}/outbox"
    msg = spark.createDataFrame(
        [("alert", "feed", "views", dt.datetime(2026, 3, 2, 10, 0), "text"),
         ("alert", "feed", "views", dt.datetime(2026, 3, 2, 10, 0), "text again")],
        "kind string, service string, metric string, period timestamp, message string",
    )
    assert append_outbox(spark, msg, path).count() == 1
    assert append_outbox(spark, msg, path).count() == 0
    assert read_outbox(spark, path).count() == 1


# ---------------------------------------------------------------- alerts


def test_gap_fill_adds_zero_buckets(spark):
    f = feed(spark, [{"time": at(0, 1), "user_id": 1}, {"time": at(0, 46), "user_id": 2}])
    m = messages(spark, [{"time": at(0, 1), "user_id": 1, "receiver_id": 2}])
    series = buckets.fill_gaps(buckets.all_series(f, m))
    views = sorted((r.t15, r.value) for r in series.filter("service = 'feed' AND metric = 'views'").collect())
    assert [v for _, v in views] == [1, 0, 0, 1]
    assert series.filter("service = 'messenger'").count() == 2


def test_latest_alerts_agree_with_context(spark, sf):
    t = open_tables(spark, sf)
    moment = jobs.default_alert_moment(t.feed, t.messages)
    latest = alerts.latest_alerts(t.feed, t.messages, moment).collect()
    ctx = alerts.alert_context(t.feed, t.messages, moment)
    last = ctx.filter("is_last").collect()
    assert latest, "the default moment follows an alert"
    assert {(r.service, r.metric, r.t15) for r in latest} == {(r.service, r.metric, r.t15) for r in last}
    assert all(r.is_alert for r in last)


def test_alert_run_records_each_alert_once(spark, sf, scratch):
    t = open_tables(spark, sf)
    moment = jobs.default_alert_moment(t.feed, t.messages)
    args = (spark, t.feed, t.messages, t.alert_series, moment, f"{scratch}/outbox", f"{scratch}/charts")
    first = alerts.run_alert_job(*args).collect()
    alerts.run_alert_job(*args).collect()
    assert read_outbox(spark, f"{scratch}/outbox").count() == len(first) > 0
    assert all(r.dashboard_url for r in first)


# ---------------------------------------------------------------- retention and audience


def test_retention_cases(spark):
    f = feed(spark, [
        {"time": at(0), "user_id": 1, "source": "ads"},
        {"time": at(1), "user_id": 1, "source": "organic"},  # changes source: counts under each
        {"time": at(2), "user_id": 1, "source": "ads"},
        {"time": at(0), "user_id": 2, "source": None},  # null source still sets the start date
        {"time": at(1), "user_id": 2, "source": "ads"},
        {"time": at(1), "user_id": 3, "source": "ads"},
        {"time": at(1), "user_id": 3, "source": "ads"},  # repeated row changes nothing
    ])
    act = retention.cohort_activity(f, at(20).date())
    cells = {(r.source, str(r.start_date), str(r.date)): r.active_users for r in act.collect()}
    assert cells == {
        ("ads", "2026-03-02", "2026-03-02"): 1,
        ("organic", "2026-03-02", "2026-03-03"): 1,
        ("ads", "2026-03-02", "2026-03-04"): 1,
        ("ads", "2026-03-02", "2026-03-03"): 1,
        ("ads", "2026-03-03", "2026-03-03"): 1,
    }
    rates = by_key(retention.retention_rates(act).collect(), "source", "start_date", "day_of_using")
    assert rates[("ads", at(0).date(), 1)].retention == 1.0
    assert rates[("organic", at(0).date(), 2)].retention is None  # no organic day-1 cell
    assert retention.cohort_activity(f, at(23).date()).filter(F.col("start_date") == F.lit(at(0).date())).count() == 0


def test_day_one_retention_is_one(spark, sf):
    rates = jobs.retention_rates_job(spark, sf)
    assert rates.filter("day_of_using = 1 AND retention != 1.0").count() == 0


def test_campaign_cohort_day_one_is_whole(spark):
    rows = [{"time": at(3), "user_id": u, "source": "ads"} for u in range(10)]
    rows += [{"time": at(4), "user_id": u, "source": "ads"} for u in range(3)]
    rows += [{"time": at(0), "user_id": 100, "source": "ads"}, {"time": at(1), "user_id": 100, "source": "ads"}]
    f = feed(spark, rows)
    q = by_key(retention.campaign_quality(f, at(3).date(), at(4).date(), horizon=3).collect(), "cohort", "day_of_using")
    assert (q[("campaign", 1)].cohort_size, q[("campaign", 1)].retention) == (10, 1.0)
    assert q[("campaign", 2)].retention == pytest.approx(0.3)
    assert q[("campaign", 1)].mean_active_days == pytest.approx(1.3)
    assert (q[("others", 2)].active, q[("others", 2)].retention) == (1, 1.0)


# ---------------------------------------------------------------- experiments


def test_repartitioning_changes_no_test_result(spark, sf):
    t = open_tables(spark, sf)
    users = experiments.user_ctr(t.feed, t.experiments)
    a = sorted(experiments.two_tests(users, "ctr").collect())
    b = sorted(experiments.two_tests(users.repartition(13, "user_id"), "ctr").collect())
    for x, y in zip(a, b):
        assert x.experiment == y.experiment and x.statistic == pytest.approx(y.statistic)
        assert x.p_value == pytest.approx(y.p_value)


def test_linearized_likes_sum_to_zero(spark, sf):
    lin = jobs.linearized_likes_job(spark, sf)
    total, views = lin.agg(F.sum("linearized"), F.sum("views")).first()
    assert abs(total) < 1e-6 * max(views, 1)


def test_split_sizes_sum_to_users(spark, sf):
    feed_df = open_tables(spark, sf).feed
    sizes = experiments.split_sizes(feed_df).agg(F.sum("users")).first()[0]
    assert sizes == feed_df.select("user_id").distinct().count()


def built_users(spark, n_c, n_t):
    rows = [("e", 2, "control", 1000 + i, i % 7, 5 + i % 11) for i in range(n_c)]
    rows += [("e", 3, "treatment", 5000 + i, i % 5, 4 + i % 9) for i in range(n_t)]
    df = spark.createDataFrame(rows, "experiment string, exp_group int, role string, user_id long, likes long, views long")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def draw(seed, rep, group, user):
    return int(hashlib.md5(f"{seed}:{rep}:{group}:{user}".encode()).hexdigest()[:15], 16) / 2**60


def test_aa_resample_matches_brute_force(spark):
    users = built_users(spark, 40, 12)
    got = {r.replicate: r for r in experiments.aa_resample(users, replicates=5, k=10, seed=3).collect()}
    local = [(r.exp_group, r.user_id, r.ctr) for r in users.collect()]
    for rep in range(1, 6):
        picks = {}
        for g in (2, 3):
            members = sorted((draw(3, rep, g, u), u, c) for gg, u, c in local if gg == g)
            picks[g] = [c for _, _, c in members[:10]]
        a, b = picks[2], picks[3]
        va = sum((x - sum(a) / len(a)) ** 2 for x in a) / (len(a) - 1)
        vb = sum((x - sum(b) / len(b)) ** 2 for x in b) / (len(b) - 1)
        t = (sum(a) / len(a) - sum(b) / len(b)) / math.sqrt(va / len(a) + vb / len(b))
        assert (got[rep].n_control, got[rep].n_treatment) == (10, 10)
        assert got[rep].t == pytest.approx(t)


@pytest.mark.parametrize("sigmas", [0.0, -9.0])
def test_aa_resample_tight_margin_still_exact(spark, sigmas):
    # Without a margin some replicates have too few candidates, with a negative one most have none;
    # these are redrawn from all users.
    users = built_users(spark, 60, 60)
    loose = sorted(experiments.aa_resample(users, replicates=20, k=15, seed=1).collect())
    tight = sorted(experiments.aa_resample(users, replicates=20, k=15, seed=1, sigmas=sigmas).collect())
    assert len(loose) == len(tight) == 20
    for x, y in zip(loose, tight):
        assert (x.replicate, x.n_control, x.n_treatment) == (y.replicate, 15, 15)
        assert x.t == pytest.approx(y.t)


def test_poisson_bootstrap_matches_brute_force(spark):
    users = built_users(spark, 8, 6)
    thresholds = (0.3678794412, 0.7357588823, 0.9196986029, 0.9810118431, 0.9963401532,
                  0.9994058152, 0.9999167589, 0.9999897508, 0.9999988748, 0.9999998886)
    got = {(r.exp_group, r.replicate): r.ctr for r in experiments.poisson_bootstrap(users, replicates=4, seed=9).collect()}
    for g in (2, 3):
        members = [(r.user_id, r.likes, r.views) for r in users.filter(F.col("exp_group") == g).collect()]
        for rep in range(1, 5):
            w = {u: sum(1 for x in thresholds if x <= draw(9, rep, g, u)) for u, _, _ in members}
            likes = sum(w[u] * lk for u, lk, _ in members)
            views = sum(w[u] * v for u, _, v in members)
            assert got[(g, rep)] == (pytest.approx(likes / views) if views else None)


def test_bootstrap_interval_contains_observed_difference(spark, sf):
    t = open_tables(spark, sf)
    users = experiments.user_ctr(t.feed, t.experiments)
    comp = {r.experiment: r for r in experiments.bootstrap_compare(experiments.poisson_bootstrap(users, 400)).collect()}
    pooled = users.groupBy("experiment", "role").agg((F.sum("likes") / F.sum("views")).alias("c")).collect()
    for name, r in comp.items():
        c = {p.role: p.c for p in pooled if p.experiment == name}
        assert r.diff_low <= c["treatment"] - c["control"] <= r.diff_high


# ---------------------------------------------------------------- conforming loads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_splits_every_row_once(spark, data_root, folder, scratch):
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    src = str(data_root / folder)
    total = spark.read.parquet(f"{src}/feed_actions.parquet").count()
    good = conform.conform_feed_actions(spark, f"{src}/feed_actions.parquet", f"{scratch}/clean", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert good.count() + bad.count() == total
    assert good.filter(~F.col("action").isin("view", "like")).count() == 0
    assert bad.filter(F.col("reason").isNull()).count() == 0
    msgs = conform.conform_message_actions(spark, f"{src}/message_actions.parquet")
    assert "receiver_id" in msgs.columns and msgs.count() <= spark.read.parquet(f"{src}/message_actions.parquet").count()


def test_loading_arrival_days_in_turn_keeps_late_rows(spark, data_root, scratch):
    rows = spark.read.parquet(str(data_root / "sf0.01" / "feed_actions.parquet"))
    expected = 0
    for day in ("2026-03-10", "2026-03-11"):
        arrived = rows.filter(F.to_date("received_at") == day)
        arrived.write.parquet(f"{scratch}/raw-{day}")
        expected += arrived.count()
    for day in ("2026-03-10", "2026-03-11", "2026-03-10"):  # the last load repeats the first
        conform.conform_feed_actions(spark, f"{scratch}/raw-{day}", f"{scratch}/clean", f"{scratch}/bad")
    assert spark.read.parquet(f"{scratch}/clean").count() + spark.read.parquet(f"{scratch}/bad").count() == expected


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_default_days_find_the_campaign_and_the_outage(spark, data_root, folder):
    feed = open_tables(spark, str(data_root / folder)).feed
    assert str(jobs.campaign_day(feed)) == "2026-03-24"
    assert str(jobs.worst_day(feed)) == "2026-04-07"


def test_ctr_histograms_count_every_value(spark, sf):
    buckets = jobs.bucket_ctr_job(spark, sf).filter("bucket_ctr is not null").count()
    assert jobs.bucket_ctr_histogram_job(spark, sf).agg(F.sum("buckets")).first()[0] == buckets
    users = jobs.smoothed_ctr_job(spark, sf).filter("smoothed_ctr is not null").count()
    assert jobs.smoothed_ctr_histogram_job(spark, sf).agg(F.sum("users")).first()[0] == users


def test_added_histograms_count_every_value(spark, sf):
    hist = jobs.linearized_histogram_job(spark, sf)
    lin = jobs.linearized_likes_job(spark, sf)
    assert hist.agg(F.sum("users")).first()[0] == lin.count()
    t = open_tables(spark, sf)
    boot = experiments.poisson_bootstrap(experiments.user_ctr(t.feed, t.experiments), 50)
    diff = experiments.bootstrap_diff_histogram(boot)
    per = {r.experiment: r[1] for r in diff.groupBy("experiment").agg(F.sum("replicates")).collect()}
    assert set(per.values()) == {50}
