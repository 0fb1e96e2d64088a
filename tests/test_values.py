"""Values of experiment statistics, approximate KPIs, replayed alerts and lateness against plain Python.

All rows are made up for the tests, except for the KPIs, which use the sf0.01 tables.
"""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, variance

import pytest
import xxhash
from pyspark.sql import functions as F

from pulseboard import jobs
from pulseboard.plans import alerts, daily_report, experiments
from pulseboard.plans.profiles import labelled_profiles
from pulseboard.streaming.arrival import in_time
from tests.builders import at, feed, messages

USERS = [("e", 2, "control", 1000 + i, i % 7, 5 + i % 11) for i in range(400)]
USERS += [("e", 3, "treatment", 5000 + i, 1 + i % 6, 4 + i % 9) for i in range(300)]


@pytest.fixture(scope="module")
def users(spark):
    df = spark.createDataFrame(USERS, "experiment string, exp_group int, role string, user_id long, likes long, views long")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def welch(a, b):
    """Welch's t and two-sided p, the tail by numeric integration of Student's density."""
    va, vb = variance(a) / len(a), variance(b) / len(b)
    t = (mean(a) - mean(b)) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    steps = 20_000
    inside = sum((1 + (abs(t) * (i + 0.5) / steps) ** 2 / df) ** (-(df + 1) / 2) for i in range(steps)) * abs(t) / steps
    return t, 1 - 2 * scale * inside


def bucket_values(role):
    sums = defaultdict(lambda: [0, 0])
    for _, _, r, user, likes, views in USERS:
        if r == role:
            bucket = xxhash.xxh64(user.to_bytes(8, "little"), seed=0).intdigest() % 50
            sums[bucket][0] += likes
            sums[bucket][1] += views
    return {b: likes / views for b, (likes, views) in sums.items()}


def test_bucket_ctr_and_its_tests(users):
    buckets = experiments.bucket_ctr(users)
    for role in ("control", "treatment"):
        got = {r.bucket: r.bucket_ctr for r in buckets.filter(F.col("role") == role).collect()}
        assert got == pytest.approx(bucket_values(role))
    a, b = list(bucket_values("control").values()), list(bucket_values("treatment").values())
    got = {r.test: r for r in experiments.two_tests(buckets, "bucket_ctr").collect()}
    t, p = welch(a, b)
    assert (got["welch"].statistic, got["welch"].p_value) == (pytest.approx(t), pytest.approx(p, abs=1e-6))
    assert got["mann_whitney"].statistic == sum((x > y) + 0.5 * (x == y) for x in a for y in b)


def test_experiment_summary(users):
    got = {r.test: r.p_value for r in experiments.experiment_summary(users, replicates=50).collect()}
    plain, smooth = {}, {}
    for role in ("control", "treatment"):
        rows = [(likes, views) for _, _, r, _, likes, views in USERS if r == role]
        pooled = sum(x for x, _ in rows) / sum(v for _, v in rows)
        plain[role] = [x / v for x, v in rows]
        smooth[role] = [(x + 5 * pooled) / (v + 5) for x, v in rows]
    assert set(got) == {"welch", "mann_whitney", "smoothed_welch", "bootstrap_t", "bucket_welch", "bucket_mann_whitney"}
    assert got["welch"] == pytest.approx(welch(*plain.values())[1], abs=1e-4)
    assert got["smoothed_welch"] == pytest.approx(welch(*smooth.values())[1], abs=1e-4)
    assert all(0 <= p <= 1 for p in got.values())


def test_linearized_tests(spark):
    rng = random.Random(5)
    rows = [(g, rng.gauss(0.1 * g, 1)) for g in (1, 2) for _ in range(60)]
    lin = spark.createDataFrame(rows, "exp_group int, linearized double")
    got = {(r.group_a, r.group_b): r for r in experiments.linearized_tests(spark, lin).collect()}
    t, p = welch(*[[x for g, x in rows if g == group] for group in (1, 2)])
    assert (got[1, 2].t, got[1, 2].p_value) == (pytest.approx(t), pytest.approx(p, abs=1e-6))
    assert (got[0, 3].n_a, got[0, 3].t) == (0, None)


def test_aa_calibration_counts_p_values(spark):
    tests = spark.createDataFrame([(p,) for p in (0.0, 0.01, 0.06, 0.5, 0.999, 1.0, None)], "p_value double")
    got = {r.bin: r for r in experiments.aa_calibration(tests).collect()}
    assert {b: r.p_count for b, r in got.items() if r.p_count} == {0: 2, 1: 1, 10: 1, 19: 2}
    assert len(got) == 20 and got[3].expected == pytest.approx(6 / 20)
    assert (got[0].rejected, got[0].rejected_share) == (2, pytest.approx(2 / 6))


def test_treatment_segments(spark, users):
    rows = [{"time": at(0, i), "user_id": 5000 + i, "os": "iOS" if i % 3 else "Android"} for i in range(30)]
    events = feed(spark, rows + rows + [{"time": at(1), "user_id": 1000, "os": "iOS"}])
    ctr = {user: likes / views for _, _, _, user, likes, views in USERS}
    got = {r.dimension_value: r for r in experiments.segment_ctr(users, events).filter("dimension = 'os'").collect()}
    for os in ("iOS", "Android"):
        values = [ctr[r["user_id"]] for r in rows if r["os"] == os]
        assert (got[os].users, got[os].mean_ctr) == (len(values), pytest.approx(mean(values)))


def test_approximate_kpis_stay_within_three_percent(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = sorted(jobs.daily_kpis_job(spark, folder).collect())
    close = sorted(jobs.daily_kpis_approx_job(spark, folder).collect())
    assert len(exact) == len(close) > 0
    for x, y in zip(exact, close):
        for name, value in x.asDict().items():
            assert y[name] == (pytest.approx(value, rel=0.03) if isinstance(value, (int, float)) else value)


def test_replayed_alerts_and_their_text(spark):
    sizes = [10, 12, 11, 13, 12, 14, 13, 12, 40, 13, 12, 11]
    events = feed(spark, [{"time": at(0, 15 * i + 1), "user_id": 1000 + u} for i, n in enumerate(sizes) for u in range(n)])
    nobody = messages(spark, [{"time": at(0), "user_id": 1}]).limit(0)
    info = spark.createDataFrame(
        [("feed", "users", "Feed users", "https://dash.invalid/feed")], "service string, metric string, title string, dashboard_url string"
    )
    got = {r.metric: r for r in alerts.alert_replay(events, nobody, info).collect()}
    assert {m: (r.t15, r.value, r.previous) for m, r in got.items()} == {m: (at(0, 120), 40, 12) for m in ("users", "views")}
    assert "40" in got["users"].message and "https://dash.invalid/feed" in got["users"].message


def test_lateness_is_judged_row_by_row(spark):
    rng = random.Random(2)
    rows = []
    for n in range(300):
        arrival = at(0, n // 3) + dt.timedelta(seconds=rng.randrange(60))
        rows.append({"time": arrival - dt.timedelta(minutes=rng.choice([0, 1, 9, 11, 40])), "received_at": arrival, "user_id": n})
    for n in range(300, 380):  # many in one second, some at the same moment
        arrival = at(0, 101) + dt.timedelta(milliseconds=100 * rng.randrange(20))
        rows.append({"time": arrival - dt.timedelta(minutes=rng.choice([0, 2, 10, 12]) - n % 5), "received_at": arrival, "user_id": n})
    before = at(0, 5)

    def kept(row):
        seen = max(before, *[r["time"] for r in rows if r["received_at"] <= row["received_at"]])
        return row["time"] >= seen - dt.timedelta(minutes=10)

    got = in_time(feed(spark, rows), before, "10 minutes")
    assert sorted(r.user_id for r in got.collect()) == [r["user_id"] for r in rows if kept(r)]


def test_report_uses_snapshots_and_empties_days_without_rows(spark, scratch):
    events = feed(spark, [{"time": at(d, 1), "user_id": u} for d in (0, 1) for u in (1, 2)])
    sent = messages(spark, [{"time": at(0, 5), "user_id": 1, "receiver_id": 2}, {"time": at(0, 6), "user_id": 2, "receiver_id": 1}])
    target = f"{scratch}/report"

    def run(rows, **profiles):
        return sorted(daily_report.run_dimension_report(spark, rows, sent, at(0), at(1), target, **profiles).collect())

    first = run(events)
    snapshots = {"feed_profiles": labelled_profiles(events), "message_profiles": labelled_profiles(sent)}
    assert first == run(events, **snapshots) and {r.event_date for r in first} == {at(0).date(), at(1).date()}
    assert {r.event_date for r in run(events.filter(F.col("time") < F.lit(at(1))))} == {at(0).date()}
