"""Tables kept current from daily loads, the reports sent for many days, and searches for outages.

All rows are made up for the tests, except where the sf0.01 tables are named.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulseboard import jobs
from pulseboard.operators.distribution import histogram
from pulseboard.plans import daily_report, exposure, kpis, outages, profiles, standing, visits
from pulseboard.sources.conform import conform_feed_actions
from pulseboard.sources.merged import read_merged
from pulseboard.sources.sinks import read_outbox
from pulseboard.sources.tables import open_tables
from tests.builders import at, feed, messages


@pytest.fixture(scope="module")
def late_rows():
    """Forty days of activity of thirty users; some rows arrive up to two days late."""
    rng = random.Random(8)
    rows = []
    for _ in range(900):
        time = at(rng.randrange(40), rng.randrange(1440))
        delay = dt.timedelta(hours=rng.choice([0, 0, 0, 5, 30, 48]))
        rows.append({"time": time, "received_at": time + delay, "user_id": rng.randrange(30), "os": rng.choice(["iOS", "Android", None])})
    return rows + rows[:50]


def test_trailing_users_follow_daily_loads_in_any_order(spark, scratch, late_rows):
    active = defaultdict(set)
    for r in late_rows:
        active[r["time"].date()].add(r["user_id"])

    def trailing(day, n):
        return len(set().union(*[users for d, users in active.items() if 0 <= (day - d).days < n]))

    want = sorted((d, *[trailing(d, n) for n in (1, 7, 30)]) for d in active)
    late_half = [r for r in late_rows if r["received_at"] >= at(20)]
    for name, loads in {"at once": [late_rows], "later days first": [late_half, late_rows], "again": [late_rows, late_rows]}.items():
        path = f"{scratch}/{name.replace(' ', '-')}"
        for rows in loads:
            days = standing.update_active_days(spark, feed(spark, rows), path)
        assert days.count() == len({r["user_id"] for r in late_rows})
        assert sorted(tuple(r) for r in standing.trailing_active_users(days).collect()) == want, name


def test_a_load_reads_only_days_it_does_not_know(spark, scratch, late_rows):
    events, nobody = feed(spark, late_rows), messages(spark, [{"time": at(0), "user_id": 1}])
    first = sorted(map(str, profiles.update_profile_snapshot(spark, events, nobody, scratch).collect()))
    # The same days with the same number of rows, but other users: they count as loaded.
    other = events.withColumn("user_id", F.col("user_id") + 1000)
    assert sorted(map(str, profiles.update_profile_snapshot(spark, other, nobody, scratch).collect())) == first
    newer = events.unionByName(feed(spark, [{"time": at(60), "user_id": 77}]))
    profiles.update_profile_snapshot(spark, newer, nobody, scratch)
    assert read_merged(spark, scratch).filter("user_id = 77").select("first_day").first()[0] == at(60).date()


def test_report_is_the_same_with_stored_profiles(spark, data_root, scratch):
    t = open_tables(spark, str(data_root / "sf0.01"))
    snapshot = profiles.update_profile_snapshot(spark, t.feed, t.messages, scratch)
    stored = [profiles.snapshot_profiles(snapshot, s) for s in ("feed", "messenger")]
    day = jobs.last_event_day(t.feed)
    plain = daily_report.report_rows(t.feed, t.messages, day).collect()
    assert plain and sorted(plain) == sorted(daily_report.report_rows(t.feed, t.messages, day, day, *stored).collect())


@pytest.mark.parametrize("lg_k, error", [(15, 0.0), (12, 0.06)])
def test_overlap_of_ranges_from_sketches(spark, scratch, lg_k, error):
    span, users = 4, 12_000
    seen = {"feed": [(u, u % span) for u in range(users) if u % 3], "messenger": [(u, (u // 7) % span) for u in range(users) if u % 5 == 0 and u // 7 % span]}

    def events(build, rows):
        frame = spark.createDataFrame(rows, "user_id long, d int").withColumn("time", F.expr("timestamp'2026-03-02' + make_dt_interval(d)"))
        empty = build(spark, [{"time": at(0), "user_id": 0}]).limit(0)
        return empty.unionByName(frame.withColumn("received_at", F.col("time")).drop("d"), allowMissingColumns=True)

    sketches = standing.update_user_sketches(spark, events(feed, seen["feed"]), events(messages, seen["messenger"]), scratch, lg_k)
    got = standing.overlap_ranges(sketches, lg_k).collect()
    assert len(got) == span * (span + 1) // 2
    for r in got:
        inside = {s: {u for u, d in rows if r.first_day <= at(d).date() <= r.last_day} for s, rows in seen.items()}
        f, m = inside["feed"], inside["messenger"]
        want = {"feed_only": len(f - m), "messenger_only": len(m - f), "both": len(f & m), "either": len(f | m)}
        for name, exact in want.items():
            assert abs(r[name] - exact) <= error * want["either"], (r, want)


def test_each_report_date_is_sent_once(spark, scratch):
    events = feed(spark, [{"time": at(d, m), "user_id": m, "action": "like" if m % 3 == 0 else "view"} for d in range(10) for m in range(d + 2)])
    outbox, trend = f"{scratch}/outbox", f"{scratch}/trend"
    dates = [at(d).date() for d in range(10)]
    kpis.run_kpi_reports(spark, events, dates[:6], outbox, trend)
    kpis.run_kpi_reports(spark, events, dates, outbox, trend)
    due = spark.createDataFrame([(d,) for d in [*dates, at(50).date()]], "report_date date")
    sent = {r.report_date: r for r in kpis.sent_reports(read_outbox(spark, outbox), due).collect()}
    assert [sent[d].messages for d in dates] == [1] * 10 and tuple(sent[at(50).date()])[1:] == (0, None)
    lines = sent[dates[9]].message.split("\n")
    assert dates[9].isoformat() in lines[0] and "11 (+10.00% on the day, +175.00% on the week)" in lines[1]
    # A single report has the same text as the one sent among many.
    kpis.run_kpi_report(spark, events, at(10), f"{scratch}/single", trend)
    assert read_outbox(spark, f"{scratch}/single").first().message == sent[dates[9]].message
    assert spark.read.parquet(trend).filter(F.col("report_date") == F.lit(dates[9])).count() == 8 * 4


def test_outage_of_one_system_in_one_city(spark):
    rng = random.Random(3)
    people = [{"user_id": u, "city": rng.choice("AB"), "os": rng.choice(["iOS", "Android"]), "age": rng.choice([20, 30, 40])} for u in range(200)]
    rows = [{**p, "time": at(d)} for d in range(9) for p in people if not (d == 8 and p["city"] == "B" and p["os"] == "iOS")]
    got = outages.outage_segments(feed(spark, rows)).filter("city is not null").collect()
    lost = sum(p["city"] == "B" and p["os"] == "iOS" for p in people)
    assert [(r.day, r.city, r.os, r.source, r.gender, r.age, r.users_day, r.baseline_mean) for r in got] == [
        (at(8).date(), "B", "iOS", None, None, None, 0, lost)
    ]


def test_an_experiment_gives_the_same_rows_alone(spark, data_root):
    t = open_tables(spark, str(data_root / "sf0.01"))
    for analysis in (exposure.experiment_polarization, exposure.experiment_post_exposure):
        together = analysis(t.feed, t.experiments)
        for name in [r.experiment for r in t.experiments.collect()]:
            mine = F.col("experiment") == name
            alone = analysis(t.feed, t.experiments.filter(mine))
            assert sorted(map(str, together.filter(mine).collect())) == sorted(map(str, alone.collect()))


def test_experiment_without_events_keeps_its_groups(spark):
    nobody = feed(spark, [{"time": at(0), "user_id": 1, "exp_group": None}])
    plan = spark.createDataFrame(
        [("e", "ab", 1, 2, at(3).date(), at(4).date())],
        "experiment string, kind string, control_group int, treatment_group int, start_date date, end_date date",
    )
    got = sorted(tuple(r) for r in exposure.experiment_polarization(nobody, plan).collect())
    assert got == [("e", g, 0, 0, 0, 0, None, None, None, None) for g in (1, 2)]
    assert exposure.experiment_post_exposure(nobody, plan).count() == 0


def test_corrected_load_leaves_nothing_behind(spark, scratch):
    def load(rows):
        source = f"{scratch}/raw-{len(rows)}"
        feed(spark, rows).write.parquet(source)
        conform_feed_actions(spark, source, f"{scratch}/clean", f"{scratch}/bad")
        return sorted(r.user_id for r in spark.read.parquet(f"{scratch}/clean").collect()), spark.read.parquet(f"{scratch}/bad").count()

    other_day = {"time": at(5), "user_id": 9}
    rows = [{"time": at(d), "received_at": at(2), "user_id": d} for d in range(3)] + [{"time": at(2), "user_id": 5, "action": None}]
    assert load([*rows, other_day]) == ([0, 1, 2, 9], 1)
    assert load(rows[1:2]) == ([1, 9], 0)


def test_value_on_a_bin_edge_belongs_to_the_bin_it_starts(spark):
    values = spark.createDataFrame([("e", 1, x) for x in (0.0, 0.58, 1.0)], "experiment string, exp_group int, v double")
    filled = histogram(values, ["experiment"], "exp_group", "v", 50).filter("users > 0")
    assert sorted(r.bin for r in filled.collect()) == [0, 29, 49]


def test_visits_end_after_more_than_half_an_hour(spark):
    half = dt.timedelta(minutes=30)
    start = at(0, 1430)  # the first visit crosses midnight
    moments = [start, start + half, start + 2 * half, start + 3 * half + dt.timedelta(microseconds=1)]
    events = feed(spark, [{"time": m, "user_id": 1, "post_id": i % 2, "action": [None, "like", "view", "view"][i]} for i, m in enumerate(moments)])
    sent = messages(spark, [{"time": moments[1], "user_id": 1, "receiver_id": 2}, {"time": at(9), "user_id": 3}])
    assert sorted(tuple(r) for r in visits.user_visits(events, sent).collect()) == [
        (1, moments[0], moments[2], 1, 1, 2, 1), (1, moments[3], moments[3], 1, 0, 1, 0), (3, at(9), at(9), 0, 0, 0, 0)
    ]
