"""Related posts and the risk of losing users, on rows made up for the tests and on the test tables."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from pulseboard.plans.churn import churn_risk
from pulseboard.plans.related import related_posts, shared_likers
from pulseboard.sources import open_tables
from tests.builders import at, feed, messages


def test_pairs_of_very_active_users_are_counted_once(spark):
    draw = Random(3)
    liked = {user: draw.sample(range(40), size) for user, size in enumerate([40, 33, 9, 8, 1, 7, 16])}
    expected = Counter(pair for posts in liked.values() for pair in combinations(sorted(posts), 2))
    rows = spark.createDataFrame([(u, p) for u, posts in liked.items() for p in posts], "user_id long, post_id long")
    got = {(r.post_id, r.other_id): r.shared_likers for r in shared_likers(rows, per_piece=8).collect()}
    assert got == {pair: n for pair, n in expected.items() if n >= 3}


def test_related_posts_count_users_once_and_order_ties(spark):
    likes = [(u, p) for u in (1, 2, 3) for p in (10, 20, 30)] + [(4, 10), (4, 10), (1, 20), (5, 40), (None, 10)]
    rows = [{"time": at(0), "user_id": u, "post_id": p, "action": "like"} for u, p in likes]
    rows += [{"time": at(0), "user_id": u, "post_id": 40, "action": "view"} for u in (1, 2, 3)]
    got = sorted(tuple(r) for r in related_posts(feed(spark, rows)).collect())
    assert got == [
        (10, 1, 20, 3, 0.75), (10, 2, 30, 3, 0.75),
        (20, 1, 30, 3, 1.0), (20, 2, 10, 3, 0.75),
        (30, 1, 20, 3, 1.0), (30, 2, 10, 3, 0.75),
    ]


def test_no_likes_relate_no_posts(spark):
    assert related_posts(feed(spark, [{"time": at(0), "user_id": 1}])).collect() == []


def test_only_what_was_known_shapes_the_risk(spark):
    draw = Random(5)
    seen = [{"time": at(d, 5), "user_id": u} for u in range(60) for d in range(35) if draw.random() < 0.02 * u]
    later = [{"time": at(d), "user_id": u} for u, d in ((3, 35), (50, 41), (51, 42))]
    late = [{"time": at(34), "user_id": 900, "received_at": at(35)}]
    cutoff = at(35).date()
    sent = messages(spark, [{"time": at(30), "user_id": 901}])
    got = {r.user_id: (r.churn_risk, r.gone) for r in churn_risk(feed(spark, seen + later + late), sent, cutoff).collect()}
    days = defaultdict(set)
    for r in seen:
        days[r["user_id"]].add(r["time"].date())
    active = {u for u, d in days.items() if max(d) >= cutoff - dt.timedelta(days=7)}
    assert got.keys() == active | {901}
    assert {u for u, (_, gone) in got.items() if not gone} == active & {3, 50}
    alone = {r.user_id: r.churn_risk for r in churn_risk(feed(spark, seen), sent, cutoff).collect()}
    assert alone == {u: risk for u, (risk, _) in got.items()}
    assert all(0 <= risk <= 1 for risk in alone.values())


def test_without_earlier_weeks_the_risk_is_even(spark):
    rows = [{"time": at(0), "user_id": 1}, {"time": at(2), "user_id": 2}]
    got = churn_risk(feed(spark, rows), messages(spark, []), at(3).date()).collect()
    assert sorted((r.user_id, r.churn_risk, r.gone) for r in got) == [(1, 0.5, True), (2, 0.5, True)]


@pytest.mark.parametrize("cutoff", [dt.date(2026, 4, 6), dt.date(2026, 3, 30), dt.date(2026, 3, 23)])
def test_risk_tells_who_leaves(spark, data_root, cutoff):
    t = open_tables(spark, str(data_root / "sf0.01"))
    rows = churn_risk(t.feed, t.messages, cutoff).collect()
    share = sum(r.gone for r in rows) / len(rows)
    error = sum((r.churn_risk - r.gone) ** 2 for r in rows) / len(rows)
    assert error <= 0.6 * share * (1 - share)
