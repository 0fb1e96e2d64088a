"""Small hand-built event frames for tests; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

BASE = dt.datetime(2026, 3, 2)
PROFILE = {"gender": 1, "age": 30, "country": "Testland", "city": "Town", "os": "iOS", "source": "organic"}


def at(day: int, minute: int = 0) -> dt.datetime:
    return BASE + dt.timedelta(days=day, minutes=minute)


def feed(spark, rows):
    """rows: dicts with at least time and user_id; other columns default."""
    out = []
    for r in rows:
        full = {"post_id": 1, "action": "view", "exp_group": 0, **PROFILE, **r}
        full.setdefault("received_at", full["time"])
        out.append(tuple(full[f.name] for f in FEED_SCHEMA))
    return spark.createDataFrame(out, FEED_SCHEMA)


def messages(spark, rows):
    out = []
    for r in rows:
        full = {"receiver_id": None, **PROFILE, **r}
        full.setdefault("received_at", full["time"])
        out.append(tuple(full[f.name] for f in MESSAGE_SCHEMA))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)
