"""Who is about to leave: the chance that a recently active user stays away for a week.

Each user's days are kept as the bits of one number, bit 0 being the day before the cut-off.  Shifted by n
days, it shows the user as they were n days earlier, so every day of the past weeks serves as an example
whose outcome is known, without reading the events again.

Users are compared with earlier ones who had been away for as many days and had been active as often until then.
These groups are few, whatever the number of users, and are counted in whole numbers, so scores repeat exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.tables import time_between

WEEK = 7
TRAIT_DAYS = 28
EXAMPLE_DAYS = 28
WEIGHT = 20  # examples that the wider group counts for in a narrower one


def _traits(days: Column) -> list[Column]:
    """Days since the last active one, and how often the user was active until then, in tenths; -1 after a single day."""
    away = F.length(F.bin(days.bitwiseAND(-days))) - 1
    lifetime = F.length(F.bin(days)) - away
    often = F.floor(10 * (F.bit_count(days) - 1) / (lifetime - 1))
    return [away.alias("away"), F.when(lifetime > 1, often).otherwise(-1).cast("int").alias("often")]


def churn_risk(feed: DataFrame, messages: DataFrame, cutoff: dt.date) -> DataFrame:
    """(user_id, churn_risk, gone) for users active in the week before ``cutoff``.

    Only rows that happened and arrived before the cut-off shape the scores; ``gone`` tells what came of it: no
    feed row and no message sent in the week from the cut-off on.  Without earlier examples every score is 0.5.
    """
    start = dt.datetime.combine(cutoff, dt.time())
    period = time_between(F.col("time"), start - dt.timedelta(days=TRAIT_DAYS + EXAMPLE_DAYS), start + dt.timedelta(days=WEEK))
    rows = [t.filter(period & F.col("user_id").isNotNull()).select("user_id", "time", "received_at") for t in (feed, messages)]
    known = (F.col("time") < F.lit(start)) & (F.col("received_at") < F.lit(start))
    bit = F.expr(f"shiftleft(1L, datediff(DATE'{cutoff}', to_date(time)) - 1)")
    users = (
        rows[0]
        .unionByName(rows[1])
        .groupBy("user_id")
        .agg(F.coalesce(F.bit_or(F.when(known, bit)), F.lit(0)).alias("days"), F.max(F.col("time") >= F.lit(start)).alias("back"))
        .filter("days != 0")
        .checkpoint(eager=True)
    )

    def recent(days: Column) -> Column:
        return days.bitwiseAND((1 << WEEK) - 1) != 0

    earlier = users.select("days", F.explode(F.sequence(F.lit(WEEK), F.lit(EXAMPLE_DAYS))).alias("ago"))
    seen = F.expr(f"shiftright(days, ago) & {(1 << TRAIT_DAYS) - 1}L")
    examples = earlier.select(seen.alias("seen"), recent(F.expr(f"shiftright(days, ago - {WEEK})")).alias("back")).filter(recent(F.col("seen")))
    groups = (
        examples.select(*_traits(F.col("seen")), (~F.col("back")).cast("long").alias("gone"))
        .rollup("away", "often")
        .agg(F.count("*").alias("n"), F.sum("gone").alias("gone"))
        .checkpoint(eager=True)
    )

    def share(wider: Column) -> Column:
        return (F.coalesce("gone", F.lit(0)) + WEIGHT * wider) / (F.coalesce("n", F.lit(0)) + WEIGHT)

    # At most 1 + 7 + 7 * 12 groups, each narrowing down the one before.
    everyone = groups.filter("away IS NULL").select(share(F.lit(0.5)).alias("overall"))
    by_away = groups.filter("away IS NOT NULL AND often IS NULL").select("away", "n", "gone")
    by_both = groups.filter("often IS NOT NULL").select("away", "often", "n", "gone")
    overall = everyone.first()
    wide = F.lit(overall["overall"] if overall else 0.5)
    scored = users.filter(recent(F.col("days"))).select("user_id", "back", *_traits(F.col("days").bitwiseAND((1 << TRAIT_DAYS) - 1)))
    scored = scored.join(F.broadcast(by_away), "away", "left").withColumn("wide", share(wide)).drop("n", "gone")
    scored = scored.join(F.broadcast(by_both), ["away", "often"], "left")
    return scored.select("user_id", share(F.col("wide")).alias("churn_risk"), (~F.col("back")).alias("gone"))
