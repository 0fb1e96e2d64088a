"""Who could not get in on a bad day.

An outage often hits one combination: one system in one city, say.  ``outage_segments`` looks at every
combination of up to five attributes on every day and names the broadest ones that lost nearly all their users.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.sizing import broadcast_if_small, spread_for_expansion

SEGMENT_DIMENSIONS = ("city", "os", "source", "gender", "age")


def _broader(value, dims: Sequence[str]) -> Column:
    """Every choice of the set attributes of the struct ``value``, itself included, the others null; each choice once."""
    unset = reduce(add, [F.when(value[d].isNull(), 1 << i).otherwise(0) for i, d in enumerate(dims)])
    choices = F.filter(F.sequence(F.lit(0), F.lit(2 ** len(dims) - 1)), lambda c: c.bitwiseAND(unset) == 0)
    return F.transform(choices, lambda c: F.struct(*[F.when(F.getbit(c, F.lit(i)) == 1, value[d]).alias(d) for i, d in enumerate(dims)]))


def _by_report_day(daily: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Each row's users as ``users_day`` of its own day and as part of ``usual`` of the ``days`` after it."""
    spread = daily.select(*keys, "day", "users", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_ago"))
    return spread.groupBy(*keys, F.date_add("day", F.col("_ago")).alias("day")).agg(
        F.sum(F.when(F.col("_ago") == 0, F.col("users")).otherwise(0)).alias("users_day"),
        F.sum(F.when(F.col("_ago") > 0, F.col("users")).otherwise(0)).alias("usual"),
    )


def outage_segments(
    feed: DataFrame,
    dims: Sequence[str] = SEGMENT_DIMENSIONS,
    baseline_days: int = 7,
    least_percent: int = 1,
    left_percent: int = 20,
) -> DataFrame:
    """The broadest segments that kept at most ``left_percent`` % of their usual users, per day.

    Usual is the mean of the ``baseline_days`` before; a segment needs at least ``least_percent`` % of all usual users.  A
    segment is left out if fewer of its values already make one that is out.  Unset attributes are
    null, values of missing data ``unknown``.

    Users with the same set of profiles on a day are counted once as a group, so what is laid out by
    combination is far smaller than the users and each user counts once per segment.  No combination has
    more users than each of its values, so values below ``least_percent`` are unset before any combination is formed.
    """
    day = F.to_date("time")
    profile = F.struct(*[F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias(d) for d in dims])
    per_user = feed.groupBy(day.alias("day"), "user_id").agg(F.array_sort(F.collect_set(profile)).alias("profiles"))
    groups = per_user.groupBy("day", "profiles").agg(F.count(F.lit(1)).alias("users")).checkpoint(eager=True)
    first, last = groups.agg(F.min("day"), F.max("day")).first()

    total = _by_report_day(groups.groupBy("day").agg(F.sum("users").alias("users")), [], baseline_days)
    total = total.select("day", F.col("usual").alias("all_usual"))  # one row per day

    def large(segments: DataFrame) -> DataFrame:
        enough = (F.col("usual") > 0) & (F.col("usual") * 100 >= F.col("all_usual") * least_percent)
        return segments.join(broadcast_if_small(total), "day").filter(enough)

    # Single values first: on any day at most 100 / least_percent values of an attribute are large, but for
    # users with several profiles, so the kept values stay few however many there are.
    pairs = F.array_distinct(
        F.flatten(F.transform("profiles", lambda p: F.array(*[F.struct(F.lit(d).alias("dim"), p[d].alias("val")) for d in dims])))
    )
    singles = groups.select("day", "users", F.explode(pairs).alias("_v")).groupBy("day", "_v").agg(F.sum("users").alias("users"))
    common = large(_by_report_day(singles, ["_v"], baseline_days)).select("_v").distinct()
    common = common.agg(*[F.collect_set(F.when(F.col("_v.dim") == d, F.col("_v.val"))).alias(d) for d in dims]).first()

    def masked(p: Column) -> Column:
        return F.struct(*[F.when(p[d].isin(common[d]), p[d]).alias(d) for d in dims])

    few = groups.withColumn("profiles", F.array_distinct(F.transform("profiles", masked))).groupBy("day", "profiles")
    combos = F.flatten(F.transform("profiles", lambda p: _broader(p, dims)))
    combos = F.when(F.size("profiles") == 1, combos).otherwise(F.array_distinct(combos))
    few = spread_for_expansion(few.agg(F.sum("users").alias("users")), 2 ** len(dims))
    segments = few.select("day", "users", F.explode(combos).alias("segment"))
    segments = segments.groupBy("day", "segment").agg(F.sum("users").alias("users"))
    few_left = F.col("users_day") * baseline_days * 100 <= F.col("usual") * left_percent
    in_range = F.col("day").between(F.date_add(F.lit(first), baseline_days), F.lit(last))
    out = large(_by_report_day(segments, ["segment"], baseline_days)).filter(few_left & in_range).checkpoint(eager=True)

    broader = out.select("day", "segment", F.explode(_broader(F.col("segment"), dims)).alias("part")).filter("part <> segment")
    covered = broader.join(out.select("day", F.col("segment").alias("part")), ["day", "part"], "left_semi").select("day", "segment")
    return out.join(covered, ["day", "segment"], "left_anti").select(
        "day", "segment.*", F.col("users_day").cast("long").alias("users_day"), (F.col("usual") / baseline_days).alias("baseline_mean")
    )
