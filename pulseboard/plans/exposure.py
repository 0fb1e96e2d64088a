"""What an experiment did to its audience and to the posts they saw.

The tests in :mod:`pulseboard.plans.experiments` say whether mean CTR moved.  A mean can hide that some users gained what
others lost, and it says nothing about what the feed showed instead.  Both analyses run for all experiments
in one read of the events; an event counts in every experiment whose dates and groups hold it.
``experiment_length_plan`` says how long the next experiment has to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio
from pulseboard.operators.ranking import exact_quantiles
from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.plans.experiments import CONTROL, MAX_EXPERIMENTS, TREATMENT, experiment_arms
from pulseboard.sources.tables import on_days

# Quantiles of the normal distribution: 97.5% and 80%.
NORMAL_975, NORMAL_80 = 1.959964, 0.841621


def _in_arms(feed: DataFrame, arms: DataFrame, first: str) -> DataFrame:
    """Feed rows with each arm whose group they have and whose days, ``first`` to ``end_date``, hold them."""
    bounds = arms.agg(F.min(first).alias("lo"), F.max("end_date").alias("hi")).first()
    rows = feed.filter(F.col("exp_group").isNotNull() & F.col("action").isin("view", "like"))
    if bounds["lo"] is not None:
        rows = rows.filter(on_days(F.col("time"), bounds["lo"], bounds["hi"]))
    rows = rows.select("exp_group", "user_id", "post_id", "action", F.to_date("time").alias("day"))
    held = (rows["exp_group"] == arms["exp_group"]) & rows["day"].between(arms[first], arms["end_date"])
    return rows.join(broadcast_if_small(arms, 2 * MAX_EXPERIMENTS), held).drop(rows["exp_group"])


def _events(action: str, where: Column) -> Column:
    return F.count_if((F.col("action") == action) & where)


def experiment_polarization(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment and group: users whose CTR rose, fell or stayed, against equally many days before the start.

    Only users with a view in both periods are compared.  ``mean_change``, ``q1``, ``median`` and ``q3`` describe
    the change of CTR; a wide spread around a small mean is a split audience.  A group without such
    users has counts 0 and no statistics.
    """
    arms = experiment_arms(experiments).select("experiment", "exp_group", "start_date", "end_date").distinct()
    arms = arms.withColumn("before", F.date_sub("start_date", F.datediff("end_date", "start_date") + 1))
    during = F.col("day") >= F.col("start_date")
    users = (
        _in_arms(feed, arms, "before")
        .groupBy("experiment", "exp_group", "user_id")
        .agg(
            ratio(_events("like", during), _events("view", during)).alias("ctr"),
            ratio(_events("like", ~during), _events("view", ~during)).alias("ctr_before"),
        )
        .select("experiment", "exp_group", (F.col("ctr") - F.col("ctr_before")).alias("change"))
        .filter(F.col("change").isNotNull())
        .checkpoint(eager=True)
    )
    keys = ["experiment", "exp_group"]
    change = F.col("change")
    counts = users.groupBy(*keys).agg(
        F.count(change).alias("users"),
        F.count_if(change > 0).alias("risen"),
        F.count_if(change < 0).alias("fallen"),
        F.count_if(change == 0).alias("unchanged"),
        F.avg(change).alias("mean_change"),
    )
    quartiles = exact_quantiles(users, keys, "change", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    sizes = ["users", "risen", "fallen", "unchanged"]
    return (
        arms.select(*keys)
        .join(counts, keys, "left")
        .join(quartiles.select(*keys, "q1", "median", "q3"), keys, "left")
        .na.fill(0, sizes)
        .select(*keys, *sizes, "mean_change", "q1", "median", "q3")
    )


def experiment_post_exposure(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment and post: views, likes and CTR in both groups, and how its share of views differs.

    ``share_change`` is the post's part of the treatment group's views minus its part of the control
    group's; it sums to 0 over an experiment's posts and is null if a group has no views at all.
    """
    arms = experiment_arms(experiments)
    posts = (
        _in_arms(feed, arms, "start_date")
        .groupBy("experiment", "post_id")
        .agg(*[_events(a, F.col("role") == role).alias(f"{a}s_{role}") for a in ("view", "like") for role in (CONTROL, TREATMENT)])
        .checkpoint(eager=True)
    )
    # One row per experiment; the posts themselves are never gathered in one place.
    totals = posts.groupBy("experiment").agg(*[F.sum(f"views_{role}").alias(f"all_{role}") for role in (CONTROL, TREATMENT)])
    share = {role: ratio(f"views_{role}", f"all_{role}") for role in (CONTROL, TREATMENT)}
    return posts.join(broadcast_if_small(totals, MAX_EXPERIMENTS), "experiment").select(
        "experiment",
        "post_id",
        *[f"{what}_{role}" for what in ("views", "likes") for role in (CONTROL, TREATMENT)],
        (share[TREATMENT] - share[CONTROL]).alias("share_change"),
        *[ratio(f"likes_{role}", f"views_{role}").alias(f"ctr_{role}") for role in (CONTROL, TREATMENT)],
    )


def experiment_length_plan(feed: DataFrame, groups: int = 5) -> DataFrame:
    """The smallest change in user CTR that an experiment could detect, for every length of trial that ends with the data.

    One row per first day.  Two of ``groups`` equal groups are compared at the two-sided 5% level with 80% power.

    Going back in time, a user's CTR over the rest of the period changes only on days when the user was there.  So
    each user adds one change per active day to the sums of all users, and the sums of every trial follow from these
    changes; users are not counted anew for each first day.
    """
    daily = feed.groupBy("user_id", F.to_date("time").alias("day")).agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}s") for a in ("view", "like")]
    )
    latest_first = Window.partitionBy("user_id").orderBy(F.col("day").desc())
    ctr = ratio(F.sum("likes").over(latest_first), F.sum("views").over(latest_first))
    users = daily.select("user_id", "day", ctr.alias("ctr"))
    before = F.lag("ctr").over(latest_first)
    x, y = F.coalesce("ctr", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
    changes = users.withColumn("before", before).groupBy("day").agg(
        F.sum(F.when(F.col("ctr").isNotNull() & F.col("before").isNull(), 1).otherwise(0)).alias("n"),
        F.sum(x - y).alias("x"),
        F.sum(x * x - y * y).alias("xx"),
    )
    # One row per day from here on.
    rest = Window.orderBy(F.col("day").desc())
    sums = changes.select("day", F.max("day").over(rest).alias("last"), *[F.sum(c).over(rest).alias(c) for c in ("n", "x", "xx")])
    mean = ratio("x", "n")
    variance = F.when(F.col("n") > 1, F.greatest(F.lit(0.0), F.col("xx") - F.col("x") * mean) / (F.col("n") - 1))
    needed = F.lit(NORMAL_975 + NORMAL_80) * F.sqrt(2.0 * F.col("variance") / (F.col("users") / groups))
    return sums.select(
        F.col("day").alias("start_date"),
        (F.datediff("last", "day") + 1).alias("days"),
        F.col("n").alias("users"),
        mean.alias("mean_ctr"),
        variance.alias("variance"),
    ).withColumn("detectable_change", needed)
