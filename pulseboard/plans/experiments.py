"""Experiment analysis on per-user CTR.

Users are split by a salted hash or by the stored ``exp_group``.  Each
experiment names a control and a treatment group and a date window; per user
and group we count likes and views inside the window and compare the groups
with Welch and Mann-Whitney tests, smoothed CTR, a Poisson bootstrap, hash
buckets and linearized likes.

The experiments table is small and fixed, so it is joined as a size-checked
broadcast, and its date bounds become literal filters that reach the Parquet
scan.  All tests take the experiment as a grouping key, so several experiments
run in one plan and only test results reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import (
    draw_text,
    hash_bucket,
    hash_group,
    md5_uniform,
    poisson1_weight,
    ratio,
)
from pulseboard.operators.distribution import box_stats, histogram
from pulseboard.operators.hypothesis import welch_test, with_welch
from pulseboard.operators.ranking import exact_quantiles, mann_whitney
from pulseboard.operators.sizing import broadcast_if_small, spread_for_expansion
from pulseboard.plans.dashboards import stack_dimensions
from pulseboard.plans.kpis import as_date
from pulseboard.sources.tables import on_days

MAX_EXPERIMENTS = 10_000
CONTROL, TREATMENT = "control", "treatment"


# ---------------------------------------------------------------- assignment


def assign_groups(feed: DataFrame, salt: str = "my_salt", n: int = 5, first=None, last=None) -> DataFrame:
    """Each user active in ``[first, last]`` with its salted-hash group ``0 .. n-1``."""
    rows = feed
    if first is not None or last is not None:
        rows = rows.filter(on_days(F.col("time"), as_date(first), as_date(last)))
    users = rows.select("user_id").distinct()
    return users.select("user_id", hash_group("user_id", salt, n).alias("group"))


def split_sizes(feed: DataFrame, salt: str = "my_salt", n: int = 5, first=None, last=None) -> DataFrame:
    """Distinct users per hash-assigned group, to check the split is even."""
    return assign_groups(feed, salt, n, first, last).groupBy("group").agg(F.count(F.lit(1)).alias("users"))


# ---------------------------------------------------------------- per-user CTR


def experiment_arms(experiments: DataFrame, names: Sequence[str] | None = None, kind: str | None = None) -> DataFrame:
    """Two rows per experiment: its control and treatment ``exp_group`` with role and dates."""
    exps = experiments
    if names is not None:
        exps = exps.filter(F.col("experiment").isin(list(names)))
    if kind is not None:
        exps = exps.filter(F.col("kind") == kind)
    return exps.select(
        "experiment",
        "start_date",
        "end_date",
        F.explode(
            F.array(
                F.struct(F.col("control_group").alias("exp_group"), F.lit(CONTROL).alias("role")),
                F.struct(F.col("treatment_group").alias("exp_group"), F.lit(TREATMENT).alias("role")),
            )
        ).alias("_arm"),
    ).select("experiment", "start_date", "end_date", "_arm.exp_group", "_arm.role")


def user_ctr(
    feed: DataFrame,
    experiments: DataFrame,
    names: Sequence[str] | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Likes, views and CTR per experiment, group and user inside the experiment's window.

    Columns: ``experiment, exp_group, role, user_id, likes, views, ctr``; CTR is
    null without views and may exceed 1.
    """
    arms = broadcast_if_small(experiment_arms(experiments, names, kind), 2 * MAX_EXPERIMENTS)
    bounds = arms.groupBy().agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    rows = feed.filter(F.col("exp_group").isNotNull())
    if bounds is not None and bounds["lo"] is not None:
        rows = rows.filter(on_days(F.col("time"), bounds["lo"], bounds["hi"]))
    day = F.to_date(rows["time"])
    joined = rows.join(
        arms,
        (rows["exp_group"] == arms["exp_group"]) & (day >= arms["start_date"]) & (day <= arms["end_date"]),
    )
    users = (
        joined.groupBy("experiment", arms["exp_group"].alias("exp_group"), "role", "user_id")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )
    # Every test reads this per-user table, often several times; storing it once
    # keeps the events to a single scan per job.
    return users.checkpoint(eager=True)


# ---------------------------------------------------------------- tests on users


def welch_ctr_test(users: DataFrame, value: str = "ctr", alpha: float = 0.05) -> DataFrame:
    res = welch_test(users, ["experiment"], "role", value, CONTROL, TREATMENT, alpha)
    return res.select(
        "experiment", "n_control", "n_treatment", "mean_control", "mean_treatment", "t", "df", "p_value", "reject"
    )


def mann_whitney_ctr_test(users: DataFrame, value: str = "ctr", alpha: float = 0.05) -> DataFrame:
    return mann_whitney(users, ["experiment"], "role", value, CONTROL, TREATMENT, alpha)


def smoothed_ctr(users: DataFrame, strength: float = 5.0, scope: str = "group") -> DataFrame:
    """``(likes + strength * pooled) / (views + strength)`` with the pooled CTR of the user's group.

    ``scope="all_rows"`` pools every user of the experiment instead.
    """
    keys = ["experiment", "exp_group"] if scope == "group" else ["experiment"]
    pooled = users.groupBy(*keys).agg(ratio(F.sum("likes"), F.sum("views")).alias("pooled_ctr"))
    s = F.lit(float(strength))
    return users.join(pooled, keys).withColumn(
        "smoothed_ctr", (F.col("likes") + s * F.col("pooled_ctr")) / (F.col("views") + s)
    )


def two_tests(users: DataFrame, value: str, alpha: float = 0.05) -> DataFrame:
    """Welch and Mann-Whitney rows per experiment: ``test, n_control, n_treatment, statistic, p_value, reject``."""
    cols = ["experiment", "test", "n_control", "n_treatment", "statistic", "p_value", "reject"]
    welch = welch_test(users, ["experiment"], "role", value, CONTROL, TREATMENT, alpha).select(
        "experiment", F.lit("welch").alias("test"), "n_control", "n_treatment",
        F.col("t").alias("statistic"), "p_value", "reject",
    )
    mw = mann_whitney(users, ["experiment"], "role", value, CONTROL, TREATMENT, alpha).select(
        "experiment", F.lit("mann_whitney").alias("test"), "n_control", "n_treatment",
        F.col("u_control").alias("statistic"), "p_value", "reject",
    )
    return welch.select(*cols).unionByName(mw.select(*cols))


# ---------------------------------------------------------------- resampling


def poisson_bootstrap(users: DataFrame, replicates: int = 2000, seed: int = 42) -> DataFrame:
    """Pooled CTR per experiment, group and replicate with Poisson(1) weights per user.

    Each (user, replicate) draw is a hash of ``seed:replicate:group:user``, so
    results do not depend on partitioning or retries.  Partial aggregation
    leaves at most groups x replicates rows per task to shuffle.
    """
    base = spread_for_expansion(users.select("experiment", "exp_group", "role", "user_id", "likes", "views"), replicates)
    reps = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    w = poisson1_weight(md5_uniform(draw_text(seed, F.col("replicate"), F.col("exp_group"), F.col("user_id"))))
    weighted = reps.withColumn("w", w)
    return (
        weighted.groupBy("experiment", "exp_group", "role", "replicate")
        .agg(
            F.sum(F.col("w") * F.col("likes")).alias("_l"),
            F.sum(F.col("w") * F.col("views")).alias("_v"),
        )
        .select("experiment", "exp_group", "role", F.col("replicate").cast("int"), ratio("_l", "_v").alias("ctr"))
    )


def bootstrap_compare(boot: DataFrame) -> DataFrame:
    """Replicate means, the 95% interval of treatment minus control, share positive,
    and Welch's t-test on the replicate CTRs (its p-value shrinks as replicates grow)."""
    boot = boot.checkpoint(eager=True)
    paired = boot.groupBy("experiment", "replicate").agg(
        F.max(F.when(F.col("role") == CONTROL, F.col("ctr"))).alias("_c"),
        F.max(F.when(F.col("role") == TREATMENT, F.col("ctr"))).alias("_t"),
    )
    diffs = paired.filter(F.col("_c").isNotNull() & F.col("_t").isNotNull()).withColumn("diff", F.col("_t") - F.col("_c"))
    interval = exact_quantiles(diffs, ["experiment"], "diff", {"diff_low": 0.025, "diff_high": 0.975})
    share = diffs.groupBy("experiment").agg(F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"))
    welch = welch_test(boot, ["experiment"], "role", "ctr", CONTROL, TREATMENT)
    return (
        welch.join(interval, "experiment", "left")
        .join(share, "experiment", "left")
        .select(
            "experiment",
            F.col("mean_control"),
            F.col("mean_treatment"),
            "diff_low",
            "diff_high",
            "share_positive",
            "t",
            "p_value",
        )
    )


def bucket_ctr(users: DataFrame, buckets: int = 50) -> DataFrame:
    """Users hashed (unsalted) into buckets; pooled CTR per experiment, group and bucket."""
    return (
        users.withColumn("bucket", hash_bucket("user_id", buckets))
        .groupBy("experiment", "exp_group", "role", "bucket")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("likes").alias("likes"),
            F.sum("views").alias("views"),
        )
        .withColumn("bucket_ctr", ratio("likes", "views"))
    )


def aa_resample(
    users: DataFrame,
    replicates: int = 10_000,
    k: int = 500,
    seed: int = 42,
    sigmas: float = 8.0,
) -> DataFrame:
    """Welch tests on ``k`` users drawn without replacement from each group, per replicate.

    In each replicate and group the ``k`` users with the smallest draw
    ``md5('seed:replicate:group:user')`` are taken (ties by user id), or all of a
    smaller group.  A group of at most ``k`` users is drawn whole in every
    replicate, so its moments are computed once.  For larger groups only draws
    below a threshold that keeps ``k`` plus ``sigmas`` standard deviations in
    expectation are ranked; any replicate left with fewer than ``k`` candidates, or none,
    is redrawn from all its users, so the result is exact.
    """
    # One row per user; materialized once so the replicate expansion below starts
    # from stored rows instead of re-deriving them from the events in every branch.
    src = (
        users.filter(F.col("ctr").isNotNull())
        .select("experiment", "exp_group", "role", "user_id", "ctr")
        .checkpoint(eager=True)
    )
    # One row per experiment arm, so a size-checked broadcast keeps the big side unshuffled.
    sizes = broadcast_if_small(src.groupBy("experiment", "role").agg(F.count(F.lit(1)).alias("_n")), 2 * MAX_EXPERIMENTS)
    sized = src.join(sizes, ["experiment", "role"])
    rep = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    v = F.col("ctr").cast("double")

    def moments(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(v).alias("n"), F.sum(v).alias("s1"), F.sum(v * v).alias("s2")
        )

    # Small groups: everyone is drawn in every replicate.
    whole = moments(sized.filter(F.col("_n") <= k), ["experiment", "role"]).select("*", rep)

    # Large groups: rank only draws under a threshold, then check the count.
    big = spread_for_expansion(sized.filter(F.col("_n") > k), replicates)
    keep = F.least(F.lit(1.0), (F.lit(float(k)) + F.lit(sigmas * math.sqrt(k)) + F.lit(20.0)) / F.col("_n"))
    draws = big.select("*", rep).withColumn(
        "u", md5_uniform(draw_text(seed, F.col("replicate"), F.col("exp_group"), F.col("user_id")))
    )
    order = F.row_number().over(Window.partitionBy("experiment", "role", "replicate").orderBy("u", "user_id"))
    picked = draws.filter(F.col("u") < keep).withColumn("_rk", order).filter(F.col("_rk") <= k)
    # Per-replicate moments are tiny (groups x replicates rows); materializing
    # them lets the exactness check run without recomputing the draws.
    picked_m = moments(picked, ["experiment", "role", "replicate"]).checkpoint(eager=True)
    keys = ["experiment", "role", "replicate"]
    every = sizes.filter(F.col("_n") > k).select("experiment", "role", rep)
    short = every.join(picked_m, keys, "left").filter(F.coalesce("n", F.lit(0)) < k).select(*keys)
    n_short = short.count()
    if n_short == 0:
        big_m = picked_m
    else:
        again = F.broadcast(short) if n_short <= 100_000 else short
        redraw = draws.join(again, keys, "left_semi").withColumn("_rk", order)
        redraw_m = moments(redraw.filter(F.col("_rk") <= k), keys)
        big_m = picked_m.join(short, keys, "left_anti").unionByName(redraw_m)

    allm = whole.select("experiment", "role", "replicate", "n", "s1", "s2").unionByName(big_m)
    per_rep = allm.groupBy("experiment", "replicate").agg(
        *[
            F.max(F.when(F.col("role") == r, F.col(c))).alias(f"{c}_{r}")
            for r in (CONTROL, TREATMENT)
            for c in ("n", "s1", "s2")
        ]
    )

    def mean_var(r: str):
        n, s1, s2 = F.col(f"n_{r}").cast("double"), F.col(f"s1_{r}"), F.col(f"s2_{r}")
        mean = s1 / n
        var = F.when(n >= 2, (s2 - n * mean * mean) / (n - 1))
        return mean, var

    mc, vc = mean_var(CONTROL)
    mt, vt = mean_var(TREATMENT)
    shaped = per_rep.select(
        "experiment",
        F.col("replicate").cast("int").alias("replicate"),
        F.coalesce(F.col(f"n_{CONTROL}"), F.lit(0)).cast("long").alias("n_control"),
        F.coalesce(F.col(f"n_{TREATMENT}"), F.lit(0)).cast("long").alias("n_treatment"),
        mc.alias("mean_control"),
        mt.alias("mean_treatment"),
        F.greatest(vc, F.lit(0.0)).alias("_var_c"),
        F.greatest(vt, F.lit(0.0)).alias("_var_t"),
    )
    return with_welch(shaped).select("experiment", "replicate", "n_control", "n_treatment", "t", "p_value")


def aa_calibration(tests: DataFrame, alpha: float = 0.05, bins: int = 20) -> DataFrame:
    """P-value histogram over ``bins`` equal bins of [0, 1] with expected counts, and the rejected share."""
    usable = tests.filter(F.col("p_value").isNotNull())
    binned = usable.withColumn(
        "bin", F.least(F.floor(F.col("p_value") * bins), F.lit(bins - 1)).cast("int")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("p_count"))
    totals = usable.groupBy().agg(
        F.count(F.lit(1)).alias("_usable"), F.count_if(F.col("p_value") <= alpha).alias("rejected")
    )
    grid = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
        F.coalesce("p_count", F.lit(0)).cast("long").alias("p_count"),
        (F.col("_usable") / F.lit(float(bins))).alias("expected"),
        F.col("rejected").cast("long").alias("rejected"),
        ratio("rejected", "_usable").alias("rejected_share"),
    )


def bootstrap_diff_histogram(boot: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of treatment minus control bootstrap CTR per experiment, as the bootstrap chart draws it."""
    paired = boot.groupBy("experiment", "replicate").agg(
        F.max(F.when(F.col("role") == CONTROL, F.col("ctr"))).alias("_c"),
        F.max(F.when(F.col("role") == TREATMENT, F.col("ctr"))).alias("_t"),
    )
    diffs = paired.select("experiment", F.lit("treatment_minus_control").alias("series"), (F.col("_t") - F.col("_c")).alias("diff"))
    return histogram(diffs, ["experiment"], "series", "diff", bins).drop("series").withColumnRenamed("users", "replicates")


# ---------------------------------------------------------------- linearization


def linearized_likes(
    feed: DataFrame, first, last, control: int | None = None
) -> DataFrame:
    """``likes - baseline * views`` per group and user; the baseline pools every group
    unless a control group is given."""
    rows = feed.filter(on_days(F.col("time"), as_date(first), as_date(last)) & F.col("exp_group").isNotNull())
    users = rows.groupBy("exp_group", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
    ).checkpoint(eager=True)
    base_rows = users if control is None else users.filter(F.col("exp_group") == control)
    baseline = base_rows.groupBy().agg(ratio(F.sum("likes"), F.sum("views")).alias("baseline_ctr"))
    joined = users.withColumn("_k", F.lit(0)).join(F.broadcast(baseline.withColumn("_k", F.lit(0))), "_k")
    return joined.select(
        "exp_group",
        "user_id",
        "likes",
        "views",
        "baseline_ctr",
        (F.col("likes") - F.col("baseline_ctr") * F.col("views")).alias("linearized"),
    )


def linearized_tests(spark: SparkSession, lin: DataFrame, pairs=((1, 2), (0, 3)), alpha: float = 0.05) -> DataFrame:
    """Welch test of linearized likes for each pair (first is control)."""
    v = F.col("linearized").cast("double")
    moments = lin.groupBy("exp_group").agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))
    pair_df = spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "group_a int, group_b int")
    ma = moments.select(F.col("exp_group").alias("group_a"), F.col("n").alias("n_a"), F.col("mean").alias("mean_a"), F.col("var").alias("_var_c"))
    mb = moments.select(F.col("exp_group").alias("group_b"), F.col("n").alias("n_b"), F.col("mean").alias("mean_b"), F.col("var").alias("_var_t"))
    joined = pair_df.join(ma, "group_a", "left").join(mb, "group_b", "left")
    shaped = joined.select(
        "group_a",
        "group_b",
        F.coalesce("n_a", F.lit(0)).alias("n_control"),
        F.coalesce("n_b", F.lit(0)).alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "_var_c",
        "_var_t",
    )
    return with_welch(shaped, alpha).select(
        "group_a",
        "group_b",
        F.col("n_control").cast("long").alias("n_a"),
        F.col("n_treatment").cast("long").alias("n_b"),
        F.col("mean_control").alias("mean_a"),
        F.col("mean_treatment").alias("mean_b"),
        "t",
        "df",
        "p_value",
        "reject",
    )


# ---------------------------------------------------------------- drill-down and charts


def linearized_histogram(lin: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of linearized likes per experiment group over a shared range."""
    return histogram(lin.withColumn("_all", F.lit("all")), ["_all"], "exp_group", "linearized", bins).drop("_all")


def ctr_histogram(users: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(users, ["experiment"], "exp_group", "ctr", bins)


def smoothed_ctr_histogram(users: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of smoothed user CTR, to see what smoothing does before its test."""
    return histogram(smoothed_ctr(users), ["experiment"], "exp_group", "smoothed_ctr", bins)


def bucket_ctr_histogram(users: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of the bucket CTRs that the bucket tests compare."""
    return histogram(bucket_ctr(users), ["experiment"], "exp_group", "bucket_ctr", bins).withColumnRenamed("users", "buckets")


def ctr_box_stats(users: DataFrame) -> DataFrame:
    return box_stats(users, ["experiment", "exp_group"], "ctr").select(
        "experiment", "exp_group", "users", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def group_users_with_profiles(users: DataFrame, feed: DataFrame, role: str, attrs: Sequence[str]) -> DataFrame:
    """One group's users with non-null CTR, joined to every distinct ``attrs`` they ever had."""
    chosen = users.filter((F.col("role") == role) & F.col("ctr").isNotNull()).select("user_id", "ctr")
    prof = feed.select("user_id", *attrs).distinct()
    return chosen.join(prof, "user_id")


def segment_ctr(users: DataFrame, feed: DataFrame, role: str = TREATMENT,
                dims: Sequence[str] = ("country", "os", "gender", "age")) -> DataFrame:
    """Counts, mean and box statistics of user CTR per value of each profile dimension."""
    joined = group_users_with_profiles(users, feed, role, dims)
    stacked = stack_dimensions(joined, list(dims), ["user_id", "ctr"])
    stats = box_stats(stacked, ["dimension", "dimension_value"], "ctr")
    return stats.select(
        "dimension",
        "dimension_value",
        "users",
        F.col("mean").alias("mean_ctr"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def age_gender_ctr(users: DataFrame, feed: DataFrame, role: str = TREATMENT) -> DataFrame:
    joined = group_users_with_profiles(users, feed, role, ["age", "gender"])
    return joined.groupBy("age", "gender").agg(
        F.count(F.lit(1)).alias("users"), F.avg("ctr").alias("mean_ctr")
    )


# ---------------------------------------------------------------- summary


def experiment_summary(users: DataFrame, replicates: int = 2000, seed: int = 42, buckets: int = 50) -> DataFrame:
    """Six two-sided p-values per experiment, rounded to 4 decimals.

    ``bootstrap_t`` is the t-test on bootstrap replicates, kept for comparison;
    its p-value shrinks with the number of replicates whatever the data, so the
    bootstrap interval from :func:`bootstrap_compare` is the one to read.
    """
    welch = welch_ctr_test(users).select("experiment", F.lit("welch").alias("test"), "p_value")
    mw = mann_whitney_ctr_test(users).select("experiment", F.lit("mann_whitney").alias("test"), "p_value")
    smooth = welch_ctr_test(smoothed_ctr(users), "smoothed_ctr").select(
        "experiment", F.lit("smoothed_welch").alias("test"), "p_value"
    )
    boot = bootstrap_compare(poisson_bootstrap(users, replicates, seed)).select(
        "experiment", F.lit("bootstrap_t").alias("test"), "p_value"
    )
    bucket = two_tests(bucket_ctr(users, buckets), "bucket_ctr").select(
        "experiment", F.concat(F.lit("bucket_"), F.col("test")).alias("test"), "p_value"
    )
    out = welch.unionByName(mw).unionByName(smooth).unionByName(boot).unionByName(bucket)
    return out.withColumn("p_value", F.round(F.col("p_value"), 4))
