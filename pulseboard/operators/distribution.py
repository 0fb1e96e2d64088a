"""Plotted summaries as tables: histograms and box-plot statistics.

Charts are drawn elsewhere; these operators compute exactly the numbers a chart
shows, distributed, so a dashboard only ever reads a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.ranking import cumulative_below, quantiles_from_ranked


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    group: str,
    value: str,
    bins: int = 50,
) -> DataFrame:
    """Equal-width histogram of ``value`` per key and group over a shared range.

    The range is the min and max over all groups of the key; the maximum falls
    in the last bin, and everything is in bin 0 when the range is empty.  Every
    bin gets a row (zero counts included), with the group's mean on each.
    Columns: keys, group, ``bin, bin_low, bin_high, users, group_mean``.
    """
    keys = list(keys)
    src = df.filter(F.col(value).isNotNull())
    rng = src.groupBy(*keys).agg(
        F.min(value).cast("double").alias("_lo"), F.max(value).cast("double").alias("_hi")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # Division can land a value on an edge in the bin beside it, so the guess is held against the edges themselves.
    x, guess = F.col(value).cast("double"), F.floor((F.col(value) - F.col("_lo")) / width)
    idx = (
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .when(F.col("_lo") + (guess + 1) * width <= x, guess + 1)
        .when(F.col("_lo") + guess * width > x, guess - 1)
        .otherwise(guess)
    )
    idx = F.least(idx, F.lit(bins - 1))
    counts = (
        src.join(rng, keys)
        .withColumn("bin", idx.cast("int"))
        .groupBy(*keys, group, "bin")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    groups = src.groupBy(*keys, group).agg(F.avg(F.col(value).cast("double")).alias("group_mean"))
    grid = groups.join(rng, keys).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (
        grid.join(counts, [*keys, group, "bin"], "left")
        .select(
            *keys,
            group,
            "bin",
            (F.col("_lo") + F.col("bin") * width).alias("bin_low"),
            (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_high"),
            F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
            "group_mean",
        )
    )


def box_stats(df: DataFrame, keys: Sequence[str], value: str, whisker: float = 1.5, ranges: int = 64) -> DataFrame:
    """Quartiles, whiskers and outlier count per key.

    Whiskers are the smallest and largest values within ``whisker`` times the
    interquartile range of the quartiles; outliers are the values beyond them.
    Everything is computed from counts per distinct value, so the input is
    read once.  Columns: keys, ``users, mean, q1, median, q3, whisker_low,
    whisker_high, outliers``.
    """
    keys = list(keys) or ["_all_rows"]
    src = df.filter(F.col(value).isNotNull())
    if "_all_rows" in keys:
        src = src.withColumn("_all_rows", F.lit(0))
    counts = src.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = cumulative_below(counts, keys, value, ["cnt"], ranges)
    quart = quantiles_from_ranked(ranked, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(whisker) * iqr
    hi_fence = F.col("q3") + F.lit(whisker) * iqr
    v = F.col(value).cast("double")
    out = ranked.join(quart, keys).groupBy(*keys).agg(
        F.first("n").alias("users"),
        F.first("mean").alias("mean"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("cnt"))), F.lit(0)).alias("outliers"),
    )
    return out.drop("_all_rows")
