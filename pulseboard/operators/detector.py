"""Anomaly scoring of ordered time series with window functions.

For row ``t`` of a series ``x`` ordered by bucket:

* ``q25, q75``: linearly interpolated quartiles of the previous ``n`` rows,
  null unless all ``n`` exist;
* ``raw_low = q25 - a * (q75 - q25)``, ``raw_up = q75 + a * (q75 - q25)``;
* ``low, up``: mean of the non-null raw bounds over rows ``t-3 .. t+3``
  (``centered``, as the alert chart draws it) or ``t-3 .. t`` (``live``, so a
  verdict never changes once made);
* ``is_out = x < low or x > up``, false when the band is null;
* ``diff = |x - x[t-1]| * 100 / x[t-1]``, infinite for a move from 0 and null
  for 0 to 0;
* ``is_alert = is_out and diff > min_change``.

All series are partitioned by their keys, so the number of window partitions is
the number of series and each holds one row per bucket: its size grows with the
time span, never with the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_COLUMNS = ["q25", "q75", "low", "up", "is_out", "diff", "is_alert"]


def _sorted_quantile(arr: Column, n: int, q: float) -> Column:
    pos = (n - 1) * q
    lo = int(pos)
    frac = pos - lo
    first = F.element_at(arr, lo + 1).cast("double")
    if frac == 0:
        return first
    second = F.element_at(arr, lo + 2).cast("double")
    return first + F.lit(frac) * (second - first)


def score_series(
    series: DataFrame,
    keys: Sequence[str] = ("service", "metric"),
    order: str = "t15",
    value: str = "value",
    a: float = 2.5,
    n: int = 7,
    min_change: float = 25.0,
    mode: str = "centered",
) -> DataFrame:
    """Add ``q25, q75, low, up, is_out, diff, is_alert`` to each series row."""
    if mode == "centered":
        band_frame = (-(n // 2), (n - 1) // 2)
    elif mode == "live":
        band_frame = (-(n // 2), 0)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'centered' or 'live'")
    w = Window.partitionBy(*keys).orderBy(order)
    history = F.array_sort(F.collect_list(F.col(value)).over(w.rowsBetween(-n, -1)))
    x = F.col(value).cast("double")
    full = F.size(F.col("_hist")) == n
    scored = (
        series.withColumn("_hist", history)
        .withColumn("q25", F.when(full, _sorted_quantile(F.col("_hist"), n, 0.25)))
        .withColumn("q75", F.when(full, _sorted_quantile(F.col("_hist"), n, 0.75)))
        .withColumn("_iqr", F.col("q75") - F.col("q25"))
        .withColumn("_raw_low", F.col("q25") - F.lit(a) * F.col("_iqr"))
        .withColumn("_raw_up", F.col("q75") + F.lit(a) * F.col("_iqr"))
        .withColumn("low", F.avg("_raw_low").over(w.rowsBetween(*band_frame)))
        .withColumn("up", F.avg("_raw_up").over(w.rowsBetween(*band_frame)))
        .withColumn("_prev", F.lag(F.col(value)).over(w).cast("double"))
    )
    diff = (
        F.when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("_prev") == 0, F.when(x == 0, F.lit(None).cast("double")).otherwise(F.lit(float("inf"))))
        .otherwise(F.abs(x - F.col("_prev")) * 100.0 / F.col("_prev"))
    )
    is_out = F.coalesce((x < F.col("low")) | (x > F.col("up")), F.lit(False))
    return (
        scored.withColumn("is_out", is_out)
        .withColumn("diff", diff)
        .withColumn("is_alert", F.col("is_out") & F.coalesce(F.col("diff") > min_change, F.lit(False)))
        .drop("_hist", "_iqr", "_raw_low", "_raw_up", "_prev")
    )


def with_previous(scored: DataFrame, keys: Sequence[str] = ("service", "metric"), order: str = "t15",
                  value: str = "value") -> DataFrame:
    """Add ``previous`` (the prior row's value) and ``change = (value - previous) / previous``."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(F.col(value)).over(w)
    return scored.withColumn("previous", prev).withColumn(
        "change", F.try_divide((F.col(value) - F.col("previous")).cast("double"), F.col("previous").cast("double"))
    )


def with_last_flag(df: DataFrame, keys: Sequence[str] = ("service", "metric"), order: str = "t15") -> DataFrame:
    """Add ``is_last`` (the series' last row) and ``last_alert`` (whether that row alerts).

    A window per series, which holds one row per bucket, so no self-join
    re-reads the scored frame.
    """
    w = Window.partitionBy(*keys)
    is_last = F.col(order) == F.max(order).over(w)
    return df.withColumn("is_last", is_last).withColumn(
        "last_alert", F.coalesce(F.max(F.when(F.col("is_last"), F.col("is_alert"))).over(w), F.lit(False))
    )


def last_rows(df: DataFrame, keys: Sequence[str] = ("service", "metric"), order: str = "t15") -> DataFrame:
    """The last row of each series."""
    return with_last_flag(df, keys, order).filter("is_last").drop("is_last", "last_alert")
