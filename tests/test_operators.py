"""Operators against golden values and brute-force computations on small built frames."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.operators.detector import score_series
from pulseboard.operators.distribution import box_stats, histogram

A = [1, 2, 3, 4, 5]
B = [2, 4, 6, 8, 10]


def two_groups(spark, a, b, key="k"):
    rows = [(key, "a", float(v)) for v in a] + [(key, "b", float(v)) for v in b]
    return spark.createDataFrame(rows, "k string, g string, v double")


def brute_u(a, b):
    return sum(sum(1.0 for y in b if y < x) + 0.5 * sum(1.0 for y in b if y == x) for x in a)


def test_box_stats_match_numpy(spark):
    vals = [0.0, 0.1, 0.12, 0.15, 0.2, 0.21, 0.22, 0.3, 0.9, 1.5]
    r = box_stats(spark.createDataFrame([("k", v) for v in vals], "k string, v double"), ["k"], "v").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    assert r.whisker_low == min(v for v in vals if v >= lo)
    assert r.whisker_high == max(v for v in vals if v <= hi)
    assert r.outliers == sum(1 for v in vals if v < lo or v > hi)


def test_histogram_puts_maximum_in_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([("e", 1, 0.0), ("e", 1, 1.0), ("e", 2, 0.5), ("e", 2, 0.5)], "k string, g int, v double")
    rows = histogram(df, ["k"], "g", "v", bins=4).collect()
    assert len(rows) == 8
    counts = {(r.g, r.bin): r.users for r in rows}
    assert counts[(1, 0)] == 1 and counts[(1, 3)] == 1 and counts[(2, 2)] == 2 and counts[(2, 1)] == 0
    assert {r.group_mean for r in rows if r.g == 2} == {0.5}


def test_histogram_single_value_goes_to_bin_zero(spark):
    df = spark.createDataFrame([("e", 1, 0.3), ("e", 1, 0.3)], "k string, g int, v double")
    counts = {r.bin: r.users for r in histogram(df, ["k"], "g", "v", bins=3).collect()}
    assert counts == {0: 2, 1: 0, 2: 0}


SERIES = [10, 12, 11, 13, 12, 14, 13, 12, 40, 13, 12, 11]


def scored(spark, values, mode):
    rows = [("s", "m", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "service string, metric string, t15 int, value long")
    return {r.t15: r for r in score_series(df, mode=mode).collect()}


@pytest.mark.parametrize("mode", ["centered", "live"])
def test_detector_golden_series(spark, mode):
    s = scored(spark, SERIES, mode)
    assert [i for i, r in s.items() if r.is_alert] == [8]
    assert s[3].q25 is None and s[3].low is None
    assert (s[7].q25, s[7].q75) == (11.5, 13.0)
    assert (s[8].q25, s[8].q75) == (12.0, 13.0)
    assert s[9].diff == pytest.approx(67.5)
    if mode == "centered":
        assert s[4].low == pytest.approx(7.75) and s[4].up == pytest.approx(16.75)
        assert (s[7].low, s[7].up) == pytest.approx((8.875, 16.375))
        assert (s[8].low, s[8].up) == pytest.approx((8.75, 16.55))
        assert (s[11].low, s[11].up) == pytest.approx((9.0, 16.5))
    else:
        assert s[4].low is None
        assert (s[7].low, s[7].up) == pytest.approx((7.75, 16.75))
        assert (s[8].low, s[8].up) == pytest.approx((8.625, 16.125))
        assert (s[9].low, s[9].up) == pytest.approx((8.5, 16.5))


def test_detector_edge_rules(spark):
    # 0 to 0 is no jump; 0 to 5 is an infinite one; exactly 25% is not over 25%.
    s = scored(spark, [0, 0, 5, 4, 5], "live")
    assert s[0].diff is None and s[1].diff is None and math.isinf(s[2].diff)
    assert s[4].diff == pytest.approx(25.0) and not s[4].is_alert
    flat = scored(spark, [7] * 12, "centered")
    assert not any(r.is_alert for r in flat.values())
