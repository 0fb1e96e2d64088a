"""Golden values for hashes, draws, rounding and tail probabilities."""

import math

import pytest
from pyspark.sql import functions as F

from pulseboard.functions import columns as C


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_xxh64_matches_standard_seed_zero_vectors(spark):
    row = one(
        spark,
        F.hex(C.xxh64(F.lit(""))).alias("e"),
        F.hex(C.xxh64(F.lit("a"))).alias("a"),
        F.hex(C.xxh64(F.lit("abc"))).alias("abc"),
    )
    assert (row.e, row.a, row.abc) == ("EF46DB3751D8E999", "D24EC4F1A98C6E5B", "44BC2CF5AD770999")


def test_salted_groups_use_unsigned_remainder(spark):
    rows = spark.range(1, 6).select("id", C.hash_group("id", "my_salt", 5).alias("g")).orderBy("id").collect()
    assert [r.g for r in rows] == [2, 0, 2, 2, 4]


def test_unsigned_mod_of_negative_hash(spark):
    # -1 read as unsigned is 2^64 - 1.
    row = one(spark, C.unsigned_mod(F.lit(-1).cast("long"), 7).alias("m"))
    assert row.m == (2**64 - 1) % 7


def test_md5_uniform_draw(spark):
    row = one(spark, F.conv(F.substring(F.md5(F.lit("1my_salt")), 1, 15), 16, 10).cast("long").alias("n"),
              C.md5_uniform(F.lit("1my_salt")).alias("u"))
    assert row.n == 169858092525701836
    assert row.u == pytest.approx(169858092525701836 / 2**60)


def test_draw_text_format(spark):
    row = one(spark, C.draw_text(42, F.lit(7), F.lit(2), F.lit(1001).cast("long")).alias("s"))
    assert row.s == "42:7:2:1001"


@pytest.mark.parametrize(
    "u, weight", [(0.0, 0), (0.3678794411, 0), (0.3678794412, 1), (0.5, 1), (0.75, 2), (0.99, 4), (0.99999999, 10)]
)
def test_poisson_weight_thresholds(spark, u, weight):
    assert one(spark, C.poisson1_weight(F.lit(u)).alias("w")).w == weight


def test_round_even_on_binary_doubles(spark):
    # 0.575 is stored just below the half, so it rounds down, as in NumPy.
    row = one(spark, C.round_even(F.lit(0.575).cast("double"), 2).alias("a"),
              C.round_even(F.lit(0.125).cast("double"), 2).alias("b"),
              C.round_even(F.lit(2.5).cast("double"), 0).alias("c"))
    assert (row.a, row.b, row.c) == (0.57, 0.12, 2.0)


def test_ratio_is_null_on_zero(spark):
    row = one(spark, C.ratio(F.lit(3), F.lit(0)).alias("r"), C.ratio(F.lit(3), F.lit(4)).alias("q"))
    assert row.r is None and row.q == 0.75


def test_bucket_start_and_gender_label(spark):
    row = one(
        spark,
        C.bucket_start(F.lit("2026-03-02 10:29:59.999999").cast("timestamp")).alias("b"),
        C.gender_label(F.lit(0)).alias("m"),
        C.gender_label(F.lit(2)).alias("f"),
        C.gender_label(F.lit(None).cast("int")).alias("n"),
        C.period_start(F.lit("2026-03-08 23:00:00").cast("timestamp"), "week").alias("w"),
    )
    assert str(row.b) == "2026-03-02 10:15:00"
    assert (row.m, row.f, row.n) == ("male", "female", None)
    assert str(row.w) == "2026-03-02"
