"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000

# Spark's xxhash64 hashes each argument with the previous result as seed,
# starting from 42.  Hashing this long first with seed 42 yields 0, so the
# following argument is hashed with the standard seed 0.
XXH64_SEED_ZERO_PREFIX = -365884300664092260

# Poisson(1) cumulative probabilities P(X <= 0) .. P(X <= 9): a uniform draw u
# gives the weight "number of thresholds <= u".
POISSON1_THRESHOLDS = (
    0.3678794412,
    0.7357588823,
    0.9196986029,
    0.9810118431,
    0.9963401532,
    0.9994058152,
    0.9999167589,
    0.9999897508,
    0.9999988748,
    0.9999998886,
)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(time, minutes: int = 15) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` since the epoch (UTC)."""
    micros = F.unix_micros(col(time))
    step = F.lit(minutes * MICROS_PER_MINUTE)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def hour_minute(time) -> Column:
    return F.date_format(col(time), "HH:mm")


def period_start(time, grain: str) -> Column:
    """Start date of the UTC day, Monday-start week or month holding ``time``."""
    t = col(time)
    if grain == "day":
        return F.to_date(t)
    if grain == "week":
        return F.to_date(F.date_trunc("week", t))
    if grain == "month":
        return F.to_date(F.date_trunc("month", t))
    raise ValueError(f"unknown grain {grain!r}; use 'day', 'week' or 'month'")


def gender_label(code) -> Column:
    """Code 0 is 'male', any other code 'female'; null stays null."""
    c = col(code)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == 0, "male").otherwise("female")


def ratio(num, den) -> Column:
    """Float division that is null, not infinite, for a zero or null divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_even(x, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, on the binary double value."""
    scale = float(10**digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def count_where(cond: Column) -> Column:
    return F.count_if(cond)


def xxh64(*cols) -> Column:
    """Standard XXH64 with seed 0 of the given value (signed 64-bit result).

    Strings hash their UTF-8 bytes; longs hash their 8 little-endian bytes.
    """
    return F.xxhash64(F.lit(XXH64_SEED_ZERO_PREFIX), *[col(c) for c in cols])


def unsigned_mod(h, n: int) -> Column:
    """``h`` read as an unsigned 64-bit integer, modulo ``n``."""
    h = col(h)
    wrap = (2**64) % n
    return F.pmod(F.pmod(h, F.lit(n)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(n))


def salted_key(user_id, salt: str) -> Column:
    return F.concat(col(user_id).cast("string"), F.lit(salt))


def hash_group(user_id, salt: str, n: int) -> Column:
    """Salted-hash experiment group: unsigned XXH64 of ``"<id><salt>"`` mod ``n``."""
    return unsigned_mod(xxh64(salted_key(user_id, salt)), n).cast("int")


def hash_bucket(user_id, n: int) -> Column:
    """Unsalted bucket: unsigned XXH64 of the id's 8 little-endian bytes mod ``n``."""
    return unsigned_mod(xxh64(col(user_id).cast("long")), n).cast("int")


def md5_uniform(text) -> Column:
    """A uniform draw in [0, 1): the first 15 hex digits of md5(text) over 2^60."""
    digits = F.substring(F.md5(col(text)), 1, 15)
    return F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(float(2**60))


def draw_text(seed, replicate, group, user_id) -> Column:
    """The text hashed for resampling draws: ``'seed:replicate:group:user_id'``."""
    return F.concat_ws(
        ":",
        F.lit(str(seed)),
        col(replicate).cast("string"),
        col(group).cast("string"),
        col(user_id).cast("string"),
    )


def poisson1_weight(u) -> Column:
    """Poisson(1) weight of a uniform draw by inverse CDF lookup."""
    u = col(u)
    total = F.lit(0)
    for t in POISSON1_THRESHOLDS:
        total = total + F.when(u >= F.lit(t), 1).otherwise(0)
    return total


def signed_percent(x, digits: int = 2) -> Column:
    """``+1.25%`` / ``-3.00%``; null becomes ``n/a``."""
    v = round_even(col(x) * 100.0, digits)
    body = F.format_string(f"%+.{digits}f%%", v)
    return F.coalesce(body, F.lit("n/a"))


def fixed(x, digits: int) -> Column:
    return F.coalesce(F.format_string(f"%.{digits}f", round_even(col(x), digits)), F.lit("n/a"))


def integer_text(x) -> Column:
    return F.coalesce(F.format_string("%d", col(x).cast("long")), F.lit("n/a"))
