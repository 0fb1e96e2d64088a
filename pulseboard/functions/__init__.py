"""Column-level functions: time buckets, hashes, safe ratios, rounding and p-values."""

from pulseboard.functions.columns import (
    bucket_start,
    gender_label,
    hash_bucket,
    hash_group,
    md5_uniform,
    period_start,
    poisson1_weight,
    ratio,
    round_even,
    unsigned_mod,
    xxh64,
)

__all__ = [
    "bucket_start",
    "gender_label",
    "hash_bucket",
    "hash_group",
    "md5_uniform",
    "period_start",
    "poisson1_weight",
    "ratio",
    "round_even",
    "unsigned_mod",
    "xxh64",
]
