"""Operators Spark lacks as one built-in, composed from DataFrame operations."""

from pulseboard.operators.detector import score_series, with_previous
from pulseboard.operators.distribution import box_stats, histogram
from pulseboard.operators.sizing import broadcast_if_small

__all__ = [
    "box_stats",
    "broadcast_if_small",
    "histogram",
    "score_series",
    "with_previous",
]
