"""Size-checked broadcasting.

A side is broadcast only after counting it against a bound; beyond the bound
the join is left to Catalyst and adaptive execution (a shuffle join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_expansion(df: DataFrame, factor: int, rows_per_task: int = 2_000_000, waves: int = 8) -> DataFrame:
    """Spread ``df`` over enough partitions before each row is expanded ``factor`` times.

    Adaptive execution sizes partitions by the bytes before an ``explode``, so a
    small per-user table can end up in one partition and its replicate
    expansion in one task.  Rows are counted and spread so that a task makes about
    ``rows_per_task`` rows, in at least one and at most ``waves`` tasks per core of the
    cluster: expanded rows are aggregated as they are made, so larger tasks need no more
    memory, while more tasks would each shuffle their own partial results.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = -(-df.count() * factor // rows_per_task)
    return df.repartition(min(max(cores, wanted), waves * cores))
