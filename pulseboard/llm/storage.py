"""Intermediate results kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulseboard.sources.sinks import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later uses, and retries after a lost executor, start from the files."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
