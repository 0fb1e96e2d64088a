"""Event streams from a landing folder of Parquet files.

Files are picked up oldest first, all that are there or ``files_per_trigger`` at a time, and
conformed to the declared schema exactly as batch reads are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, conform


def read_event_stream(
    spark: SparkSession,
    path: str,
    kind: str,
    files_per_trigger: int | None = None,
    receiver_spelling: str = "reciever_id",
) -> DataFrame:
    """A streaming frame of ``kind`` ``'feed'`` or ``'messages'`` events landing under ``path``."""
    if kind == "feed":
        schema = FEED_SCHEMA
    elif kind == "messages":
        schema = T.StructType(
            [T.StructField(receiver_spelling, f.dataType) if f.name == "receiver_id" else f for f in MESSAGE_SCHEMA]
        )
    else:
        raise ValueError(f"unknown event kind {kind!r}; use 'feed' or 'messages'")
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(path)
    if receiver_spelling in raw.columns and receiver_spelling != "receiver_id":
        raw = raw.withColumnRenamed(receiver_spelling, "receiver_id")
    return conform(raw, FEED_SCHEMA if kind == "feed" else MESSAGE_SCHEMA)
