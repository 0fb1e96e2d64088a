"""Sinks: the partitioned report tables, the message outbox and work folders.

Report tables are Parquet folders partitioned by date.  Writers replace only
the partitions present in the frame (dynamic partition overwrite), so a rerun
of a day leaves exactly one copy and other days stay untouched.

The outbox replaces chat delivery: each report or alert message is one row,
keyed by ``(kind, service, metric, period)``.  A message is appended only if
its key is not already stored, so reruns and replays never send twice.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period", T.TimestampType()),
        T.StructField("message", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
OUTBOX_KEY = ["kind", "service", "metric", "period"]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Work tables, stream checkpoints and lineage cuts all live below it, never in
    a machine-local temporary folder.  Only a local session without that setting gets a
    new temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
        sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="run-"))
        path = path or sc.getCheckpointDir()
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "pulseboard", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work area for one run."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: str) -> None:
    """Create an empty partitioned Parquet table at ``path`` if none exists."""
    if path_exists(spark, path):
        return
    (
        spark.createDataFrame([], schema)
        .write.mode("ignore")
        .partitionBy(partition_by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df``, replacing only the partitions of the ``partition_by`` columns it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days(rows: DataFrame, path: str, day_column: str, first: dt.date, last: dt.date) -> None:
    """Write ``rows`` as the table's days ``first`` to ``last``; a stored day without new rows is left empty.

    ``rows`` are few (a report's), and are stored once because they are read twice.
    """
    spark = rows.sparkSession
    rows = rows.checkpoint(eager=True)
    replace_partitions(rows, path, day_column)
    filled = {r[0] for r in rows.select(day_column).distinct().collect()}
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        folder = f"{path.rstrip('/')}/{day_column}={day}"
        if day not in filled and path_exists(spark, folder):
            rows.limit(0).drop(day_column).write.mode("overwrite").parquet(folder)


def replace_loads(rows: DataFrame, path: str, group: str, load: str, loaded: Sequence) -> None:
    """Write ``rows``, partitioned by ``group`` and ``load``, in place of all that is stored of the ``loaded`` values.

    Overwriting alone would keep a stored group of a load that has no rows in it any more; those are emptied.
    """
    spark = rows.sparkSession
    stale = []
    if path_exists(spark, path):
        stored = spark.read.parquet(path).filter(F.col(load).isin(list(loaded))).select(group, load).distinct()
        stale = stored.exceptAll(rows.select(group, load).distinct()).collect()  # a few partitions at most
    replace_partitions(rows.hint("rebalance", group, load), path, group, load)
    for part in stale:
        folder = f"{path.rstrip('/')}/{group}={part[group]}/{load}={part[load]}"
        rows.limit(0).drop(group, load).write.mode("overwrite").parquet(folder)


def append_outbox(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Append messages whose key is not yet in the outbox; return what was added.

    ``messages`` needs the key columns and ``message``.  The outbox is tiny
    compared to the events (one row per report or alert), so the anti join is
    cheap; keys are deduplicated inside the batch too.
    """
    ensure_table(spark, path, OUTBOX_SCHEMA, "kind")
    rows = messages.select(
        *[F.col(c).cast(OUTBOX_SCHEMA[c].dataType).alias(c) for c in OUTBOX_KEY + ["message"]],
        F.current_timestamp().alias("created_at"),
    ).dropDuplicates(OUTBOX_KEY)
    existing = spark.read.schema(OUTBOX_SCHEMA).parquet(path).select(*OUTBOX_KEY)
    fresh = rows.join(existing, [rows[c].eqNullSafe(existing[c]) for c in OUTBOX_KEY], "left_anti")
    # Materialize before appending: re-evaluating the anti join after the write
    # would see the new rows and return nothing.
    fresh = fresh.checkpoint(eager=True)
    fresh.select(*OUTBOX_SCHEMA.fieldNames()).write.mode("append").partitionBy("kind").parquet(path)
    return fresh


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path)
