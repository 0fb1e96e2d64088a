"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each works on everything the one before kept, and its result is
written as Parquet and read again, so a failed run costs one stage.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.bpe import vocabulary_path
from pulseboard.llm.line_dedup import drop_repeated_lines
from pulseboard.llm.near_dedup import near_duplicates
from pulseboard.llm.packing import pack_documents
from pulseboard.llm.private_data import redact_private_data
from pulseboard.llm.queries import table
from pulseboard.llm.storage import stored
from pulseboard.llm.toxicity import fit_toxicity, score_toxicity

MAX_TOXICITY = 0.5


def _with_text(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The same columns, with ``n_chars`` following the changed text."""
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("toxicity") < MAX_TOXICITY).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of runs of lines; documents left without text go."""
    left = drop_repeated_lines(docs).filter((F.col("n_removed") < F.col("n_lines")) | F.col("text").isNull())
    return _with_text(left.select("row.*", F.col("text").alias("_text")).withColumn("text", F.col("_text")), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each document."""
    classes = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_id")).distinct()
    named = docs.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return named.join(classes, F.col("doc_id") == F.col("_id"), "left_semi").unionByName(docs.filter(F.col("doc_id").isNull()))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(redact_private_data(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all tokens out in sequences for training."""
    return pack_documents(docs, vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("lines", drop_lines),
    ("near copies", drop_near_copies),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
