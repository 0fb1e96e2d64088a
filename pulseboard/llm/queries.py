"""The operators applied to a folder of tables: one function of (spark, data_dir) each.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding, label), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url, html) as Parquet.  The operators return texts,
ids and spans; these queries derive counts and digests from them, which are small enough
to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.bpe import encode_texts, vocabulary_path
from pulseboard.llm.centroids import cluster_vectors
from pulseboard.llm.line_dedup import drop_repeated_lines
from pulseboard.llm.near_dedup import near_duplicates
from pulseboard.llm.neighbours import nearest_vectors
from pulseboard.llm.packing import pack_documents
from pulseboard.llm.passage_dedup import drop_repeated_passages
from pulseboard.llm.private_data import KINDS, find_private_data
from pulseboard.llm.suffix_dedup import drop_repeated_strings
from pulseboard.llm.toxicity import fit_toxicity, score_toxicity
from pulseboard.llm.vector_dedup import near_vectors
from pulseboard.llm.warc import capture_history, write_archives
from pulseboard.sources.sinks import fresh_work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sha256(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of three or more lines, or fifty or more words, that an earlier place already has."""
    left = drop_repeated_lines(table(spark, data_dir, "documents"))
    return left.select("row.doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that 13-word passages of earlier documents already have, and a digest of the rest."""
    left = drop_repeated_passages(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", sha256(F.col("kept_text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose word pairs overlap by 80 % or more."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=2)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that repeated strings of 400 bytes cover, and a digest of the rest."""
    left = drop_repeated_strings(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in all texts: counts and a digest of plain finds, and all finds as text."""
    found = find_private_data(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["plain"])
    counts = [number(plain, kind) for kind in KINDS]
    return found.select("doc_id", *counts, sha256(listed(plain)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all texts; a fifth of the documents, by a checksum of their id, is never learnt from."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(documents.select("doc_id", "text"), fit_toxicity(documents, table(spark, data_dir, "labels"), ~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 2048."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary_path())


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of equally labelled embeddings with a cosine of 0.98 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of each embedding whose id is divisible by 50."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all texts, with digests of the ids and of the decoded texts."""
    encoded = encode_texts(table(spark, data_dir, "documents"), vocabulary_path())
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return encoded.select(
        "doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256")
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, with a digest of each vector's centroid."""
    found = cluster_vectors(table(spark, data_dir, "embeddings"))
    digest = sha256(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: size and digest of each payload, and which page stores it."""
    path = fresh_work_path(spark, "warc")
    write_archives(table(spark, data_dir, "pages"), path)
    return capture_history(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
