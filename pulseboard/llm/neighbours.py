"""Nearest neighbours by cosine as a join of matrix blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one task.  In a
task, unit vectors are rounded to 8-bit codes and multiplied tile by tile.  The lengths of
the rounding residues bound the error of each product, so only pairs that may still be
among a query's nearest are computed again from the original vectors in double
precision; heaps keep the best of each query.  The blocks' winners are ranked at the end.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.vectors import comparable, cosines, matrix, unit

NEAREST = 5
QUERY_BLOCK, CANDIDATE_BLOCK = 2000, 20_000
TILE = 4096


def _codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit rows, their scales, and the lengths of what rounding left out."""
    scale = np.abs(rows).max(axis=1) / 127
    codes = np.rint(rows / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((rows - codes * scale[:, None]) ** 2).sum(axis=1))


def _nearest(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest candidates of each query; ties go to the smaller id."""
    schema = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    if not len(queries) or not len(candidates):
        return pd.DataFrame({c: pd.Series(dtype=t) for c, t in schema.items()})
    q_ids, c_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    q_rows, c_rows = matrix(queries["embedding"]), matrix(candidates["embedding"])
    (q_codes, q_scale, q_rest), (c_codes, c_scale, c_rest) = _codes(unit(q_rows)), _codes(unit(c_rows))
    heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids]
    floor = np.full(len(q_ids), -np.inf)  # a score that k candidates are known to reach
    exact_products = q_codes.astype(np.float32)  # integers below 2**24, so single precision is exact
    for at in range(0, len(c_ids), TILE):
        part = slice(at, at + TILE)
        near = (exact_products @ c_codes[part].astype(np.float32).T) * q_scale[:, None] * c_scale[part]
        error = q_rest[:, None] + c_rest[part] * (1 + q_rest[:, None]) + 1e-6
        near[q_ids[:, None] == c_ids[part]] = -np.inf
        if near.shape[1] > k:
            floor = np.maximum(floor, np.partition(near - error, -k, axis=1)[:, -k])
        a, b = np.nonzero((near + error >= floor[:, None]) & np.isfinite(near))
        scores = np.concatenate([cosines(q_rows[a[i : i + 50_000]], c_rows[at + b[i : i + 50_000]]) for i in range(0, len(a), 50_000)] or [[]])
        for query, score, vec_id in zip(a.tolist(), scores.tolist(), c_ids[at + b].tolist()):
            heap = heaps[query]
            if len(heap) < k:
                heappush(heap, (score, -vec_id))
            elif (score, -vec_id) > heap[0]:
                heappushpop(heap, (score, -vec_id))
        floor = np.maximum(floor, [heap[0][0] - 1e-12 if len(heap) == k else -np.inf for heap in heaps])
    found = [(query, -vec_id, score) for query, heap in zip(q_ids.tolist(), heaps) for score, vec_id in heap]
    return pd.DataFrame(found, columns=list(schema)).astype(schema)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of every row with ``is_query``.

    Only vectors of equal length are compared.  Vectors that are null, zero or have missing or
    non-finite parts take no part, as query or candidate, nor do rows without an id.  Rows that repeat an id are
    one vector, the smallest of theirs; other columns are ignored.
    """
    rows = embeddings.filter(F.col("vec_id").isNotNull() & comparable(F.col("embedding"))).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks")).withColumn("size", F.size("embedding"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    q_blocks, c_blocks = 1 + asking // QUERY_BLOCK, 1 + total // CANDIDATE_BLOCK

    def deal(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    queries = deal(rows.filter("asks"), "q", q_blocks, "c", c_blocks)
    candidates = deal(rows.withColumn("asks", F.lit(False)), "c", c_blocks, "q", q_blocks)
    found = (
        queries.unionByName(candidates)
        .groupBy("size", "q", "c")
        .applyInPandas(lambda both: _nearest(both[both["asks"]], both[~both["asks"]], k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
