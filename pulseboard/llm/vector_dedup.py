"""Near-duplicate embeddings by an exact range join in a metric space.

On unit vectors a cosine threshold is a distance r.  Pivots cut the vectors of a label into cells: a
vector lives in the cell of its nearest pivot.  If x is nearest to p, y to q, and y lies within r of x, then
x(p - q) = y(p - q) + (x - y)(p - q) <= r |p - q|, as y(p - q) <= 0.  So x is also sent to the cells q that
satisfy this, and every cell joins on its own.  All neighbours of a vector are then found in its own cell.

The largest labels have pivots of their own, up to a fixed number; any other label is one cell.

Equal vectors are joined into one row with their number first.  Cells with many vectors are
cut into blocks that meet pairwise.  Tasks return the number of links of each vector
and a spanning forest of the links they found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.components import components
from pulseboard.llm.storage import stored
from pulseboard.llm.vectors import comparable, matrix, unit

MIN_COSINE = 0.98
MAX_PIVOTS = 128  # for one label
MAX_LABELS = 256  # that have pivots
VECTORS_PER_PIVOT = 2000
BLOCK = 8000
TILE = 1024
SLACK = 1e-7  # rounding near a boundary


def _forest(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Merge the labels (smallest index of each group) of 0..n-1 by the links a-b."""
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        for side in (a, b):
            np.minimum.at(labels, labels[side], low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _pivots(vectors: DataFrame, per_pivot: int) -> dict[tuple[int, int], np.ndarray]:
    """Unit vectors picked by a hash of their ids, for the largest labels; keys are (label, length)."""
    group = ["label", "size"]
    sized = vectors.withColumn("size", F.size("embedding"))
    large = sized.groupBy(*group).agg(F.count("*").alias("vectors")).filter(F.col("vectors") >= per_pivot)
    large = large.orderBy(F.desc("vectors"), *group).limit(MAX_LABELS)
    order = Window.partitionBy(*group).orderBy(F.xxhash64("vec_id"), "vec_id")
    ranked = sized.join(F.broadcast(large), group).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= MAX_PIVOTS)
    picked = ranked.filter(F.col("rank") <= 1 + F.col("vectors") / per_pivot).select(*group, "embedding").toPandas()
    return {key: unit(matrix(part["embedding"])) for key, part in picked.groupby(group)}


def near_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, vectors_per_pivot: int = VECTORS_PER_PIVOT, block: int = BLOCK
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors are compared only within one label and length.  Rows without a label, or whose
    vector is null, zero or has missing or non-finite parts, are linked with nothing.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    able = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & comparable(F.col("embedding"))
    distinct = stored(
        rows.filter(able).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    pivots = _pivots(distinct, vectors_per_pivot)
    radius = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(cell=0, home=True, size=batch["embedding"].str.len())
            cut = pd.MultiIndex.from_frame(batch[["label", "size"]]).isin(list(pivots)) if pivots else np.zeros(len(batch), dtype=bool)
            yield batch[~cut]
            for key, part in batch[cut].groupby(["label", "size"]):
                centres = pivots[key]
                apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
                closeness = unit(matrix(part["embedding"])) @ centres.T
                home = closeness.argmax(axis=1)
                lead = closeness[np.arange(len(part)), home][:, None] - closeness
                at, cell = np.nonzero(lead <= radius * apart[home] + SLACK)
                yield part.iloc[at].assign(cell=cell, home=cell == home[at])

    schema = "label int, embedding array<float>, vec_id long, copies long, cell int, home boolean, size int"
    placed = stored(distinct.select("label", "embedding", "vec_id", "copies").mapInPandas(place, schema), "vector_cells")
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = placed.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = dealt.filter("home").withColumn("asks", F.lit(True)).withColumnRenamed("own", "left").withColumn("right", every)
    asked = dealt.withColumn("asks", F.lit(False)).withColumnRenamed("own", "right").withColumn("left", every)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": [], "other": [], "links": []}, dtype="int64")
        right = right.sort_values("vec_id")
        ids, copies = right["vec_id"].to_numpy(), right["copies"].to_numpy()
        points, questions, asks = unit(matrix(right["embedding"])), unit(matrix(left["embedding"])), left["vec_id"].to_numpy()
        everyone = np.unique(np.r_[ids, asks])
        labels, links = np.arange(len(everyone)), np.zeros(len(left), dtype=np.int64)
        for i in range(0, len(left), TILE):
            for j in range(0, len(right), TILE):
                a, b = np.nonzero(questions[i : i + TILE] @ points[j : j + TILE].T >= min_cosine)
                a, b = a + i, b + j
                a, b = a[asks[a] != ids[b]], b[asks[a] != ids[b]]
                np.add.at(links, a, copies[b])
                if len(a):
                    labels = _forest(len(everyone), np.searchsorted(everyone, asks[a]), np.searchsorted(everyone, ids[b]), labels)
        tree = np.flatnonzero(labels != np.arange(len(everyone)))
        linked = pd.DataFrame({"vec_id": everyone[tree], "other": everyone[labels[tree]], "links": 0})
        return pd.concat([pd.DataFrame({"vec_id": asks, "other": asks, "links": links}), linked])

    key = [*cell, "left", "right"]
    found = stored(
        asking.unionByName(asked).groupBy(*key).applyInPandas(join, "vec_id long, other long, links long"), "vector_links"
    )
    groups = components(found.filter("vec_id != other").select("vec_id", "other"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            F.col("label").alias("_label"),
            F.col("embedding").alias("_embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    tagged = rows.withColumn("_able", able)
    same = F.col("_able") & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("component_id", "vec_id")
    return tagged.join(classes, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
