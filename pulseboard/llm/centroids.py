"""Cluster embeddings around centroids (Lloyd's algorithm) in exact integers, wholly in Spark expressions.

Components become integers once, so sums and distances are exact and any partitioning gives the same
clusters.  Each round holds the vectors against literal centroid arrays: ``zip_with`` and ``aggregate`` give
the distances, ``array_min`` over (distance, number) picks the nearest, and column sums per cluster move the
centroids.  Only these sums, one row per cluster, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.storage import stored

SIZE = 64
SCALE = 1024


def _literal(numbers: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{x}L' for x in numbers)})")


def _distance(vector: Column, centroid: list[int]) -> Column:
    """Squared Euclidean distance."""
    squares = F.zip_with(vector, _literal(centroid), lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)


def _nearest(centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the nearest centroid; of equally near ones the first."""
    each = [F.struct(_distance(F.col("v"), c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return F.array_min(F.array(*each))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = SIZE, scale: int = SCALE, seed: int = 3
) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are null, have another number of
    components than ``size``, or a null or non-finite one, are left out; without any others there are no rows.
    The centroids start as the vectors whose ids have the smallest hash (those without an id last), fewer if there are
    fewer vectors.  Repeated rows weigh as often as they occur.  A centroid without vectors stays where it is.
    Components are multiplied by ``scale`` and rounded down; from some 10^5 on their distances
    exceed 64 bits, which is an error.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared, in scaled units), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all vectors) and ``centroid``.
    """
    infinite = F.lit(float("inf"))
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = (F.size("embedding") == size) & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rows = stored(
        vectors.filter(F.coalesce(sound, F.lit(False))).select(
            "vec_id", F.transform(wide, lambda x: F.floor(x * scale).cast("bigint")).alias("v")
        ),
        "cluster_vectors",
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = [r["v"] for r in rows.orderBy(draw.asc_nulls_last(), "v").select("v").limit(clusters).collect()]
    if not centroids:
        nothing = "vec_id, 0 AS cluster, 0L AS distance, 0L AS cluster_inertia, 0L AS inertia, v AS centroid"
        return rows.selectExpr(*nothing.split(", "))

    components = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)]
    for _ in range(rounds):
        sums = rows.withColumn("cluster", _nearest(centroids)["cluster"]).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *components)
        for moved in sums.collect():  # one row per cluster
            centroids[moved["cluster"]] = [moved[f"s{i}"] // moved["n"] for i in range(size)]

    assigned = stored(rows.select("vec_id", _nearest(centroids).alias("_n")).select("vec_id", "_n.cluster", "_n.distance"), "clusters")
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    of_cluster = _literal([inertia.get(i, 0) for i in range(len(centroids))])
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.array(*map(_literal, centroids))[F.col("cluster")].alias("centroid"),
    )
