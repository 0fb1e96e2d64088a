"""Connected components of links held in a DataFrame.

Alternates two steps until nothing changes: every node hands its larger neighbours to
its smallest one, then every node joins its smaller neighbours to the smallest.  Each
component ends as a star around its smallest id.  Rounds grow with the logarithm of
the longest chain; every round is checkpointed, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.sinks import shared_dir

def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges`` has each link once as (node, other)."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))) if larger else (
        edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = both.join(smallest, "node").withColumn("lowest", F.least("node", "lowest"))
    if larger:
        moved = joined.filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("lowest").alias("other")).unionByName(
            smallest.select("node", F.col("lowest").alias("other"))
        )
    return moved.filter(F.col("node") != F.col("other")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node that has a link; the id is the smallest reachable node.

    ``edges`` has two columns of comparable ids in any direction; self links and repeats
    are ignored, and no links give no rows.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    links = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).filter(F.col("node") != F.col("other")).distinct()
    state = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return links.select("node", F.col("other").alias("component_id"))
        state = tuple(row)
