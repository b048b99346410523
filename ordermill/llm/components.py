"""Connected components of a large undirected graph, by alternating star contraction.

Each round points every node at the smallest node among its neighbours: first
the larger neighbours (large star), then the smaller ones (small star). The
edge list never grows and turns into one star per component after a number of
rounds that is logarithmic in practice. Only an edge count and a checksum reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Columns ``node``, ``component``: the smallest node reachable from each node that has an edge.

    Loops, repeated edges and edges with a null end are ignored. Nodes without
    an edge to another node are not listed.
    """
    a, b = F.col(left), F.col(right)
    stars = checkpointed(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    )
    before = _checksum(stars)
    while before[0]:
        stars = checkpointed(_small_star(_large_star(stars)))
        after = _checksum(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(roots)


def _checksum(stars: DataFrame) -> tuple[int, int]:
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def _large_star(stars: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest node near it."""
    both = stars.select("node", F.col("component").alias("near")).unionByName(
        stars.select(F.col("component").alias("node"), F.col("node").alias("near"))
    )
    # Kept in a checkpoint of its own: a join with a plain table can be split when one node has very many edges.
    least = checkpointed(both.groupBy("node").agg(F.min("near").alias("smallest")))
    return (
        both.join(least, "node")
        .where(F.col("near") > F.col("node"))
        .select(F.col("near").alias("node"), F.least("smallest", "node").alias("component"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = links.join(least, "node").where(F.col("component") != F.col("smallest"))
    return (
        moved.select(F.col("component").alias("node"), F.col("smallest").alias("component"))
        .unionByName(least.select("node", F.col("smallest").alias("component")))
        .distinct()
    )
