"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct(F.col("a").alias("a"), F.col("b").alias("b")),
                                         F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _star(links: DataFrame, keep: str) -> DataFrame:
    """Tie every node of ``links`` (a, b) where ``keep`` holds to the least node around its a."""
    least = links.groupBy("a").agg(F.min("b").alias("least")) \
        .select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its least node.

    Alternates between tying each node's larger and smaller neighbours to the least node around it,
    which takes a number of rounds that grows with the logarithm of the nodes. No step gathers a
    component or the neighbours of a node in one place. Edges with a null end, repeated edges and
    loops do no harm.
    """
    edges = cut_lineage(edges.where("a != b").distinct())
    state = None
    while True:
        # Larger neighbours move to the least neighbour, then smaller ones and the node itself do.
        large = _star(_both_ways(edges), "b > a").where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _star(down, "true").unionByName(
            down.groupBy("a").agg(F.min("b").alias("b"))).where("a != b").distinct()
        edges = cut_lineage(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return roots.unionByName(roots.select(F.col("component").alias("node"), "component")).distinct()
