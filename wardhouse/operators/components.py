"""Connected components of large graphs by alternating star contraction.

Every round replaces the edges of a node by edges to the smallest node it knows of, first
among all neighbours (large star), then among the smaller ones (small star). The number
of rounds grows with the logarithm of the longest chain, and the loop ends when a round
changes nothing; there is no cap. Each round is a grouped minimum, combined map-side, and
a join that adaptive execution splits when one node has very many edges. Rounds are cut
with checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects u > v on every edge; edges may repeat."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def linked_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """edges: undirected links. Returns (node, component), component being the smallest
    node of its component. Nodes appear only if a link joins them to another node;
    links with a null end are ignored."""
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    stars = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    known = None
    while True:
        # Edges are distinct, so their number and the combined hash identify the set.
        state = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                                F.sum((F.xxhash64("v", "u") % 1_000_003))).first())
        if state == known or not state[0]:
            break
        known = state
        stars = _small_star(_large_star(stars)).checkpoint()
    lows = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        lows.select("node", F.col("node").alias("component")))


def connected_components(edges: DataFrame, node: str = "node", key: str = "link") -> DataFrame:
    """edges: (node, link) pairs; nodes that share a link key belong together. Returns
    (node, component) with component = the smallest node of its component; nodes appear
    only if they have an edge.

    The nodes of a key are linked to its smallest node, so a key shared by very many
    nodes costs one edge for each of them, not one for each pair."""
    edges = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where("n is not null and k is not null").distinct()
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    lows = edges.groupBy("k").agg(F.min("n").alias("low"))
    found = linked_components(edges.join(lows, "k"), "n", "low")
    return edges.select("n").distinct().join(found, F.col("n") == F.col("node"), "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
