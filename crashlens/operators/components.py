"""Connected components of a large undirected graph with DataFrames.

Implements the alternating *large-star* / *small-star* rounds of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014).  Each round is a few shuffles over the edge
list; the edge list never grows, no node's neighbourhood is gathered into one
row, and the rounds needed grow with log^2 of the number of nodes.  Edges are
checkpointed to the shared checkpoint folder after every round so lineage
stays short and a lost executor costs at most one round.

Input edges are pairs ``(src, dst)`` of comparable ids.  The result maps every
node that has an edge to the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.membership import merged
from crashlens.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Connect every neighbour larger than a node to the smallest of the node's closed neighbourhood.
    e = _both_ways(edges)
    low = e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (e.where(F.col("dst") > F.col("src")).join(merged(low), "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Connect a node and its smaller neighbours to the smallest of them.
    e = _both_ways(edges).where(F.col("dst") < F.col("src"))
    low = e.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = e.join(merged(low), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centres = low.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(centres).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every leaf (src) has exactly one centre (dst) and no centre is itself a leaf."""
    leaf = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    centre = edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in"))
    degrees = leaf.unionByName(centre).groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return degrees.where("out > 1 or (out = 1 and `in` = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; ``component`` is the smallest node id."""
    checkpoint_root(edges.sparkSession)
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    e = e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    leaves = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = e.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return leaves.unionByName(centres)
