"""Connected components of a graph given as an edge DataFrame.

Alternates the *large-star* and *small-star* steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each step is a grouped minimum
and a join, so no node's neighbour list is ever collected, and the number of
rounds grows with the logarithm of the component size rather than its diameter.
Every round is checkpointed to the shared checkpoint folder, which cuts lineage
and lets a lost executor's work be recomputed from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import ensure_checkpoint_dir


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``hi > lo``, without repeats."""
    return (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .filter(F.col("hi") != F.col("lo")).distinct())


def _large_star(norm: DataFrame) -> DataFrame:
    both = norm.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        norm.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Every neighbour larger than u is re-attached to u's smallest neighbour.
    # That one is smaller than both, so the result is in the form of ``_normalize``, with repeats.
    return (both.filter(F.col("v") > F.col("u")).join(mins, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")))


def _small_star(norm: DataFrame) -> DataFrame:
    mins = norm.groupBy("hi").agg(F.min("lo").alias("m"))
    # u and its smaller neighbours are all attached to the smallest of them.
    spokes = norm.join(mins, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = mins.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre)


def _is_star_forest(norm: DataFrame) -> bool:
    """True when every component is already a star around its smallest node: no node is
    ``hi`` twice, and none is ``hi`` and ``lo`` at once. Nodes are counted map-side first."""
    ends = norm.select(F.explode(F.array(F.struct(F.col("hi").alias("node"), F.lit(2).alias("weight")),
                                         F.struct(F.col("lo").alias("node"), F.lit(0).alias("weight")))).alias("end")).select("end.*")
    seen = ends.groupBy("node").agg(F.sum("weight").alias("above"), F.min("weight").alias("least"))
    return seen.filter((F.col("above") > 2) | ((F.col("above") > 0) & (F.col("least") == 0))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``nodes`` (a single ``node`` column of
    longs); ``edges`` has long columns ``a`` and ``b``. The component id is the
    smallest node id of the component; a node without edges is its own component."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    norm = _normalize(edges).checkpoint(eager=True)
    while not _is_star_forest(norm):
        norm = _normalize(_small_star(_large_star(norm))).checkpoint(eager=True)
    roots = norm.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (nodes.select("node").distinct().join(roots, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
