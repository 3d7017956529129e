"""Connected components of a large graph by alternating star contractions.

Each round makes every vertex point at the smallest neighbour it knows: first
its larger neighbours are hung below that smallest one, then the vertex itself
and its smaller neighbours are.  The edge list never grows, chains halve in
length, and the rounds end when every component is one star around its smallest
vertex.  A round is a few aggregations with map-side combine and one equi-join
per step that holds one row per vertex in memory and streams the edges past it, so
the centre of a giant component costs its task no more memory than others.  Every round's edges go to the checkpoint folder, so a lost executor
costs one round at most and nothing but a row count and a hash reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import config


def _hang(edges: DataFrame) -> DataFrame:
    """Hang every vertex's larger neighbours below its smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest.hint("shuffle_hash"), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _lift(edges: DataFrame) -> DataFrame:
    """Hang every vertex and its smaller neighbours below the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest.hint("shuffle_hash"), "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every vertex of ``edges``; the component is its smallest vertex.

    ``a`` and ``b`` name the two ends, of one orderable type.  Repeated edges and
    loops are allowed; edges with a null end are ignored.
    """
    config.checkpoint_root(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    loops = ends.where("u = v").select("u").distinct()
    stars = ends.where("u != v").distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = _lift(_hang(stars)).checkpoint()
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = loops.union(stars.select("v")).distinct().join(stars.select("u"), "u", "left_anti")
    return nodes.union(alone.select(F.col("u").alias("node"), F.col("u").alias("component")))
