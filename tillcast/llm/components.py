"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import materialize


def _toward_smallest(edges: DataFrame, small: bool) -> DataFrame:
    """One star step: link each node's neighbours to the smallest of them.

    ``small`` moves the neighbours below a node, otherwise those above it are moved.
    """
    if small:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    moved = near if small else near.where("v > u")
    linked = moved.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if small:
        linked = linked.union(least.select("u", "m"))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two star steps until nothing changes, so the number of rounds grows with the
    logarithm of the longest chain. Every round is written to the shared checkpoint folder.
    Edges between a node and itself are ignored.
    """
    state = None
    edges = materialize(edges.select("a", "b").where("a != b").distinct(), "links")
    while True:
        edges = materialize(_toward_smallest(_toward_smallest(edges, small=False), small=True), "stars")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
