"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.session import materialize


def _to_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link every node's neighbours (and the node) to its least neighbour."""
    least = (edges.groupBy("a").agg(F.min("b").alias("m"))
             .withColumn("m", F.least("m", "a")))
    linked = edges.join(least, "a")
    if only_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b); the least node names it.

    Links are rewired to smaller nodes in turns: first larger neighbours, then smaller ones,
    until every node hangs on its component's least node. That takes a logarithmic number of
    turns; each is stored, so a lost executor costs one turn at most.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(_to_least(_to_least(both, True).distinct(), False).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
