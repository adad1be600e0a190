"""Connected components of an edge list, by randomised contraction.

Each round every node picks the node with the smallest pseudo-random rank
among itself and its neighbours as its representative, and the edges are
redrawn between representatives.  The number of nodes falls by a constant
factor a round whatever the shape of the graph, so long chains need a
logarithmic number of rounds and the first round dominates the cost.  The
rounds end when no edge is left; there is no cap.

The edges and representatives of each round are written to the shared work
folder and read back, which cuts the lineage: a lost executor repeats part of
one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.session import fresh_path, remove_staged, stage, stage_at


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; the component id is the
    smallest node id of the component."""
    one_way = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges_path = fresh_path(spark, "components-edges")
    links = stage_at(spark, both.distinct(), edges_path)
    rounds, paths = [], []
    while not links.isEmpty():
        salt = F.lit(len(rounds))
        best = F.min(F.struct(F.xxhash64("b", salt).alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", salt).alias("rank"), F.col("a").alias("node"))
        paths.append(fresh_path(spark, "components-picks"))
        picks = stage_at(spark, links.groupBy("a").agg(best.alias("best")).select(
            F.col("a").alias("node"), F.least(own, "best")["node"].alias("pick")), paths[-1])
        rounds.append(picks)
        left = picks.select(F.col("node").alias("a"), F.col("pick").alias("pa"))
        right = picks.select(F.col("node").alias("b"), F.col("pick").alias("pb"))
        redrawn_path = fresh_path(spark, "components-edges")
        links = stage_at(spark, links.join(left, on="a").join(right, on="b").where(F.col("pa") != F.col("pb"))
                         .select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), redrawn_path)
        remove_staged(spark, edges_path)
        edges_path = redrawn_path
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    final = rounds.pop()
    while rounds:
        later = final.select(F.col("node").alias("pick"), F.col("pick").alias("last"))
        final = rounds.pop().join(later, on="pick", how="left").select(
            "node", F.coalesce("last", "pick").alias("pick"))
    final = stage(spark, final, "components")
    for path in paths:
        remove_staged(spark, path)
    smallest = final.groupBy("pick").agg(F.min("node").alias("component"))
    return final.join(smallest, on="pick").select("node", "component")
