"""Grouping likely mistyped plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators.aggregates import count_by
from citeflow.operators.components import connected_components


def plate_variant_links(offenders: DataFrame) -> DataFrame:
    """Edges between plates of equal length that differ in exactly one
    character and share a recorded make.

    Each (plate, make) emits one key per character position: the plate with
    that position cut out.  Plates with the same (length, position, key, make)
    differ exactly there.  Each plate is linked to the smallest plate of its
    group only; a star spans the same component as all pairs, and the number
    of edges stays linear in the number of plates."""
    pm = offenders.where(F.col("vehicle_make").isNotNull()).select("plate_id", "vehicle_make").distinct()
    pos = F.explode(F.sequence(F.lit(1), F.length("plate_id"))).alias("pos")
    masked = pm.where(F.length("plate_id") > 0).select("plate_id", "vehicle_make", pos).select(
        "plate_id", "vehicle_make", "pos", F.length("plate_id").alias("len"),
        F.concat(F.expr("substring(plate_id, 1, pos - 1)"), F.expr("substring(plate_id, pos + 1)")).alias("rest"))
    keys = ["len", "pos", "rest", "vehicle_make"]
    smallest = masked.groupBy(*keys).agg(F.min("plate_id").alias("dst"))
    edges = masked.join(smallest, on=keys).where(F.col("plate_id") != F.col("dst"))
    return edges.select(F.col("plate_id").alias("src"), "dst").distinct()


def plate_variant_clusters(spark: SparkSession, offenders: DataFrame) -> DataFrame:
    comps = connected_components(spark, plate_variant_links(offenders))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    tickets = count_by(offenders, ["plate_id"], "tickets")
    return (comps.join(sizes, "component").withColumnRenamed("node", "plate_id")
            .join(tickets, "plate_id")
            .select("plate_id", F.col("component").alias("cluster_id"), "cluster_size", "tickets"))
