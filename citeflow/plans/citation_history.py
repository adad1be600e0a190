"""Every version of each citation: what it said, and from when until when.

Version 1 is the citation as delivered.  A later version starts at each time at
which the amendments made by then leave it in another state than before.  The
latest correction of every field is carried forward in time; a citation that
is amended very often is worked on day by day, not in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators.sequences import with_next, with_previous, with_running
from citeflow.plans.amendments import AMENDED_FIELDS, amendment_effects, distinct_citations
from citeflow.session import stage

STATE = (*AMENDED_FIELDS, "is_voided")


def state_changes(spark: SparkSession, citations: DataFrame, amendments: DataFrame) -> DataFrame:
    """The times at which a citation's state became another one, with that state."""
    sequence = ("summons_number", "day", ["amended_at"])
    steps = amendment_effects(amendments, ["summons_number", "amended_at"]).withColumn("day", F.to_date("amended_at"))
    stamped = [f"_{c}" for c in AMENDED_FIELDS] + ["_void"]
    steps = steps.select("summons_number", "amended_at", "day", *(F.col(c).alias(f"own{c}") for c in stamped))
    known = with_running(steps, *sequence, latest={c: F.col(f"own{c}") for c in stamped})
    delivered = citations.select("summons_number", *(F.col(c).alias(f"first_{c}") for c in AMENDED_FIELDS),
                                 F.lit(False).alias("first_is_voided"))
    values = [F.coalesce(F.col(f"_{c}.v"), F.col(f"first_{c}")).alias(c) for c in AMENDED_FIELDS]
    states = stage(spark, known.join(delivered, on="summons_number").select(
        "summons_number", "amended_at", "day", *values, F.coalesce("_void.v", F.lit(False)).alias("is_voided"),
        *(f"first_{c}" for c in STATE)), "citation-states")
    before = lambda c: F.when(F.col("prev").isNull(), F.col(f"first_{c}")).otherwise(F.col(f"prev.{c}"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(before(c)) for c in STATE))
    return with_previous(states, *sequence, carry=STATE).where(~same).select("summons_number", "amended_at", "day", *STATE)


def citation_versions(spark: SparkSession, tickets: DataFrame, amendments: DataFrame) -> DataFrame:
    """One row per citation and version, with the time from which and until which it held."""
    citations = stage(spark, distinct_citations(tickets).select("summons_number", *AMENDED_FIELDS), "citations")
    changes = stage(spark, state_changes(spark, citations, amendments), "citation-changes")
    later = with_next(changes, "summons_number", "day", ["amended_at"])
    later = with_running(later, "summons_number", "day", ["amended_at"], counts={"changes": F.lit(True)}).select(
        "summons_number", (F.col("changes") + 1).cast("int").alias("version"), *STATE, F.col("amended_at").alias("valid_from"),
        F.col("next.amended_at").alias("valid_to"))
    first_change = changes.groupBy("summons_number").agg(F.min("amended_at").alias("valid_to"))
    first = citations.join(first_change, on="summons_number", how="left").select(
        "summons_number", F.lit(1).alias("version"), *AMENDED_FIELDS, F.lit(False).alias("is_voided"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    return first.unionByName(later)
