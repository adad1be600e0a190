"""Citations and the amendment feed.

A citation is one ``summons_number``; when it was delivered several times,
the copy loaded first wins (ties: smallest source file, then the remaining
columns in table order, nulls last).

Amendments change a citation after issue.  Their effect is order dependent
(the latest correction of a field wins, the latest void or reinstatement
decides the voided flag), but it is expressed with order-free aggregates:
``max(struct(amended_at, amendment_id, value))`` per citation and field.
The result is therefore the same whatever order the feed arrives in and
however it is split into batches, which is what lets the streaming merge
apply late, out-of-order changes correctly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.operators.dedup import deduplicate
from citeflow.operators.joins import with_agency_name
from citeflow.plans.prepare import prepare_tickets
from citeflow.plans.reports import offender_tickets, plate_ticket_counts
from citeflow.sinks.publish import upsert

AMENDED_FIELDS = ("plate_id", "street_name", "violation_code", "issuing_agency")
ACTIONS = ("CORRECT", "VOID", "REINSTATE")


def distinct_citations(tickets: DataFrame) -> DataFrame:
    """One row per summons number: the earliest delivered copy."""
    rest = [c for c in tickets.columns if c not in ("summons_number", "loaded_at", "source_file")]
    return deduplicate(tickets, ["summons_number"], ["loaded_at", "source_file", *rest])


def normalized_amendments(amendments: DataFrame) -> DataFrame:
    """Replays removed and the action trimmed and upper-cased; rows with an
    action other than the three known ones are dropped."""
    x = amendments.dropDuplicates().withColumn("action", F.upper(F.trim("action")))
    return x.where(F.col("action").isin(*ACTIONS))


def _stamped(value) -> F.Column:
    return F.struct(F.col("amended_at").alias("at"), F.col("amendment_id").alias("id"), value.alias("v"))


def amendment_effects(amendments: DataFrame, per: Sequence[str] = ("summons_number",)) -> DataFrame:
    """Per citation, or per citation and other columns: the latest non-null correction of each field, the latest
    void/reinstate decision, the set of applied amendment ids (as a count) and
    the latest change time.  Partial aggregation makes this skew-safe."""
    x = normalized_amendments(amendments)
    correct = F.col("action") == "CORRECT"
    aggs = [F.max(F.when(correct & F.col(c).isNotNull(), _stamped(F.col(c)))).alias(f"_{c}") for c in AMENDED_FIELDS]
    toggle = F.col("action").isin("VOID", "REINSTATE")
    aggs += [
        F.max(F.when(toggle, _stamped(F.col("action") == "VOID"))).alias("_void"),
        F.count_distinct("amendment_id").alias("amendments_applied"),
        F.max("amended_at").alias("last_amended_at"),
    ]
    return x.groupBy(*per).agg(*aggs)


def apply_effects(citations: DataFrame, effects: DataFrame) -> DataFrame:
    """Current state of every citation; amendments naming no citation are
    left out by the join."""
    j = citations.select("summons_number", *AMENDED_FIELDS).join(effects, on="summons_number", how="left")
    return j.select(
        "summons_number",
        *[F.coalesce(F.col(f"_{c}.v"), F.col(c)).alias(c) for c in AMENDED_FIELDS],
        F.coalesce(F.col("_void.v"), F.lit(False)).alias("is_voided"),
        F.coalesce(F.col("amendments_applied"), F.lit(0)).cast("bigint").alias("amendments_applied"),
        F.col("last_amended_at"),
    )


def current_citations(citations: DataFrame, amendments: DataFrame) -> DataFrame:
    """``citations`` with their corrections, without those that are voided now."""
    x = citations.join(amendment_effects(amendments), on="summons_number", how="left")
    x = x.withColumns({c: F.coalesce(F.col(f"_{c}.v"), F.col(c)) for c in AMENDED_FIELDS})
    return x.where(~F.coalesce(F.col("_void.v"), F.lit(False))).select(*citations.columns)


def apply_ticket_amendments(tickets: DataFrame, amendments: DataFrame) -> DataFrame:
    return apply_effects(distinct_citations(tickets), amendment_effects(amendments))


def merge_amendments(tickets: DataFrame, amendments: DataFrame, target: str) -> DataFrame:
    """Upserts the current state of each citation into the dataset ``citations``
    under ``target``, by ``summons_number``, and returns the dataset."""
    return upsert(apply_ticket_amendments(tickets, amendments), ["summons_number"], "citations", target)


def amended_street_hotspots(tickets: DataFrame, amendments: DataFrame) -> DataFrame:
    """Citations per street after amendments: voided citations removed and
    corrected street names applied, busiest first."""
    state = apply_ticket_amendments(tickets, amendments).where(~F.col("is_voided"))
    counts = state.groupBy("street_name").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("street_name").asc_nulls_first())


def agency_correction_rates(tickets: DataFrame, amendments: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency that issued them, how many citations are voided now, or changed, or now another agency's."""
    x = distinct_citations(tickets).join(amendment_effects(amendments), on="summons_number", how="left")
    differs = {c: F.coalesce(F.col(f"_{c}.v") != F.col(c), F.col(f"_{c}.v").isNotNull()) for c in AMENDED_FIELDS}
    voided = F.coalesce(F.col("_void.v"), F.lit(False))
    changed = ~voided & F.greatest(*differs.values())
    counts = x.groupBy("issuing_agency").agg(
        F.count("*").alias("citations"), F.count_if(voided).alias("voided"), F.count_if(changed).alias("changed"),
        F.count_if(changed & differs["issuing_agency"]).alias("reassigned"))
    return with_agency_name(counts, agencies).select(
        "issuing_agency", "agency_name", "citations", "voided", "changed", "reassigned",
        (F.col("voided") / F.col("citations")).alias("share_voided"), (F.col("changed") / F.col("citations")).alias("share_changed"))


def repeat_offender_corrections(tickets: DataFrame, amendments: DataFrame, minimum: int = 5) -> DataFrame:
    """Plates with at least ``minimum`` tickets before or after amendments, and whether these add,
    keep or remove them as repeat offenders."""
    before = distinct_citations(tickets)
    sides = {"count_before": before, "count_after": current_citations(before, amendments)}
    parts = [plate_ticket_counts(offender_tickets(prepare_tickets(x))).withColumn("side", F.lit(name)) for name, x in sides.items()]
    counts = parts[0].unionByName(parts[1]).groupBy("plate_id").agg(*(
        F.coalesce(F.sum(F.when(F.col("side") == name, F.col("violation_count"))), F.lit(0)).alias(name) for name in sides))
    was, stays = F.col("count_before") >= minimum, F.col("count_after") >= minimum
    return counts.where(was | stays).withColumn("status", F.when(was & stays, "kept").when(stays, "added").otherwise("removed"))
