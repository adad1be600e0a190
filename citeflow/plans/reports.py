"""The nine published datasets and the small reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.clock import strict_hour_24
from citeflow.operators.aggregates import (
    by_count_desc, count_by, daily_counts, daily_stats, keep_frequent, more_than, order_counts, top_k,
)
from citeflow.operators.joins import with_agency_name
from citeflow.plans.prepare import require_fields, usable_plates, with_county

OFFENDER_COLUMNS = ("plate_id", "street_name", "violation_code", "plate_type", "vehicle_make",
                    "violation_iso_timestamp")
TIMELINE_COLUMNS = ("plate_id", "street_name", "violation_code", "violation_iso_timestamp")


def project_tickets(df: DataFrame, columns, code_as_string: bool = False) -> DataFrame:
    """Select the output columns, optionally with the violation code as text."""
    return df.select(*[F.col(c).cast("string").alias(c) if (c == "violation_code" and code_as_string) else F.col(c)
                       for c in columns])


def offender_tickets(prepared: DataFrame) -> DataFrame:
    """Every prepared ticket with a usable plate; the code as decimal text."""
    return project_tickets(usable_plates(prepared), OFFENDER_COLUMNS, code_as_string=True)


def repeat_offenders(offenders: DataFrame, minimum: int = 5) -> DataFrame:
    """Offender tickets of plates with at least ``minimum`` of them, each with
    the plate's ticket count."""
    return keep_frequent(offenders, "plate_id", minimum, "violation_count").select(
        *OFFENDER_COLUMNS, "violation_count")


def plate_ticket_counts(offenders: DataFrame) -> DataFrame:
    return count_by(offenders, ["plate_id"], "violation_count")


def ticket_timeline(prepared: DataFrame) -> DataFrame:
    return project_tickets(prepared, TIMELINE_COLUMNS)


def street_hotspots(prepared: DataFrame) -> DataFrame:
    return order_counts(count_by(prepared, ["street_name"]), ["street_name"])


def county_hotspots(prepared: DataFrame) -> DataFrame:
    return order_counts(count_by(with_county(prepared), ["county_normalized"]), ["county_normalized"])


def monthly_hotspots(prepared: DataFrame) -> DataFrame:
    dated = prepared.select(F.year("issue_date").alias("year"), F.month("issue_date").alias("month"))
    return order_counts(count_by(dated, ["year", "month"]), ["year", "month"], by_count=False)


def hourly_hotspots(prepared: DataFrame) -> DataFrame:
    hours = prepared.select(strict_hour_24(F.col("violation_time")).alias("hour_24"))
    return order_counts(count_by(hours, ["hour_24"]), ["hour_24"], by_count=False)


def agency_tickets(prepared: DataFrame) -> DataFrame:
    """Prepared tickets with a known agency and issue date (filtered after
    deduplication, as the agency reports require)."""
    return require_fields(prepared, ("issuing_agency", "issue_date"))


def agency_daily_counts(prepared: DataFrame) -> DataFrame:
    return daily_counts(agency_tickets(prepared), "issuing_agency")


def agency_daily_stats(prepared: DataFrame, lookup: DataFrame) -> DataFrame:
    stats = daily_stats(agency_daily_counts(prepared), "issuing_agency")
    return with_agency_name(stats, lookup).orderBy(F.col("issuing_agency").asc_nulls_first())


def agency_county_counts(prepared: DataFrame, lookup: DataFrame) -> DataFrame:
    counts = count_by(with_county(agency_tickets(prepared)), ["issuing_agency", "county_normalized"])
    named = with_agency_name(counts, lookup)
    return named.select("issuing_agency", "county_normalized", "count", "agency_name").orderBy(
        *by_count_desc("count", ["issuing_agency", "county_normalized"]))


def top_streets(prepared: DataFrame, k: int = 10) -> DataFrame:
    counts = count_by(prepared, ["street_name"])
    return top_k(counts, by_count_desc("count", ["street_name"]), k)


def top_agency_county(prepared: DataFrame, lookup: DataFrame, k: int = 20) -> DataFrame:
    counts = agency_county_counts(prepared, lookup)
    return top_k(counts, by_count_desc("count", ["issuing_agency", "county_normalized"]), k)


def busy_streets(prepared: DataFrame, threshold: int = 100) -> DataFrame:
    return order_counts(more_than(count_by(prepared, ["street_name"]), "count", threshold), ["street_name"])


def top_offender_plates(offenders: DataFrame, k: int = 100) -> DataFrame:
    counts = plate_ticket_counts(offenders)
    return top_k(counts, by_count_desc("violation_count", ["plate_id"]), k)
