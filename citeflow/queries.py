"""Runnable reports: each function takes a session and a data folder holding
the Parquet tables (``tickets``, ``agency_codes``, ``ticket_amendments``,
``ticket_csv_lines``) and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.operators.dedup import dedup_audit as _dedup_audit
from citeflow.plans import (
    agency, amendments, approx, audits, calendar, citation_history, clusters, export, jobs, reports, values,
)
from citeflow.plans.prepare import prepare_tickets
from citeflow.session import fresh_path
from citeflow.sources.lookups import read_agency_codes
from citeflow.sources import csv_lines
from citeflow.sources.tables import read_amendments, read_csv_lines, read_csv_reexports, read_tickets


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_tickets(read_tickets(spark, data_dir))


def offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offender_tickets(prepared(spark, data_dir))


def prepared_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir)


def offender_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return offenders(spark, data_dir)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_offenders(offenders(spark, data_dir))


def plate_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plate_ticket_counts(offenders(spark, data_dir))


def ticket_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_timeline(prepared(spark, data_dir))


def street_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.street_hotspots(prepared(spark, data_dir))


def county_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.county_hotspots(prepared(spark, data_dir))


def monthly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_hotspots(prepared(spark, data_dir))


def hourly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_hotspots(prepared(spark, data_dir))


def agency_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agency_daily_stats(prepared(spark, data_dir), read_agency_codes(spark, data_dir))


def agency_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agency_county_counts(prepared(spark, data_dir), read_agency_codes(spark, data_dir))


def agency_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agency_daily_counts(prepared(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_tickets(spark, data_dir)
    return _dedup_audit(raw, prepare_tickets(raw))


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_streets(prepared(spark, data_dir))


def top_agency_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_agency_county(prepared(spark, data_dir), read_agency_codes(spark, data_dir))


def busy_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busy_streets(prepared(spark, data_dir))


def top_offender_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_offender_plates(offenders(spark, data_dir))


# Per raw value readings.

def clock_to_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return values.clock_to_24h(read_tickets(spark, data_dir))


def strict_clock_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return values.strict_clock_parts(read_tickets(spark, data_dir))


def county_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return values.county_normalization(read_tickets(spark, data_dir))


def issue_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return values.issue_date_parts(read_tickets(spark, data_dir))


def agency_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return values.agency_name_lookup(read_tickets(spark, data_dir), read_agency_codes(spark, data_dir))


# Audits of the raw table.

def ticket_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ticket_quality_profile(read_tickets(spark, data_dir))


def clock_failure_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.clock_failure_classes(read_tickets(spark, data_dir))


def parser_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.parser_disagreements(read_tickets(spark, data_dir))


def dedup_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.dedup_collision_report(read_tickets(spark, data_dir))


def cross_day_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.cross_day_merges(audits.dedup_collision_report(read_tickets(spark, data_dir)))


def issue_date_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.issue_date_range_audit(read_tickets(spark, data_dir))


def street_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.street_name_variants(read_tickets(spark, data_dir))


def placeholder_plate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.placeholder_plate_report(read_tickets(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrivals(read_tickets(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_deliveries(read_tickets(spark, data_dir))


def registration_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.registration_state_counts(read_tickets(spark, data_dir))


def unknown_agency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unknown_agency_codes(read_tickets(spark, data_dir), read_agency_codes(spark, data_dir))


def amendment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.amendment_orphans(read_tickets(spark, data_dir), read_amendments(spark, data_dir))


# Agency reports.

def agency_county_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency.agency_county_share(prepared(spark, data_dir))


def agency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency.agency_coverage(prepared(spark, data_dir), read_agency_codes(spark, data_dir))


def agency_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency.agency_daily_anomalies(prepared(spark, data_dir))


def agency_county_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency.agency_county_cube(prepared(spark, data_dir))


# Time and place reports.

def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.weekday_hour_heatmap(prepared(spark, data_dir))


def county_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.county_month_rollup(prepared(spark, data_dir))


def daily_county_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.daily_county_rolling(prepared(spark, data_dir))


def monthly_county_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.monthly_county_trend(prepared(spark, data_dir))


def street_rank_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.street_rank_by_county(prepared(spark, data_dir))


def street_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.street_code_mix(prepared(spark, data_dir))


def violation_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.violation_code_counts(prepared(spark, data_dir))


# Plate-level reports.


# Whole jobs.  Each publishes into a new folder of the session's shared work
# folder and returns what the job returns; pass a target to the functions of
# citeflow.plans.jobs to publish elsewhere.

def offenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.offenders_job(spark, read_tickets(spark, data_dir), fresh_path(spark, "published"))


def timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.timeline_job(spark, read_tickets(spark, data_dir), fresh_path(spark, "published"))


def hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.hotspots_job(spark, read_tickets(spark, data_dir), fresh_path(spark, "published"))


def agency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.agency_job(spark, read_tickets(spark, data_dir), read_agency_codes(spark, data_dir),
                           fresh_path(spark, "published"))


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.publish_reports(spark, read_tickets(spark, data_dir), read_agency_codes(spark, data_dir),
                                fresh_path(spark, "published"))


# CSV export files held as raw lines.

def ingest_ticket_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.ingest_files(spark, read_csv_lines(spark, data_dir), fresh_path(spark, "ingested"))


def read_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.headerless_fields(read_csv_lines(spark, data_dir))


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.line_outcome_counts(read_csv_lines(spark, data_dir))


# Citations and amendments.

def apply_ticket_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendments.merge_amendments(read_tickets(spark, data_dir), read_amendments(spark, data_dir),
                                       fresh_path(spark, "citations"))


# Approximate, sampled and exported reports.

def approx_distinct_plates_county_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_plates_county_month(prepared(spark, data_dir))


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_count_quantiles(prepared(spark, data_dir))


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_streets(prepared(spark, data_dir))


def stratified_ticket_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_ticket_sample(prepared(spark, data_dir))


def export_prepared_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_by_month(spark, prepared(spark, data_dir), fresh_path(spark, "prepared-by-month"))


def plate_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.plate_variant_clusters(spark, offenders(spark, data_dir))


# Models.


def agency_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency.agency_hourly_profile(prepared(spark, data_dir))


def amended_street_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendments.amended_street_hotspots(read_tickets(spark, data_dir), read_amendments(spark, data_dir))


def citation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return citation_history.citation_versions(spark, read_tickets(spark, data_dir), read_amendments(spark, data_dir))


def monthly_count_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.monthly_count_completeness(read_tickets(spark, data_dir))


def search_index_bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.bulk_files_job(spark, read_tickets(spark, data_dir), read_agency_codes(spark, data_dir),
                               fresh_path(spark, "bulk-files"))


def nightly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.nightly_refresh_job(spark, read_tickets(spark, data_dir), read_csv_lines(spark, data_dir),
                                    read_amendments(spark, data_dir), read_agency_codes(spark, data_dir),
                                    fresh_path(spark, "published"))


def csv_ingest_dedup_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_csv_lines(spark, data_dir).unionByName(read_csv_reexports(spark, data_dir))
    return jobs.csv_tickets_job(spark, lines, fresh_path(spark, "published"))


def county_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.county_gap_fill(prepared(spark, data_dir))


def agency_correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendments.agency_correction_rates(read_tickets(spark, data_dir), read_amendments(spark, data_dir),
                                              read_agency_codes(spark, data_dir))


def repeat_offender_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendments.repeat_offender_corrections(read_tickets(spark, data_dir), read_amendments(spark, data_dir))
