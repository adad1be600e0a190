"""Whole jobs: prepare once, publish the datasets, report what was written.

A job stages the prepared (deduplicated) tickets once as a Parquet table in
the session's shared work folder.  That cuts the lineage, so every dataset is
computed from the staged table rather than re-running the parse and the
deduplication shuffle per output, and a lost executor only recomputes its
own partitions of the output being written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators.aggregates import count_by
from citeflow.operators.dedup import dedup_audit, deduplicate
from citeflow.plans import reports
from citeflow.plans.amendments import current_citations, distinct_citations
from citeflow.plans.prepare import IDENTITY, parse_tickets, prepare_tickets
from citeflow.session import fresh_path, remove_staged, stage, stage_at
from citeflow.sinks.bulk_files import write_bulk_files
from citeflow.sinks.publish import publish, read_published
from citeflow.sources.csv_lines import BAD, bind_fields, classify_lines, ingest_ticket_lines

log = logging.getLogger(__name__)

# Published dataset name and the report that fills it.
DATASETS = (
    "offenders_total_new", "offenders_repeated_new", "time_total", "hotspots_street", "hotspots_county",
    "hotspots_monthly", "hotspots_hourly", "agency_daily_stats", "violations_agency_county",
)


def spread(tickets: DataFrame) -> DataFrame:
    """The tickets dealt out anew, copies of a ticket together, so that parsing and
    sorting come in tasks of a fixed size, however large the parts of the files are
    that hold them."""
    return tickets.hint("rebalance", *(F.col(c) for c in ("plate_id", "issue_date", "violation_time")))


@contextmanager
def staged_prepared(spark: SparkSession, tickets: DataFrame, verbose: bool = True) -> Iterator[DataFrame]:
    """The prepared tickets, staged for the time of a job; reports what
    deduplication dropped."""
    path = fresh_path(spark, "prepared")
    prepared = stage_at(spark, prepare_tickets(spread(tickets)), path)
    row = dedup_audit(tickets, prepared).first()
    log.info("deduplication: %s rows before, %s after, %s dropped", *row)
    if verbose:
        print(f"deduplication: {row[0]} rows before, {row[1]} after, {row[2]} dropped")
    try:
        yield prepared
    finally:
        remove_staged(spark, path)


def _build(name: str, prepared: DataFrame, lookup: DataFrame) -> DataFrame:
    offenders = reports.offender_tickets(prepared)
    builders = {
        "offenders_total_new": lambda: offenders,
        "offenders_repeated_new": lambda: reports.repeat_offenders(offenders),
        "time_total": lambda: reports.ticket_timeline(prepared),
        "hotspots_street": lambda: reports.street_hotspots(prepared),
        "hotspots_county": lambda: reports.county_hotspots(prepared),
        "hotspots_monthly": lambda: reports.monthly_hotspots(prepared),
        "hotspots_hourly": lambda: reports.hourly_hotspots(prepared),
        "agency_daily_stats": lambda: reports.agency_daily_stats(prepared, lookup),
        "violations_agency_county": lambda: reports.agency_county_counts(prepared, lookup),
    }
    return builders[name]()


def publish_reports(spark: SparkSession, tickets: DataFrame, lookup: DataFrame, target: str,
                    datasets=DATASETS, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Prepare once and publish the chosen datasets; one row per dataset with
    the number of rows written."""
    with staged_prepared(spark, tickets) as prepared:
        rows = [(name, publish(_build(name, prepared, lookup), name, target, fmt, options)) for name in datasets]
    return spark.createDataFrame(rows, "dataset string, rows_written bigint")


def offenders_job(spark: SparkSession, tickets: DataFrame, target: str, minimum: int = 5) -> DataFrame:
    """Publish all usable-plate tickets and the repeat-offender tickets; return
    the published repeat-offender rows."""
    with staged_prepared(spark, tickets) as prepared:
        offenders = reports.offender_tickets(prepared)
        publish(offenders, "offenders_total_new", target)
        publish(reports.repeat_offenders(offenders, minimum), "offenders_repeated_new", target)
    return read_published(spark, "offenders_repeated_new", target)


def timeline_job(spark: SparkSession, tickets: DataFrame, target: str) -> DataFrame:
    with staged_prepared(spark, tickets) as prepared:
        publish(reports.ticket_timeline(prepared), "time_total", target)
    return read_published(spark, "time_total", target)


def hotspots_job(spark: SparkSession, tickets: DataFrame, target: str, preview: int = 10,
                 verbose: bool = True) -> DataFrame:
    """Publish street, county, monthly and hourly hotspots; show the first
    ``preview`` rows of each and return one row per dataset with its row count
    and the sum of its counts."""
    with staged_prepared(spark, tickets, verbose) as prepared:
        outputs = {
            "hotspots_street": reports.street_hotspots(prepared),
            "hotspots_county": reports.county_hotspots(prepared),
            "hotspots_monthly": reports.monthly_hotspots(prepared),
            "hotspots_hourly": reports.hourly_hotspots(prepared),
        }
        summaries = []
        for name, df in outputs.items():
            publish(df, name, target)
            written = read_published(spark, name, target)
            if verbose:
                print(name)
                df.show(preview, truncate=False)
            summaries.append(written.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows_written"),
                                         F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_count")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def agency_job(spark: SparkSession, tickets: DataFrame, lookup: DataFrame, target: str,
               preview: int = 20, verbose: bool = True) -> DataFrame:
    """Publish each agency's daily statistics and its tickets per county; show
    the ``preview`` largest agency and county combinations."""
    with staged_prepared(spark, tickets, verbose) as prepared:
        publish(reports.agency_daily_stats(prepared, lookup), "agency_daily_stats", target)
        counts = reports.agency_county_counts(prepared, lookup)
        publish(counts, "violations_agency_county", target)
        if verbose:
            reports.top_agency_county(prepared, lookup, preview).show(preview, truncate=False)
    return read_published(spark, "agency_daily_stats", target)


def bulk_files_job(spark: SparkSession, tickets: DataFrame, lookup: DataFrame, target: str, datasets=DATASETS) -> DataFrame:
    """Write the datasets as bulk-load files of search indices; one row per index
    and field with the number of documents and of those that have the field."""
    with staged_prepared(spark, tickets) as prepared:
        rows = [row for name in datasets for row in write_bulk_files(_build(name, prepared, lookup), name, target)]
    return spark.createDataFrame(rows, "index_name string, field string, documents bigint, filled bigint")


def nightly_records(spark: SparkSession, tickets: DataFrame, lines: DataFrame, amendments: DataFrame, target: str) -> DataFrame:
    """One record per citation number: as delivered, or else as in the first line
    of the CSV exports that has it, with amendments applied and without voided
    citations.  Lines that can't be used are published as ``unusable_lines``."""
    path = fresh_path(spark, "classified-lines")
    classified = stage_at(spark, classify_lines(lines).drop("_text", "_header_text", "_names"), path)
    exported = bind_fields(classified)
    nameless = exported.where("summons_number is null").select("file_name", "line_number")
    bad = classified.where(F.col("outcome").isin(*BAD)).select("file_name", "line_number", "line", F.col("outcome").alias("reason"))
    publish(bad.unionByName(classified.join(nameless, on=["file_name", "line_number"]).select(
        "file_name", "line_number", "line", F.lit("no_summons_number").alias("reason"))), "unusable_lines", target)
    delivered = distinct_citations(tickets).drop("source_file", "loaded_at")
    first = deduplicate(exported.where("summons_number is not null"), ["summons_number"], ["file_name", "line_number"])
    new = first.join(delivered.select("summons_number"), on="summons_number", how="left_anti")
    records = current_citations(delivered.unionByName(new.select(*delivered.columns)), amendments)
    records = stage(spark, records, "nightly-records")
    remove_staged(spark, path)
    return records


def nightly_refresh_job(spark: SparkSession, tickets: DataFrame, lines: DataFrame, amendments: DataFrame, lookup: DataFrame,
                        target: str) -> DataFrame:
    """Publish all nine datasets from the records of :func:`nightly_records`; one
    row per dataset with its rows and the sum of its counts, if it has any."""
    written = publish_reports(spark, nightly_records(spark, tickets, lines, amendments, target), lookup, target)
    totals = []
    for name, rows in written.collect():
        dataset = read_published(spark, name, target)
        total = dataset.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] if "count" in dataset.columns else None
        totals.append((name, rows, total))
    return spark.createDataFrame(totals, "dataset string, rows_written bigint, total_count bigint")


def csv_tickets_job(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Publish the tickets of CSV exports, prepared like delivered ones, as
    ``csv_tickets``; one row per file with its parsed lines, the different tickets
    among them, and those that no file with a smaller name has."""
    path, parsed_path = fresh_path(spark, "csv-tickets"), fresh_path(spark, "csv-lines")
    good = stage_at(spark, ingest_ticket_lines(lines), parsed_path)
    prepared = stage_at(spark, prepare_tickets(good, earliest=["file_name"]), path)
    publish(prepared.drop("first_file_name"), "csv_tickets", target)
    identities = parse_tickets(good).select("file_name", *IDENTITY).distinct()
    counts = [count_by(good, ["file_name"], "parsed_rows"), count_by(identities, ["file_name"], "distinct_tickets"),
              count_by(prepared.withColumnRenamed("first_file_name", "file_name"), ["file_name"], "new_tickets")]
    out = lines.select("file_name").distinct()
    for count in counts:
        out = out.join(count, on="file_name", how="left")
    out = stage(spark, out.na.fill(0), "csv-ticket-counts")
    remove_staged(spark, path)
    remove_staged(spark, parsed_path)
    return out
