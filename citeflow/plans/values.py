"""Per raw value reports: how each distinct raw text is read.

Each report first counts raw rows per distinct value (a partial/final
aggregate), then evaluates the parsing expressions once per distinct value
instead of once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.clock import lenient_time_24h, strict_clock_label, strict_hour_24, strict_parts
from citeflow.functions.county import normalize_county
from citeflow.functions.dates import parse_issue_date, unpadded_date_text
from citeflow.operators.aggregates import count_by
from citeflow.operators.joins import with_agency_name


def clock_to_24h(tickets: DataFrame) -> DataFrame:
    values = count_by(tickets, ["violation_time"], "tickets")
    return values.select("violation_time", lenient_time_24h(F.col("violation_time")).alias("time_24hr"), "tickets")


def strict_clock_parts(tickets: DataFrame) -> DataFrame:
    values = count_by(tickets, ["violation_time"], "tickets")
    raw = F.col("violation_time")
    p = strict_parts(raw)
    return values.select(
        "violation_time", p["is_valid"].alias("is_valid"), p["hour"].alias("hour"),
        p["minute"].alias("minute"), p["meridiem"].alias("meridiem"),
        strict_hour_24(raw).alias("hour_24"), strict_clock_label(raw).alias("violation_time_24"), "tickets")


def county_normalization(tickets: DataFrame) -> DataFrame:
    values = count_by(tickets, ["violation_county"], "tickets")
    return values.select("violation_county", normalize_county(F.col("violation_county")).alias("county_normalized"),
                         "tickets")


def issue_date_parts(tickets: DataFrame) -> DataFrame:
    values = count_by(tickets, ["issue_date"], "tickets")
    d = parse_issue_date(F.col("issue_date"))
    parsed = values.withColumn("parsed_date", d)
    p = F.col("parsed_date")
    return parsed.select("issue_date", "parsed_date", F.year(p).alias("year"), F.month(p).alias("month"),
                         F.dayofmonth(p).alias("day"), unpadded_date_text(p).alias("date_str"), "tickets")


def agency_name_lookup(tickets: DataFrame, lookup: DataFrame) -> DataFrame:
    values = count_by(tickets, ["issuing_agency"], "tickets")
    return with_agency_name(values, lookup).select("issuing_agency", "agency_name", "tickets")
