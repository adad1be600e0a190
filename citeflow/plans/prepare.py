"""Preparation shared by every ticket report.

``prepare_tickets`` parses the issue date and the clock, builds the ISO
violation timestamp, and keeps one row per ticket identity.  A ticket's
identity is (plate, street, code, timestamp) plus a hidden key that keeps
undated tickets with different readable clocks apart.  The surviving row is
fixed: first by issue date, raw clock, agency, county, plate type and make,
ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.clock import clock_text, lenient_hour_minute, time_text_in_range
from citeflow.functions.codes import code_as_int
from citeflow.functions.county import normalize_county
from citeflow.functions.dates import iso_text_to_timestamp, iso_timestamp_text, parse_issue_date
from citeflow.operators.dedup import deduplicate

PREPARED_COLUMNS = (
    "plate_id", "plate_type", "vehicle_make", "street_name", "violation_code", "issue_date",
    "violation_time", "time_24hr", "violation_iso_timestamp", "violation_county", "issuing_agency",
)
IDENTITY = ("plate_id", "street_name", "violation_code", "violation_iso_timestamp", "hidden_time")
SURVIVOR_ORDER = ("issue_date", "violation_time", "issuing_agency", "violation_county",
                  "plate_type", "vehicle_make")
PLACEHOLDER_PLATES = ("BLANKPLATE",)


def hidden_time(issue_date: Column, time_24hr: Column) -> Column:
    """The fifth identity column: the clock of an undated ticket when that
    clock is a real time, so such tickets on different clocks stay apart."""
    return F.when(issue_date.isNull() & time_text_in_range(time_24hr), time_24hr)


def parse_tickets(tickets: DataFrame) -> DataFrame:
    """Per raw row: typed code, parsed date, lenient clock, timestamp text and
    the hidden identity key.  No rows are removed."""
    hour, minute = lenient_hour_minute(F.col("violation_time"))
    staged = tickets.withColumns({
        "violation_code": code_as_int(F.col("violation_code")),
        "issue_date": parse_issue_date(F.col("issue_date")),
        "_h": hour, "_m": minute,
    })
    in_range = F.coalesce(F.col("_h").between(0, 23) & F.col("_m").between(0, 59), F.lit(False))
    staged = staged.withColumns({"time_24hr": clock_text(F.col("_h"), F.col("_m")), "_ok": in_range})
    return staged.withColumns({
        "violation_iso_timestamp": iso_timestamp_text(F.col("issue_date"), F.col("time_24hr"), F.col("_ok")),
        "hidden_time": F.when(F.col("issue_date").isNull() & F.col("_ok"), F.col("time_24hr")),
    }).drop("_h", "_m", "_ok")


def prepare_tickets(tickets: DataFrame, earliest: Sequence[str] = ()) -> DataFrame:
    """Deduplicated, parsed tickets with the columns of ``PREPARED_COLUMNS`` and,
    as ``first_<name>``, the smallest value of each column in ``earliest`` among
    the rows that were merged into a ticket.

    The timestamp is grouped on as a key copy and returned from the surviving
    row.  A later filter on the timestamp (for example "timed tickets only")
    then stays above the aggregate instead of being pushed into the scan with
    the whole clock parse inlined several times into one generated method."""
    parsed = (parse_tickets(tickets).select(*PREPARED_COLUMNS, "hidden_time", *earliest)
              .withColumn("_ts_key", F.col("violation_iso_timestamp")))
    keys = ["_ts_key" if k == "violation_iso_timestamp" else k for k in IDENTITY]
    kept = deduplicate(parsed, keys, SURVIVOR_ORDER, [c for c in parsed.columns if c not in earliest],
                       [F.min(c).alias(f"first_{c}") for c in earliest])
    return kept.select(*PREPARED_COLUMNS, *(f"first_{c}" for c in earliest))


def with_hidden_time(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("hidden_time", hidden_time(F.col("issue_date"), F.col("time_24hr")))


def with_county(df: DataFrame, source: str = "violation_county") -> DataFrame:
    return df.withColumn("county_normalized", normalize_county(F.col(source)))


def with_event_time(df: DataFrame, name: str = "t") -> DataFrame:
    return df.withColumn(name, iso_text_to_timestamp(F.col("violation_iso_timestamp")))


def usable_plates(df: DataFrame, placeholders=PLACEHOLDER_PLATES) -> DataFrame:
    """Rows whose plate is not null and not exactly a placeholder value."""
    return df.where(F.col("plate_id").isNotNull() & ~F.col("plate_id").isin(*placeholders))


def require_fields(df: DataFrame, columns=("issuing_agency", "issue_date")) -> DataFrame:
    return df.dropna(subset=list(columns))
