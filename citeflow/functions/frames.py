"""DataFrame steps that add the parsed columns one concern at a time.

Each adds columns built from :mod:`citeflow.functions` expressions and keeps
every existing column; they compose with ``DataFrame.transform``::

    tickets.transform(with_issue_date).transform(with_time_24hr).transform(with_timestamp)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.clock import lenient_time_24h, strict_clock_label, strict_hour_24, strict_parts, time_text_in_range
from citeflow.functions.dates import iso_timestamp_text, parse_issue_date, unpadded_date_text


def with_issue_date(df: DataFrame, fmt: str = "MM/dd/yyyy") -> DataFrame:
    """``issue_date`` parsed to a date (no range check)."""
    return df.withColumn("issue_date", parse_issue_date(F.col("issue_date"), fmt))


def with_time_24hr(df: DataFrame) -> DataFrame:
    """``time_24hr``: the lenient ``HH:mm:00`` reading of ``violation_time``."""
    return df.withColumn("time_24hr", lenient_time_24h(F.col("violation_time")))


def with_timestamp(df: DataFrame) -> DataFrame:
    """``violation_iso_timestamp`` from a parsed ``issue_date`` and ``time_24hr``."""
    t = F.col("time_24hr")
    return df.withColumn("violation_iso_timestamp", iso_timestamp_text(F.col("issue_date"), t, time_text_in_range(t)))


def with_calendar(df: DataFrame) -> DataFrame:
    """``day``, ``month``, ``year`` and the unpadded ``date_str`` of a parsed
    ``issue_date``."""
    d = F.col("issue_date")
    return df.withColumns({"day": F.dayofmonth(d), "month": F.month(d), "year": F.year(d),
                           "date_str": unpadded_date_text(d)})


def with_clock_parts(df: DataFrame) -> DataFrame:
    """Strict reading: ``valid_time`` (the value, or empty when invalid),
    ``raw_time``, ``meridiem``, ``hour`` and ``minute`` (null when invalid)."""
    p = strict_parts(F.col("violation_time"))
    return df.withColumns({
        "valid_time": F.when(p["is_valid"], F.col("violation_time")).otherwise(F.lit("")),
        "raw_time": F.when(p["is_valid"], F.substring("violation_time", 1, 4)),
        "meridiem": p["meridiem"], "hour": p["hour"], "minute": p["minute"],
    })


def with_hour_bucket(df: DataFrame) -> DataFrame:
    """``hour_24``: 0-23 by the strict reading, -1 when invalid."""
    return df.withColumn("hour_24", strict_hour_24(F.col("violation_time")))


def with_clock_label(df: DataFrame) -> DataFrame:
    """``violation_time_24``: ``HH:mm`` by the strict reading, or ``Invalid``."""
    return df.withColumn("violation_time_24", strict_clock_label(F.col("violation_time")))
