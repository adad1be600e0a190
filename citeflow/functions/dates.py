"""Issue-date parsing and calendar parts."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fiscal year the citation tables cover, first and last day inclusive.
FISCAL_YEAR_START = dt.date(2013, 7, 1)
FISCAL_YEAR_END = dt.date(2014, 6, 30)

_MDY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_issue_date(raw: Column, fmt: str = "MM/dd/yyyy") -> Column:
    """Date of a raw ``MM/dd/yyyy`` text; null for any other shape or a date
    that does not exist (``02/30/2014``).  The shape guard keeps the result
    independent of the session's time-parser policy and ANSI mode."""
    parsed = F.try_to_date(raw, fmt)
    if fmt == "MM/dd/yyyy":
        return F.when(raw.rlike(_MDY), parsed)
    return parsed


def unpadded_date_text(date: Column) -> Column:
    """``year-month-day`` without zero padding, empty text for a null date."""
    return F.concat_ws("-", F.year(date), F.month(date), F.dayofmonth(date))


def iso_timestamp_text(date: Column, time_24h: Column, time_ok: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` of a date and an in-range ``HH:mm:00`` clock.

    A null clock means midnight; an out-of-range clock or a null date gives
    null.  The text is built from the date's string form, so no time zone or
    daylight-saving rule can shift it.
    """
    clock = F.when(time_24h.isNull(), F.lit("00:00:00")).when(time_ok, time_24h)
    return F.when(
        date.isNotNull() & clock.isNotNull(),
        F.concat(date.cast("string"), F.lit("T"), clock, F.lit("Z")),
    )


def iso_text_to_timestamp(text: Column) -> Column:
    """Read an ISO text produced by :func:`iso_timestamp_text` as a zone-less
    timestamp."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def start_of_hour(time: Column) -> Column:
    """The full hour of a zone-less timestamp, untouched by daylight-saving rules."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), zero, zero)
