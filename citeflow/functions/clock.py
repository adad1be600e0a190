"""Readings of the raw ``violation_time`` clock text (``hhmm`` plus ``A``/``P``).

Two readings exist and deliberately disagree, because the published datasets
depend on both:

* the *lenient* reading feeds the ticket timestamp.  Characters 1-2 are the
  hour and 3-4 the minute, each a small integer that may carry a sign or a
  padding space; character 5, upper-cased, is the meridiem.  No range check is
  made, so ``1330P`` becomes ``25:30:00``;
* the *strict* reading feeds the hour-of-day report.  Only exactly four digits
  followed by one of ``A P a p`` is valid, lower-case letters never shift the
  hour, and hours above 23 are invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lenient shape: two small-integer fields (two ASCII digits, a sign or
# space then a digit, or a digit then a space) and at least one more character.
_LENIENT = r"^(?s)([0-9]{2}|[ +-][0-9]|[0-9] )([0-9]{2}|[ +-][0-9]|[0-9] )(.)"
_STRICT_CLOCK = r"^[0-9]{4}[APap]\z"


def lenient_readable(raw: Column) -> Column:
    return F.coalesce(raw.rlike(_LENIENT), F.lit(False))


def _small_int(text: Column) -> Column:
    # A space is padding: " 8" and "8 " are 8, "+8" is 8 and "-1" is -1.
    return F.translate(text, " ", "").try_cast("int")


def lenient_hour_minute(raw: Column) -> tuple[Column, Column]:
    """Hour (meridiem applied, unchecked) and minute of the lenient reading,
    both null when the value is unreadable.  One regular expression checks
    the shape; the fields then sit at fixed positions."""
    ok = lenient_readable(raw)
    h = _small_int(F.substring(raw, 1, 2))
    suffix = F.upper(F.substring(raw, 5, 1))
    shift = F.when((suffix == "P") & (h != 12), 12).when((suffix == "A") & (h == 12), -12).otherwise(0)
    return F.when(ok, h + shift), F.when(ok, _small_int(F.substring(raw, 3, 2)))


def two_digits(n: Column) -> Column:
    """An integer printed with at least two digits: 5 -> 05, 111 -> 111, -1 -> -1."""
    return F.when(n.between(0, 9), F.concat(F.lit("0"), n.cast("string"))).otherwise(n.cast("string"))


def clock_text(hour: Column, minute: Column) -> Column:
    return F.concat(two_digits(hour), F.lit(":"), two_digits(minute), F.lit(":00"))


def lenient_time_24h(raw: Column) -> Column:
    """``HH:mm:00`` text of the lenient reading, or null when unreadable."""
    hour, minute = lenient_hour_minute(raw)
    return clock_text(hour, minute)


def lenient_in_range(raw: Column) -> Column:
    """True when the lenient reading is a real clock time (00:00-23:59)."""
    hour, minute = lenient_hour_minute(raw)
    return F.coalesce(hour.between(0, 23) & minute.between(0, 59), F.lit(False))


def time_text_in_range(time_24h: Column) -> Column:
    """Range check on an ``HH:mm:00`` text produced by :func:`lenient_time_24h`."""
    return F.coalesce(time_24h.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:00$"), F.lit(False))


def strict_is_valid(raw: Column) -> Column:
    return F.coalesce(raw.rlike(_STRICT_CLOCK), F.lit(False))


def strict_parts(raw: Column) -> dict[str, Column]:
    """Hour, minute and meridiem of the strict reading (null when invalid)."""
    valid = strict_is_valid(raw)
    return {
        "is_valid": valid,
        "hour": F.when(valid, F.substring(raw, 1, 2).cast("int")),
        "minute": F.when(valid, F.substring(raw, 3, 2).cast("int")),
        "meridiem": F.when(valid, F.substring(raw, 5, 1)),
    }


def strict_hour_24(raw: Column) -> Column:
    """Hour bucket 0-23 of the strict reading, -1 when invalid or above 23."""
    p = strict_parts(raw)
    hour, meridiem = p["hour"], p["meridiem"]
    shifted = (
        F.when(meridiem.eqNullSafe("P") & (hour < 12), hour + 12)
        .when(meridiem.eqNullSafe("A") & (hour == 12), F.lit(0))
        .otherwise(hour)
    )
    return F.when(p["is_valid"] & (shifted <= 23), shifted).otherwise(F.lit(-1))


def strict_clock_label(raw: Column) -> Column:
    """``HH:mm`` of the strict reading, or ``Invalid``."""
    hour_24 = strict_hour_24(raw)
    minute = strict_parts(raw)["minute"]
    return F.when(hour_24 == -1, F.lit("Invalid")).otherwise(
        F.format_string("%02d:%02d", hour_24, minute)
    )
