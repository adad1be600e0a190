"""Numeric codes typed as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_as_int(raw: Column) -> Column:
    """Trimmed text as an optionally signed ASCII integer (``07`` is 7);
    anything else (``38.0``, ``N/A``, overflow) is null."""
    t = F.trim(raw)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def digits_as_long(raw: Column) -> Column:
    """A field of ASCII digits as a 64-bit integer, else null."""
    return F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))
