"""Dimension joins.

None is marked for broadcast: Spark broadcasts a side whose size in bytes is
under its threshold, as planned or as found at run time, and shuffles others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_agency_name(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of the agency name by exact code; unknown codes keep their
    rows with a null name."""
    return df.join(lookup.select("issuing_agency", "agency_name"), on="issuing_agency", how="left")
