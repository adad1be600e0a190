"""Agency activity reports beyond the published daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.clock import strict_hour_24
from citeflow.operators.aggregates import count_by
from citeflow.operators.joins import with_agency_name
from citeflow.plans.prepare import with_county
from citeflow.plans.reports import agency_daily_counts, agency_tickets


def agency_county_share(prepared: DataFrame) -> DataFrame:
    """Each agency's share of a county's tickets and each county's share of an
    agency's tickets.  The windows run over the aggregated (agency, county)
    table, which has at most six rows per agency."""
    counts = count_by(with_county(agency_tickets(prepared)), ["issuing_agency", "county_normalized"])
    by_county = Window.partitionBy("county_normalized")
    by_agency = Window.partitionBy("issuing_agency")
    return counts.select(
        "issuing_agency", "county_normalized", "count",
        (F.col("count") / F.sum("count").over(by_county)).alias("share_of_county"),
        (F.col("count") / F.sum("count").over(by_agency)).alias("share_of_agency"),
    )


def agency_coverage(prepared: DataFrame, lookup: DataFrame) -> DataFrame:
    x = with_county(agency_tickets(prepared))
    g = x.groupBy("issuing_agency").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("county_normalized").alias("counties"),
        F.count_distinct("street_name").alias("streets"),
        F.min("issue_date").alias("first_date"),
        F.max("issue_date").alias("last_date"),
    )
    return with_agency_name(g, lookup).select(
        "issuing_agency", "agency_name", "tickets", "counties", "streets", "first_date", "last_date")


def agency_daily_anomalies(prepared: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Agency days more than ``sigmas`` sample standard deviations above the
    agency's mean daily count.  The daily table has one row per agency and
    active day, so the per-agency window is bounded by the number of days."""
    daily = agency_daily_counts(prepared)
    w = Window.partitionBy("issuing_agency")
    x = daily.withColumns({"mean_per_day": F.avg("count").over(w),
                           "stddev_per_day": F.stddev_samp("count").over(w)})
    x = x.where(F.col("stddev_per_day").isNotNull() & (F.col("stddev_per_day") > 0)
                & (F.col("count") > F.col("mean_per_day") + sigmas * F.col("stddev_per_day")))
    return x.select("issuing_agency", "issue_date", "count", "mean_per_day", "stddev_per_day",
                    ((F.col("count") - F.col("mean_per_day")) / F.col("stddev_per_day")).alias("z_score"))


def agency_county_cube(prepared: DataFrame) -> DataFrame:
    """Tickets per agency and county, per agency, per county, and of all; the last row exists without tickets too."""
    pairs = count_by(with_county(agency_tickets(prepared)), ["issuing_agency", "county_normalized"])
    sums = pairs.groupingSets([["issuing_agency", "county_normalized"], ["issuing_agency"], ["county_normalized"]],
                              "issuing_agency", "county_normalized").agg(
        F.sum("count").alias("count"), (F.grouping("issuing_agency") == 1).alias("agency_total"),
        (F.grouping("county_normalized") == 1).alias("county_total"))
    total = pairs.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count")).select(
        F.lit(None).cast("string").alias("issuing_agency"), F.lit(None).cast("string").alias("county_normalized"),
        F.lit(True).alias("agency_total"), F.lit(True).alias("county_total"), "count")
    return sums.select(*total.columns).unionByName(total)


def agency_hourly_profile(prepared: DataFrame) -> DataFrame:
    """Tickets per agency and strict hour of day (-1 for unreadable clocks),
    with the hour's share of the agency's tickets, to compare shift patterns.
    The share window runs over the aggregated table (at most 25 rows per
    agency)."""
    x = prepared.where(F.col("issuing_agency").isNotNull()).select(
        "issuing_agency", strict_hour_24(F.col("violation_time")).alias("hour_24"))
    counts = count_by(x, ["issuing_agency", "hour_24"], "tickets")
    return counts.withColumn("share_of_agency",
                             F.col("tickets") / F.sum("tickets").over(Window.partitionBy("issuing_agency")))
