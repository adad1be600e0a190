"""Approximate and sampled reports.

These trade exactness for bounded memory: HyperLogLog++ sketches for
distinct plates, Greenwald-Khanna quantile summaries for daily counts, and a
hash-based Bernoulli sample.  All run as ordinary partial/final aggregates,
so their state per group stays small however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.operators.aggregates import count_by
from citeflow.plans.prepare import usable_plates, with_county
from citeflow.plans.reports import agency_daily_counts

# Relative standard deviation of the distinct-count sketch; 0.5% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summaries (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_plates_county_month(prepared: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    x = with_county(usable_plates(prepared)).select(
        "county_normalized", F.year("issue_date").alias("year"), F.month("issue_date").alias("month"), "plate_id")
    return x.groupBy("county_normalized", "year", "month").agg(
        F.approx_count_distinct("plate_id", rsd).alias("approx_plates"), F.count(F.lit(1)).alias("tickets"))


def approx_daily_count_quantiles(prepared: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    daily = agency_daily_counts(prepared)
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    g = daily.groupBy("issuing_agency").agg(F.count(F.lit(1)).alias("active_days"), q.alias("_q"))
    return g.select("issuing_agency", "active_days", *[F.col("_q")[i].cast("bigint").alias(n)
                                                       for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_streets(prepared: DataFrame, share: float = 0.001) -> DataFrame:
    """Every street with at least ``share`` of the (non-null street) tickets.

    Counts are exact: the per-street count is a partial/final aggregate whose
    map-side step already bounds memory by the number of distinct streets per
    partition, so no sketch is needed to meet the error bound.  The total is
    one global count, passed to the filter as a number."""
    named = prepared.where(F.col("street_name").isNotNull())
    total = named.count()
    counts = count_by(named, ["street_name"], "approx_count")
    return counts.where(F.col("approx_count") >= F.lit(share * total))


def stratified_ticket_sample(prepared: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each prepared row kept independently with probability ``fraction``.

    The draw is a hash of the row's content and the seed, so the same seed and
    input give the same rows however the data is partitioned; because every
    county's rows are drawn with the same probability, each county's sample
    size concentrates around ``fraction`` of its rows."""
    x = with_county(prepared)
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in prepared.columns]).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return x.where(u < fraction)
