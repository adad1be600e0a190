"""Time and place reports: heat maps, rollups, rolling averages, trends and
per-street mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.county import OTHER_COUNTY
from citeflow.functions.dates import FISCAL_YEAR_END, FISCAL_YEAR_START
from citeflow.operators.aggregates import count_by
from citeflow.plans.prepare import prepare_tickets, with_county, with_event_time

HOURS = list(range(24))


def weekday_hour_heatmap(prepared: DataFrame) -> DataFrame:
    """Tickets by ISO weekday (1 = Monday) and hour of the ticket timestamp.
    The pivot values are given, so no extra pass finds them."""
    t = with_event_time(prepared.where(F.col("violation_iso_timestamp").isNotNull()))
    x = t.select((F.weekday("t") + 1).alias("weekday"), F.hour("t").alias("hour"))
    p = x.groupBy("weekday").pivot("hour", HOURS).agg(F.count(F.lit(1)))
    return p.select("weekday", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}")
                                 for h in HOURS])


def county_month_rollup(prepared: DataFrame) -> DataFrame:
    """Tickets per county and month, per county, and of all; the last row exists without tickets too."""
    months = count_by(with_county(prepared).select("county_normalized", F.year("issue_date").alias("year"),
                                                   F.month("issue_date").alias("month")), ["county_normalized", "year", "month"])
    none = F.lit(None)
    counties = months.groupBy("county_normalized").agg(F.sum("count").alias("count"))
    total = months.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count"))
    return months.select(F.lit("county_month").alias("level"), "*").unionByName(
        counties.select(F.lit("county").alias("level"), "county_normalized", none.cast("int").alias("year"),
                        none.cast("int").alias("month"), "count")).unionByName(
        total.select(F.lit("all").alias("level"), none.cast("string").alias("county_normalized"), none.cast("int").alias("year"),
                     none.cast("int").alias("month"), "count"))


def daily_county_rolling(prepared: DataFrame, first=FISCAL_YEAR_START, last=FISCAL_YEAR_END,
                         days: int = 7) -> DataFrame:
    """Zero-filled daily tickets per county over [first, last] with a trailing
    ``days``-day mean.  The (county, day) grid is generated by exploding a
    date sequence per county, never by a cross join."""
    x = with_county(prepared)
    counties = x.select("county_normalized").distinct()
    grid = counties.select("county_normalized",
                           F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    in_range = x.where(F.col("issue_date").between(F.lit(first), F.lit(last)))
    daily = count_by(in_range.withColumnRenamed("issue_date", "day"), ["county_normalized", "day"], "tickets")
    filled = grid.join(daily, on=["county_normalized", "day"], how="left").withColumn(
        "tickets", F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("county_normalized").orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return filled.withColumn("rolling_7d_avg", F.avg("tickets").over(w))


def monthly_county_trend(prepared: DataFrame) -> DataFrame:
    x = with_county(prepared.where(F.col("issue_date").isNotNull()))
    m = count_by(x.select("county_normalized", F.year("issue_date").alias("year"),
                          F.month("issue_date").alias("month")), ["county_normalized", "year", "month"])
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("county_normalized").orderBy("_idx")
    m = m.withColumn("_idx", idx).withColumns({"_pidx": F.lag("_idx").over(w), "_pc": F.lag("count").over(w)})
    prev = F.when(F.col("_pidx") == F.col("_idx") - 1, F.col("_pc"))
    m = m.withColumn("prev_count", prev)
    change = F.col("count") - F.col("prev_count")
    return m.select("county_normalized", "year", "month", "count", "prev_count", change.alias("change"),
                    (change / F.col("prev_count")).alias("pct_change"))


def street_rank_by_county(prepared: DataFrame, k: int = 10) -> DataFrame:
    x = with_county(prepared.where(F.col("street_name").isNotNull()))
    c = count_by(x, ["county_normalized", "street_name"])
    w = Window.partitionBy("county_normalized").orderBy(F.col("count").desc())
    return c.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def street_code_mix(prepared: DataFrame) -> DataFrame:
    """Per street: tickets, distinct codes and the most common code (ties to
    the smaller code).  Counted per (street, code) first, so no street's rows
    are ever gathered in one place."""
    x = prepared.where(F.col("street_name").isNotNull())
    per_code = count_by(x, ["street_name", "violation_code"], "n")
    coded = F.col("violation_code").isNotNull()
    best = F.min(F.when(coded, F.struct((-F.col("n")).alias("neg"), F.col("violation_code").alias("code"))))
    g = per_code.groupBy("street_name").agg(
        F.sum("n").cast("bigint").alias("tickets"),
        F.count("violation_code").alias("distinct_codes"),
        best.alias("_best"))
    return g.select("street_name", "tickets", "distinct_codes", F.col("_best.code").alias("top_code"),
                    F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias("top_code_tickets"))


def violation_code_counts(prepared: DataFrame) -> DataFrame:
    c = count_by(prepared, ["violation_code"], "tickets")
    # The window spans the aggregated table: one row per distinct code.
    return c.withColumn("share", F.col("tickets") / F.sum("tickets").over(Window.partitionBy()))


def monthly_count_completeness(tickets: DataFrame) -> DataFrame:
    """How many tickets of each issue month became known with each month's
    deliveries, and which share of the month's tickets was known by then.  A
    ticket is known from its first delivery on; undated ones form a month."""
    prepared = prepare_tickets(tickets, earliest=["loaded_at"])
    new = prepared.groupBy(F.year("issue_date").alias("year"), F.month("issue_date").alias("month"),
                           F.date_format("first_loaded_at", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("new_tickets"))
    # At most a row for each issue month and load month.
    months = Window.partitionBy("year", "month")
    known = F.sum("new_tickets").over(months.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0))
    return new.select("*", known.alias("known_tickets"), (known / F.sum("new_tickets").over(months)).alias("share_known"))


def county_gap_fill(prepared: DataFrame) -> DataFrame:
    """Tickets per county before and after those in OTHER move to the usual county of their street.

    That is the county of more than half of the street's tickets outside OTHER.
    Tickets are first counted by street and county; all else works on the counts."""
    counts = count_by(with_county(prepared), ["street_name", "county_normalized"])
    known = (F.col("county_normalized") != OTHER_COUNTY) & (F.col("street_name") != "")
    usual = counts.where(known).groupBy("street_name").agg(
        F.sum("count").alias("all"), F.max(F.struct("count", "county_normalized")).alias("most")).where("2 * most.count > all")
    placed = counts.join(usual.select("street_name", F.col("most.county_normalized").alias("usual")), on="street_name", how="left")
    moves = (F.col("county_normalized") == OTHER_COUNTY) & F.col("usual").isNotNull()
    none = F.lit(0).cast("bigint")
    sides = placed.select(F.inline(F.array(
        F.struct("county_normalized", F.col("count").alias("reported"), none.alias("moved_in"), F.when(moves, none).otherwise(
            F.col("count")).alias("count")),
        F.struct(F.when(moves, F.col("usual")).otherwise(F.col("county_normalized")).alias("county_normalized"), none.alias("reported"),
                 F.when(moves, F.col("count")).otherwise(none).alias("moved_in"),
                 F.when(moves, F.col("count")).otherwise(none).alias("count")))))
    return sides.groupBy("county_normalized").agg(*(F.sum(c).alias(c) for c in ("reported", "moved_in", "count")))
