"""Data-quality audits of the raw citation table.

They read every delivered row (copies included) and answer what is wrong with
the data before any report trusts it: missing values, unreadable clocks and
dates, duplicate deliveries, spelling variants and amendments that point
nowhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.functions.clock import lenient_hour_minute, lenient_time_24h, strict_hour_24
from citeflow.functions.dates import FISCAL_YEAR_END, FISCAL_YEAR_START, parse_issue_date
from citeflow.functions.text import canonical_text, is_blank
from citeflow.operators.aggregates import count_by
from citeflow.plans.prepare import IDENTITY, PLACEHOLDER_PLATES, parse_tickets


def ticket_quality_profile(tickets: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blank texts and distinct non-null values.

    Columns are unpivoted to (column, value) pairs and counted per pair first,
    so each distinct value is one row before the per-column totals; a value
    that fills a third of a column is pre-aggregated on the map side."""
    cells = []
    for field in tickets.schema.fields:
        is_text = isinstance(field.dataType, T.StringType)
        cells.append(F.struct(F.lit(field.name).alias("column_name"),
                              F.col(field.name).cast("string").alias("value"),
                              F.lit(is_text).alias("is_text")))
    long = tickets.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    per_value = long.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & is_blank(F.col("value"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    return profile.select("column_name", *[F.col(c).cast("bigint").alias(c)
                                           for c in ("rows", "null_count", "blank_count", "distinct_count")])


def _clock_values(tickets: DataFrame) -> DataFrame:
    values = count_by(tickets, ["violation_time"], "tickets")
    hour, minute = lenient_hour_minute(F.col("violation_time"))
    return values.withColumns({
        "_lh": hour, "_lm": minute,
        "_t24": lenient_time_24h(F.col("violation_time")),
        "hour_24": strict_hour_24(F.col("violation_time")),
    }).withColumn("_ok", F.col("_lh").between(0, 23) & F.col("_lm").between(0, 59))


def clock_failure_classes(tickets: DataFrame) -> DataFrame:
    v = _clock_values(tickets)
    lenient_class = (F.when(F.col("violation_time").isNull(), "missing")
                     .when(F.col("_t24").isNull(), "unparsed")
                     .when(~F.col("_ok"), "out_of_range")
                     .otherwise("in_range"))
    classed = v.select(lenient_class.alias("lenient_class"), (F.col("hour_24") != -1).alias("strict_valid"),
                       "tickets")
    return classed.groupBy("lenient_class", "strict_valid").agg(F.sum("tickets").cast("bigint").alias("tickets"))


def parser_disagreements(tickets: DataFrame) -> DataFrame:
    v = _clock_values(tickets)
    lenient = F.when(F.col("_ok"), F.col("_lh"))
    strict = F.when(F.col("hour_24") != -1, F.col("hour_24"))
    x = v.select("violation_time", lenient.alias("lenient_hour"), strict.alias("strict_hour"), "tickets")
    differ = ~F.col("lenient_hour").eqNullSafe(F.col("strict_hour"))
    return x.where(differ)


def _shared(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys, nulls equal, another row has too.  Counting distinct
    values multiplies its input, so the many rows that stand alone go first."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return rows.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


def dedup_collision_report(tickets: DataFrame) -> DataFrame:
    """Ticket identities shared by two or more raw rows, with how many distinct
    citation numbers, makes, counties, agencies and dates those rows carry."""
    parsed = parse_tickets(tickets).select(
        *IDENTITY, "summons_number", "vehicle_make", "violation_county", "issuing_agency", "issue_date")
    return _shared(parsed, IDENTITY).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("summons_number").alias("distinct_summons"),
        F.count_distinct("vehicle_make").alias("distinct_makes"),
        F.count_distinct("violation_county").alias("distinct_counties"),
        F.count_distinct("issuing_agency").alias("distinct_agencies"),
        F.count_distinct("issue_date").alias("distinct_dates"),
    )


def cross_day_merges(collisions: DataFrame) -> DataFrame:
    return collisions.where(
        F.col("violation_iso_timestamp").isNull() & F.col("hidden_time").isNull() & (F.col("distinct_dates") >= 2)
    ).select("plate_id", "street_name", "violation_code", "raw_rows", "distinct_dates")


def issue_date_range_audit(tickets: DataFrame, first=FISCAL_YEAR_START, last=FISCAL_YEAR_END) -> DataFrame:
    values = count_by(tickets, ["issue_date"], "tickets").withColumn("_d", parse_issue_date(F.col("issue_date")))
    d = F.col("_d")
    cls = (F.when(F.col("issue_date").isNull(), "missing")
           .when(d.isNull(), "unparseable")
           .when(d < F.lit(first), "before_year")
           .when(d > F.lit(last), "after_year")
           .otherwise("in_year"))
    return values.withColumn("date_class", cls).groupBy("date_class").agg(
        F.sum("tickets").cast("bigint").alias("tickets"), F.min("_d").alias("min_date"), F.max("_d").alias("max_date"))


def street_name_variants(tickets: DataFrame) -> DataFrame:
    """Street spellings that differ only in case or white space.  Spellings
    are counted per raw value first; the canonical form is computed once per
    distinct spelling."""
    per_spelling = count_by(tickets.where(F.col("street_name").isNotNull()), ["street_name"], "n")
    canon = per_spelling.withColumn("canonical", canonical_text(F.col("street_name"))).where(F.col("canonical") != "")
    g = canon.groupBy("canonical").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("bigint").alias("tickets"),
        F.sort_array(F.collect_list("street_name")).alias("spellings"),
    )
    return g.where(F.col("variants") >= 2)


def placeholder_plate_report(tickets: DataFrame, placeholders=PLACEHOLDER_PLATES) -> DataFrame:
    per_plate = count_by(tickets, ["plate_id"], "n")
    p = F.col("plate_id")
    cls = (F.when(p.isNull(), "missing")
           .when(p.isin(*placeholders), "placeholder")
           .when(p.rlike(r"(?U)^\s") | p.rlike(r"(?U)\s$"), "padded")
           .when(p.rlike(r"\p{Ll}"), "lower_case")
           .otherwise("regular"))
    return per_plate.withColumn("plate_class", cls).groupBy("plate_class").agg(
        F.sum("n").cast("bigint").alias("tickets"), F.count("plate_id").alias("plates"))


def late_arrivals(tickets: DataFrame, late_after_days: int = 30) -> DataFrame:
    delay = F.datediff(F.to_date("loaded_at"), parse_issue_date(F.col("issue_date")))
    x = tickets.select(F.date_format("loaded_at", "yyyy-MM").alias("load_month"), delay.alias("delay_days"))
    return x.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay_days").alias("dated_rows"),
        F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def duplicate_deliveries(tickets: DataFrame) -> DataFrame:
    content = [c for c in tickets.columns if c not in ("source_file", "loaded_at")]
    return _shared(tickets, ["summons_number"]).groupBy("summons_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def registration_state_counts(tickets: DataFrame, placeholders=PLACEHOLDER_PLATES) -> DataFrame:
    usable = F.col("plate_id").isNotNull() & ~F.col("plate_id").isin(*placeholders)
    return tickets.groupBy("registration_state").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct(F.when(usable, F.col("plate_id"))).alias("plates"),
    )


def unknown_agency_codes(tickets: DataFrame, lookup: DataFrame) -> DataFrame:
    per_code = tickets.where(F.col("issuing_agency").isNotNull()).groupBy("issuing_agency").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("source_file").alias("files"))
    known = lookup.select("issuing_agency")
    return per_code.join(known, on="issuing_agency", how="left_anti")


def amendment_orphans(tickets: DataFrame, amendments: DataFrame) -> DataFrame:
    distinct = amendments.dropDuplicates()
    citations = tickets.select("summons_number").distinct()
    orphans = distinct.join(citations, on="summons_number", how="left_anti")
    return orphans.select("amendment_id", "summons_number", "amended_at", "action")
