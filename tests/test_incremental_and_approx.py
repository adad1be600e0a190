"""Incremental maintenance, approximate reports, sampling and export."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

import oracle
from citeflow import queries as q
from citeflow.plans import approx, export, incremental, reports
from citeflow.plans.prepare import prepare_tickets
from citeflow.plans.reference_sql import reference_sql
from citeflow.sources.tables import TICKET_COLUMNS, read_tickets
from test_golden import golden_tickets


def delivered_golden(spark):
    """The golden rows spread over four deliveries, the last one late and
    repeating two earlier rows (made up for the test)."""
    g = golden_tickets(spark).withColumn("_i", F.monotonically_increasing_id())
    rows = g.collect()
    out = []
    for i, r in enumerate(rows):
        day = 1 + (i % 3)
        out.append({**r.asDict(), "loaded_at": dt.datetime(2014, 5, day, 2), "source_file": f"f{day}.csv"})
    for r in rows[:2]:
        out.append({**r.asDict(), "loaded_at": dt.datetime(2014, 9, 1, 2), "source_file": "late.csv"})
    df = spark.createDataFrame(out).drop("_i")
    for c in TICKET_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("summons_number", F.monotonically_increasing_id()).withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp_ntz"))


def test_incremental_runs_match_full_recomputation(spark):
    tickets = delivered_golden(spark).cache()
    state_dir = tempfile.mkdtemp(prefix="state-")
    loads = sorted(r.loaded_at for r in tickets.select("loaded_at").distinct().collect())
    for hi in loads:
        # one run per delivery, each time with a new state object, as after a restart
        state = incremental.PreparedState(spark, state_dir)
        _, through = state.progress()
        cond = F.col("loaded_at") <= F.lit(hi)
        if through is not None:
            cond = cond & (F.col("loaded_at") > F.lit(through))
        state.apply(tickets.where(cond), hi)
        seen = tickets.where(F.col("loaded_at") <= F.lit(hi))
        want = sorted((tuple(r) for r in reports.monthly_hotspots(prepare_tickets(seen)).collect()), key=str)
        got = sorted((tuple(r) for r in incremental.maintained_monthly_hotspots(state).collect()), key=str)
        assert got == want
        docs = incremental.published_offender_documents(state)
        assert docs.count() == reports.offender_tickets(prepare_tickets(seen)).count()
        assert docs.select("doc_id").distinct().count() == docs.count()
    again = incremental.maintain(spark, tickets, state_dir)
    assert again.progress()[0] == len(loads) - 1
    tickets.unpersist()


def test_maintained_counts_match_monthly_hotspots(spark, sf0001):
    state = incremental.maintain(spark, read_tickets(spark, sf0001), tempfile.mkdtemp(prefix="state-"), group="quarter",
                                 derived=("monthly_counts",))
    oracle.assert_same_rows(incremental.maintained_monthly_hotspots(state), oracle.duck(sf0001),
                            reference_sql("monthly_hotspots"))


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r.county_normalized, r.year, r.month): r.approx_plates
           for r in q.approx_distinct_plates_county_month(spark, sf001).collect()}
    con = oracle.duck(sf001)
    exact = {(r[0], r[1], r[2]): r[3] for r in con.execute(f"""
        SELECT county_normalized, year, month, count(DISTINCT plate_id) FROM (
          SELECT {{county}} AS county_normalized, CAST(year(issue_date) AS INT) AS year,
                 CAST(month(issue_date) AS INT) AS month, plate_id FROM offender_base) GROUP BY 1, 2, 3
    """.replace("offender_base", "(" + reference_sql("prepared_tickets") + ") WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'")
        .replace("{county}", open(os.path.join(os.path.dirname(approx.__file__), "sql", "county_of.sql")).read()))
        .fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), k


def test_quantiles_follow_ranks(spark, sf001):
    daily = {}
    for r in q.agency_daily_counts(spark, sf001).collect():
        daily.setdefault(r.issuing_agency, []).append(r["count"])
    for r in q.approx_daily_count_quantiles(spark, sf001).collect():
        values = sorted(daily[r.issuing_agency])
        n = len(values)
        assert r.active_days == n and r.p50 <= r.p90 <= r.p99
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - target) <= max(0.01 * n, 0) for rank in ranks) or (
                n <= 100 and values[target - 1] == v)


def test_heavy_hitter_streets(spark, sf001):
    counts = {r.street_name: r["count"] for r in q.street_hotspots(spark, sf001).collect() if r.street_name is not None}
    n = sum(counts.values())
    got = {r.street_name: r.approx_count for r in q.approx_top_streets(spark, sf001).collect()}
    for s, c in counts.items():
        if c >= 0.001 * n:
            assert s in got
        if c < 0.0009 * n:
            assert s not in got
    for s, c in got.items():
        assert abs(c - counts[s]) <= 0.0001 * n


def test_sample_is_deterministic_and_stratified(spark, sf001):
    a = q.stratified_ticket_sample(spark, sf001)
    b = q.stratified_ticket_sample(spark, sf001).repartition(3)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    sizes = {r.county_normalized: r["count"] for r in a.groupBy("county_normalized").count().collect()}
    totals = {r.county_normalized: r["count"] for r in q.county_hotspots(spark, sf001).collect()}
    for county, n in totals.items():
        assert abs(sizes.get(county, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_export_round_trip_and_rerun(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "by-month")
    prepared = q.prepared_tickets(spark, sf0001)
    first = sorted(map(tuple, export.export_by_month(spark, prepared, target).collect()), key=str)
    second = sorted(map(tuple, export.export_by_month(spark, prepared, target).collect()), key=str)
    assert first == second
    back = spark.read.parquet(target)
    assert back.count() == prepared.count()
    monthly = {(r.year, r.month): r["count"] for r in q.monthly_hotspots(spark, sf0001).collect()}
    assert {(y, m): n for y, m, n in first} == monthly
