"""Plan shapes that matter at scale, and laws between reports."""

import pytest
from pyspark.sql import functions as F

from citeflow import queries as q
from citeflow.plans import reports
from citeflow.plans.prepare import prepare_tickets
from citeflow.sources.tables import read_tickets


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast(spark, sf0001):
    df = q.agency_daily_stats(spark, sf0001)
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)


def test_top_k_is_take_ordered(spark, sf0001):
    df = reports.street_hotspots(q.prepared_tickets(spark, sf0001)).limit(10)
    assert "TakeOrderedAndProject" in plan_text(df)


def test_scan_prunes_columns_and_pushes_plate_filter(spark, sf0001):
    df = q.offender_tickets(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(plate_id), Not(EqualTo(plate_id,BLANKPLATE))]" in text
    assert "summons_number" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_dedup_has_map_side_reduction(spark, sf0001):
    text = plan_text(q.prepared_tickets(spark, sf0001))
    before_exchange = text.split("Exchange")[1]
    assert "partial_min" in before_exchange
    from citeflow.operators.dedup import deduplicate
    from citeflow.plans.prepare import IDENTITY, SURVIVOR_ORDER, parse_tickets

    windowed = deduplicate(parse_tickets(read_tickets(spark, sf0001)), IDENTITY, SURVIVOR_ORDER, method="window")
    assert "WindowGroupLimit" in plan_text(windowed).split("Exchange")[1]


def test_report_sums(spark, sf001):
    prepared = q.prepared_tickets(spark, sf001).cache()
    n = prepared.count()
    for report in (reports.street_hotspots, reports.county_hotspots, reports.monthly_hotspots,
                   reports.hourly_hotspots):
        assert report(prepared).agg(F.sum("count")).first()[0] == n
    offenders = reports.offender_tickets(prepared)
    repeats = reports.repeat_offenders(offenders)
    assert repeats.drop("violation_count").exceptAll(offenders).count() == 0
    daily = reports.agency_daily_counts(prepared).agg(F.sum("count")).first()[0]
    lookup = spark.read.parquet(f"{sf001}/agency_codes.parquet")
    assert reports.agency_county_counts(prepared, lookup).agg(F.sum("count")).first()[0] == daily
    prepared.unpersist()


def test_dedup_is_idempotent(spark, sf0001):
    prepared = q.prepared_tickets(spark, sf0001)
    assert prepare_tickets_again(prepared).count() == prepared.count()


def prepare_tickets_again(prepared):
    from citeflow.operators.dedup import deduplicate
    from citeflow.plans.prepare import IDENTITY, SURVIVOR_ORDER, with_hidden_time

    return deduplicate(with_hidden_time(prepared), IDENTITY, SURVIVOR_ORDER)


@pytest.mark.parametrize("conf", [
    {"spark.sql.session.timeZone": "America/New_York"},
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
])
def test_results_ignore_session_settings(spark, sf0001, conf):
    base = sorted(map(tuple, q.prepared_tickets(spark, sf0001).collect()), key=str)
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        again = sorted(map(tuple, prepare_tickets(read_tickets(spark, sf0001).repartition(5)).collect()), key=str)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert again == base
