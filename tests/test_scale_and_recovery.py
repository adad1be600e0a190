"""Behaviour that only shows with hot keys, long values, odd zones, replays and failed writes."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from citeflow.functions.dates import iso_text_to_timestamp, start_of_hour
from citeflow.operators.aggregates import keep_frequent
from citeflow.operators.components import connected_components
from citeflow.plans import jobs
from citeflow.plans.agency import agency_county_cube
from citeflow.plans.audits import dedup_collision_report, duplicate_deliveries
from citeflow.plans.calendar import county_month_rollup
from citeflow.plans.export import export_by_month
from citeflow.plans.prepare import prepare_tickets
from citeflow.session import stage
from citeflow.sources.csv_files import read_tickets_csv
from citeflow.sources.csv_lines import bind_fields, classify_lines, ingest_ticket_lines
from citeflow.sources.tables import TICKET_SCHEMA


@pytest.fixture
def settings(spark):
    changed = {}

    def change(**new):
        for key, value in new.items():
            key = key.replace("_", ".")
            changed.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield change
    for key, value in changed.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_hot_plate_is_split(spark, settings):
    settings(**{"spark_sql_autoBroadcastJoinThreshold": "-1", "spark_sql_adaptive_autoBroadcastJoinThreshold": "-1",
                "spark_sql_adaptive_advisoryPartitionSizeInBytes": "20k", "spark_sql_adaptive_skewJoin_skewedPartitionFactor": "1.5",
                "spark_sql_adaptive_skewJoin_skewedPartitionThresholdInBytes": "20k"})
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, "FLEET").otherwise(F.col("id").cast("string")).alias("plate"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("other")).repartition(16)
    found = keep_frequent(rows, "plate", 5, "n")
    assert found.count() == 40_000
    found.write.format("noop").mode("overwrite").save()
    found.collect()
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i * 7919 % 997, (i + 1) * 7919 % 997) for i in range(400)], "src long, dst long")
    found = connected_components(spark, edges).collect()
    assert len(found) == 401 and {r.component for r in found} == {min(r.node for r in found)}


def test_a_million_characters_in_quotes(spark):
    lines = [("f", 1, "Plate ID,Street Name"), ("f", 2, 'A1,"' + 'x""' * 300_000 + '"'), ("f", 3, 'A2,"' + "x" * 1_000_000)]
    lines = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    assert {r.line_number: r.outcome for r in classify_lines(lines).collect()} == {1: "header", 2: "parsed", 3: "bad_quote"}
    assert len(ingest_ticket_lines(lines).first().street_name) == 600_000


def test_fields_are_looked_up_by_name_once_per_file(spark):
    lines = [("f", 1, "Plate ID,Color,Summons Number"), ("f", 2, "A1,,7"), ("f", 3, '"A,2",RED,8')]
    lines = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    bound = bind_fields(stage(spark, classify_lines(lines), "classified"))
    assert {(r.plate_id, r.summons_number, r.street_name) for r in bound.collect()} == {("A1", 7, None), ("A,2", 8, None)}
    assert "array_position" not in bound._jdf.queryExecution().optimizedPlan().toString()


def test_csv_files_are_bound_by_their_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    files = {"a": "Summons Number,Plate ID,Street Name\n7,P1,\"Main\n\"\"St\"\"\"\n",
             "b": "﻿Street Name,Vehicle Color,Summons Number,Plate ID\n Side St ,RED,not a number,P2\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name + ".csv"), "w", encoding="utf-8") as f:
            f.write(text)
    got = {r.plate_id: (r.summons_number, r.street_name, r.vehicle_color) for r in read_tickets_csv(spark, folder).collect()}
    assert got == {"P1": (7, 'Main\n"St"', None), "P2": (None, " Side St ", "RED")}


def test_large_csv_files_are_read_by_many_tasks(spark, settings):
    settings(spark_sql_files_maxPartitionBytes="64k")
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, more in (("plain", ""), ("broken", '5000,"two\nlines",PAS,yes\n')):
        with open(os.path.join(folder, name + " 1.csv"), "w", encoding="utf-8") as f:
            f.write("Violation Code,Street Name,Plate Type,Vehicle Year\n" + "".join(f"{i},Elm,{i}.5,\n" for i in range(20000)) + more)
    plain = read_tickets_csv(spark, folder + "/plain 1.csv", infer_schema=True)
    assert plain.rdd.getNumPartitions() > 3 and plain.where("street_name = 'Elm'").count() == 20000
    kinds = dict(plain.dtypes)
    assert (kinds["violation_code"], kinds["plate_type"], kinds["street_name"], kinds["vehicle_year"]) == ("int", "double", "string", "string")
    both = read_tickets_csv(spark, folder)
    assert both.count() == 40001 and both.where("street_name = 'two\nlines'").count() == 1


def test_totals_without_tickets(spark):
    none = prepare_tickets(spark.createDataFrame([], TICKET_SCHEMA))
    assert [tuple(r) for r in county_month_rollup(none).collect()] == [("all", None, None, None, 0)]
    assert [tuple(r) for r in agency_county_cube(none).collect()] == [(None, None, True, True, 0)]


def test_times_in_the_missing_hour(spark, settings):
    settings(spark_sql_session_timeZone="America/New_York")
    time = iso_text_to_timestamp(F.lit("2014-03-09T02:30:00Z"))
    got = spark.range(1).select(time.cast("string"), start_of_hour(time).cast("string")).first()
    assert tuple(got) == ("2014-03-09 02:30:00", "2014-03-09 02:00:00")


def test_export_deals_a_month_to_as_many_files_as_it_needs(spark, settings):
    settings(spark_sql_adaptive_coalescePartitions_enabled="false")
    target = tempfile.mkdtemp(prefix="export-") + "/out"
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, F.lit("2014-03-05").cast("date")).alias("issue_date"))
    counts = {(r.year, r.month): r.rows for r in export_by_month(spark, rows, target, 100).collect()}
    assert counts == {(2014, 3): 900, (None, None): 100}
    assert spark.read.parquet(target).where("month = 3").select(F.input_file_name()).distinct().count() > 1


def test_tickets_of_one_large_file_part_are_prepared_in_several_tasks(spark, settings, monkeypatch):
    settings(spark_sql_adaptive_advisoryPartitionSizeInBytes="16k", spark_sql_adaptive_coalescePartitions_minPartitionSize="1k")
    given = {"plate_id": F.col("id").cast("string"), "issue_date": F.lit("03/05/2014"), "violation_time": F.lit("0900A")}
    fields = spark.createDataFrame([], TICKET_SCHEMA).schema
    tickets = spark.range(0, 20000, 1, 1).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    tasks = []

    def prepare(rows):
        tasks.append(rows.select("plate_id", F.spark_partition_id().alias("task")).agg(F.count_distinct("task")).first()[0])
        return prepare_tickets(rows)

    monkeypatch.setattr(jobs, "prepare_tickets", prepare)
    with jobs.staged_prepared(spark, tickets, verbose=False) as prepared:
        assert prepared.count() == 20000
    assert tasks[0] > 1


def test_dedup_collision_report_counts_distinct_values_of_shared_rows_only(spark):
    report = dedup_collision_report(spark.createDataFrame([], TICKET_SCHEMA).union(spark.createDataFrame([], TICKET_SCHEMA)))
    plan = report._jdf.queryExecution().analyzed().toString()
    assert plan.index("count(distinct") < plan.index("Filter (_n") < plan.index("Window")


def test_duplicate_deliveries_counts_distinct_values_of_shared_rows_only(spark):
    report = duplicate_deliveries(spark.createDataFrame([], TICKET_SCHEMA).union(spark.createDataFrame([], TICKET_SCHEMA)))
    plan = report._jdf.queryExecution().analyzed().toString()
    assert plan.index("count(distinct") < plan.index("Filter (_n") < plan.index("Window")
