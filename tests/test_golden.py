"""The hand-checkable fifteen-row ticket file, from prepared tickets to the
published datasets."""

import os
import tempfile

from pyspark.sql import functions as F

from citeflow.plans import reports
from citeflow.plans.prepare import prepare_tickets
from citeflow.sources.lookups import agency_lookup

HEADER = ("plate_id", "plate_type", "vehicle_make", "street_name", "violation_code", "issue_date",
          "violation_time", "violation_county", "issuing_agency")
ROWS = """AAA1,PAS,FORD,Broadway,21,03/05/2014,0830A,NY,T
AAA1,PAS,FORD,Broadway,21,03/05/2014,0830A,NY,T
AAA1,PAS,FORD,Broadway,21,03/05/2014,0130P,NYC,T
AAA1,PAS,FORD,Broadway,38,03/05/2014,1200A,NY,T
AAA1,PAS,FORD,Main St,21,03/06/2014,1200P,Q,T
AAA1,PAS,FORD,Main St,21,04/01/2014,0130p,QUEEN,P
BBB2,COM,BMW,Broadway,14,03/05/2014,2530A,K,S
BBB2,COM,BMW,Broadway,14,04/01/2014,0875A,K,S
BBB2,COM,BMW,Main St,14,03/06/2014,0830,ny,8
BBB2,COM,BMW,,14,03/06/2014,0900A,,
BBB2,COM,BMW,Main St,14,,0900A,BX,T
BLANKPLATE,PAS,,Broadway,21,03/06/2014,0830A,R,T
,PAS,,Broadway,21,04/01/2014,0830A,RC,P
,PAS,,Main St,21,,0900A,BX,T
,PAS,,Main St,21,,1000A,BX,T"""


def golden_tickets(spark):
    rows = [tuple(v if v != "" else None for v in line.split(",")) for line in ROWS.splitlines()]
    schema = ", ".join(f"{c} string" for c in HEADER)
    return spark.createDataFrame(rows, schema)


def counts(df, *keys):
    return {tuple(r[k] for k in keys): r["count"] for r in df.collect()}


def test_golden_reports(spark):
    prepared = prepare_tickets(golden_tickets(spark)).cache()
    assert prepared.count() == 13
    offenders = reports.offender_tickets(prepared)
    assert offenders.count() == 9
    repeats = reports.repeat_offenders(offenders).collect()
    assert len(repeats) == 5 and {r.plate_id for r in repeats} == {"AAA1"}
    assert {r.violation_count for r in repeats} == {5}
    timeline = reports.ticket_timeline(prepared)
    assert timeline.where(F.col("violation_iso_timestamp").isNull()).count() == 4
    assert counts(reports.street_hotspots(prepared), "street_name") == {("Broadway",): 6, ("Main St",): 6, (None,): 1}
    assert counts(reports.county_hotspots(prepared), "county_normalized") == {
        ("BRONX",): 3, ("MANHATTAN",): 3, ("OTHER",): 2, ("QUEENS",): 2, ("RICHMOND",): 2, ("BROOKLYN",): 1}
    assert counts(reports.monthly_hotspots(prepared), "year", "month") == {
        (None, None): 3, (2014, 3): 8, (2014, 4): 2}
    assert counts(reports.hourly_hotspots(prepared), "hour_24") == {
        (-1,): 2, (0,): 1, (1,): 1, (8,): 3, (9,): 3, (10,): 1, (12,): 1, (13,): 1}
    lookup = agency_lookup(spark)
    stats = {r.issuing_agency: r for r in reports.agency_daily_stats(prepared, lookup).collect()}
    assert (stats["T"].avg_tickets_per_day, stats["T"].min_tickets_per_day, stats["T"].max_tickets_per_day,
            round(stats["T"].stddev_tickets_per_day, 6), stats["T"].active_days) == (2.5, 2, 3, 0.707107, 2)
    assert stats["P"].stddev_tickets_per_day is None and stats["8"].agency_name is None
    assert stats["T"].agency_name == "TRAFFIC"
    ac = counts(reports.agency_county_counts(prepared, lookup), "issuing_agency", "county_normalized")
    assert ac == {("T", "MANHATTAN"): 3, ("8", "OTHER"): 1, ("P", "QUEENS"): 1, ("P", "RICHMOND"): 1,
                  ("S", "BROOKLYN"): 1, ("T", "QUEENS"): 1, ("T", "RICHMOND"): 1}
    prepared.unpersist()


def test_sorted_outputs(spark):
    prepared = prepare_tickets(golden_tickets(spark))
    streets = [r.street_name for r in reports.street_hotspots(prepared).collect()]
    assert streets == ["Broadway", "Main St", None]
    counties = [r.county_normalized for r in reports.county_hotspots(prepared).collect()]
    assert counties == ["BRONX", "MANHATTAN", "OTHER", "QUEENS", "RICHMOND", "BROOKLYN"]
    months = [(r.year, r.month) for r in reports.monthly_hotspots(prepared).collect()]
    assert months == [(None, None), (2014, 3), (2014, 4)]


def test_csv_file_end_to_end(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = "Plate ID,Plate Type,Vehicle Make,Street Name,Violation Code,Issue Date,Violation Time,Violation County,Issuing Agency"
    with open(os.path.join(folder, "tickets.csv"), "w") as f:
        f.write(header + "\n" + ROWS + "\n")
    from citeflow.sources.csv_files import read_raw_csv, read_tickets_csv

    tickets = read_tickets_csv(spark, folder)
    assert tickets.count() == 15 and "plate_id" in tickets.columns
    assert read_raw_csv(spark, folder).count() == 16
    prepared = prepare_tickets(tickets)
    assert prepared.count() == 13
    assert counts(reports.hourly_hotspots(prepared), "hour_24")[(8,)] == 3
