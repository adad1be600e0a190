"""Amendments that put plates on the list of repeat offenders or take them off."""

import datetime as dt

from citeflow.plans.amendments import repeat_offender_corrections
from citeflow.sources.tables import read_amendments, read_tickets


def table(spark, like, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in like.columns) for r in rows], like.schema)


def test_plates_join_stay_and_leave(spark, sf0001):
    at = dt.datetime(2014, 1, 1)
    # Made-up plates: five tickets each for LEAVES and STAYS, four for JOINS and FEW, one for WRONG.
    plates = ["LEAVES"] * 5 + ["STAYS"] * 5 + ["JOINS"] * 4 + ["FEW"] * 4 + ["WRONG"]
    tickets = [{"summons_number": i, "plate_id": p, "street_name": f"street {i}", "issue_date": "01/02/2014",
                "violation_time": "0130P", "violation_code": "21", "loaded_at": at, "source_file": "a"} for i, p in enumerate(plates)]
    amended = [{"amendment_id": 1, "summons_number": 0, "action": "void", "amended_at": at},
               {"amendment_id": 2, "summons_number": 18, "action": "CORRECT", "amended_at": at, "plate_id": "JOINS"},
               {"amendment_id": 3, "summons_number": 999, "action": "CORRECT", "amended_at": at, "plate_id": "FEW"}]
    tickets = table(spark, read_tickets(spark, sf0001), tickets + tickets[:3])
    like = read_amendments(spark, sf0001)
    got = {tuple(r) for r in repeat_offender_corrections(tickets, table(spark, like, amended + amended[:1])).collect()}
    assert got == {("LEAVES", 5, 4, "removed"), ("STAYS", 5, 5, "kept"), ("JOINS", 4, 5, "added")}
    got = {tuple(r) for r in repeat_offender_corrections(tickets, like.limit(0)).collect()}
    assert got == {("LEAVES", 5, 5, "kept"), ("STAYS", 5, 5, "kept")}
