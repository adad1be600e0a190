"""Tables that are merged into again and again, and what ingestion writes beside the tickets."""

import tempfile

from citeflow.plans.amendments import merge_amendments
from citeflow.sources.csv_lines import ingest_files
from citeflow.sources.tables import TICKET_SCHEMA
from citeflow.streaming.amendments import AMENDMENT_SCHEMA, AmendmentMerge

# Made-up amendments of made-up citations.
VOID = '{"amendment_id": 1, "summons_number": 7, "amended_at": "2014-03-06T00:00:00", "action": " void"}'
CORRECT = '{"amendment_id": 2, "summons_number": 8, "amended_at": "2014-03-05T00:00:00", "action": "CORRECT", "street_name": "Elm"}'


def rows(spark, schema, *lines):
    path = tempfile.mkdtemp(prefix="rows-") + "/rows.json"
    with open(path, "w") as f:
        f.write("\n".join(lines))
    return spark.read.schema(schema).json(path)


def citations(spark, *numbers):
    return rows(spark, TICKET_SCHEMA, *(
        f'{{"summons_number": {n}, "plate_id": "P{n}", "street_name": "Oak", "loaded_at": "2014-03-01T00:00:00"}}' for n in numbers))


def test_an_amendment_waits_for_its_citation(spark):
    feed = tempfile.mkdtemp(prefix="feed-") + "/files"
    rows(spark, AMENDMENT_SCHEMA, VOID, CORRECT).write.parquet(feed)
    merge = AmendmentMerge(spark, tempfile.mkdtemp(prefix="merge-"))
    merge.run(feed)
    early, later = citations(spark, 7), citations(spark, 7, 8)
    assert [r.summons_number for r in merge.orphans(early).collect()] == [8] and merge.current_state(early).count() == 1
    assert {r.summons_number: r.street_name for r in merge.current_state(later).collect()} == {7: "Oak", 8: "Elm"}
    assert merge.orphans(later).isEmpty()


def test_ingestion_keeps_bad_lines_and_counts(spark):
    lines = [("a", 1, "Plate ID,Street Name"), ("a", 2, "A1,Elm"), ("a", 3, ""), ("a", 4, 'A"2,Elm'), ("a", 5, "A3"), ("b", 1, "Plate ID")]
    target = tempfile.mkdtemp(prefix="ingested-")
    lines = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    assert [r.plate_id for r in ingest_files(spark, lines, target).collect()] == ["A1"]
    bad = spark.read.parquet(f"{target}/quarantine").orderBy("line_number").collect()
    assert [tuple(r) for r in bad] == [("a", 4, 'A"2,Elm', "bad_quote"), ("a", 5, "A3", "too_few_fields")]
    counts = spark.read.parquet(f"{target}/file_counts").orderBy("file_name").collect()
    assert [tuple(r) for r in counts] == [("a", 1, 2, 1), ("b", 0, 0, 0)]
