"""Clock, date, code and county readings on hand-made values."""

from pyspark.sql import functions as F

from citeflow.functions.clock import lenient_time_24h, strict_clock_label, strict_hour_24
from citeflow.functions.codes import code_as_int
from citeflow.functions.county import normalize_county
from citeflow.functions.dates import iso_timestamp_text, parse_issue_date
from citeflow.functions.clock import time_text_in_range

# (raw clock, lenient time, ISO timestamp on 03/05/2014, strict hour, label)
CLOCKS = [
    ("0830A", "08:30:00", "2014-03-05T08:30:00Z", 8, "08:30"),
    ("0130P", "13:30:00", "2014-03-05T13:30:00Z", 13, "13:30"),
    ("1200A", "00:00:00", "2014-03-05T00:00:00Z", 0, "00:00"),
    ("1200P", "12:00:00", "2014-03-05T12:00:00Z", 12, "12:00"),
    ("0030A", "00:30:00", "2014-03-05T00:30:00Z", 0, "00:30"),
    ("0030P", "12:30:00", "2014-03-05T12:30:00Z", 12, "12:30"),
    ("1330A", "13:30:00", "2014-03-05T13:30:00Z", 13, "13:30"),
    ("1330P", "25:30:00", None, 13, "13:30"),
    ("0130p", "13:30:00", "2014-03-05T13:30:00Z", 1, "01:30"),
    ("1230a", "00:30:00", "2014-03-05T00:30:00Z", 12, "12:30"),
    ("0875A", "08:75:00", None, 8, "08:75"),
    ("2400A", "24:00:00", None, -1, "Invalid"),
    ("2530A", "25:30:00", None, -1, "Invalid"),
    ("9930P", "111:30:00", None, -1, "Invalid"),
    ("-130A", "-1:30:00", None, -1, "Invalid"),
    ("0830X", "08:30:00", "2014-03-05T08:30:00Z", -1, "Invalid"),
    ("0830PM", "20:30:00", "2014-03-05T20:30:00Z", -1, "Invalid"),
    (" 830A", "08:30:00", "2014-03-05T08:30:00Z", -1, "Invalid"),
    ("0830", None, "2014-03-05T00:00:00Z", -1, "Invalid"),
    ("830A", None, "2014-03-05T00:00:00Z", -1, "Invalid"),
    ("0.30A", None, "2014-03-05T00:00:00Z", -1, "Invalid"),
    (None, None, "2014-03-05T00:00:00Z", -1, "Invalid"),
]


def test_clock_truth_table(spark):
    df = spark.createDataFrame([(c[0],) for c in CLOCKS], "v string")
    t24 = lenient_time_24h(F.col("v"))
    out = df.select(
        "v", t24.alias("t24"),
        iso_timestamp_text(F.lit("2014-03-05").cast("date"), t24, time_text_in_range(t24)).alias("iso"),
        strict_hour_24(F.col("v")).alias("h"), strict_clock_label(F.col("v")).alias("label"),
    ).collect()
    got = {r.v: (r.t24, r.iso, r.h, r.label) for r in out}
    for raw, *expected in CLOCKS:
        assert got[raw] == tuple(expected), raw


def test_dates_codes_and_counties(spark):
    rows = [("03/05/2014", "07", "NY"), ("02/30/2014", "38.0", "ny"), ("3/5/2014", " 21", "BROOKLYN"),
            ("2014-03-05", "N/A", "KINGS"), (None, "-4", None), ("12/31/2015", "+9", "RC")]
    df = spark.createDataFrame(rows, "d string, c string, k string")
    out = df.select(parse_issue_date(F.col("d")).cast("string").alias("d"), code_as_int(F.col("c")).alias("c"),
                    normalize_county(F.col("k")).alias("k")).collect()
    assert [tuple(r) for r in out] == [
        ("2014-03-05", 7, "MANHATTAN"), (None, None, "OTHER"), (None, 21, "OTHER"),
        (None, None, "BROOKLYN"), (None, -4, "OTHER"), ("2015-12-31", 9, "RICHMOND")]


def test_frame_steps_follow_the_truth_table(spark):
    from citeflow.functions.frames import (
        with_calendar, with_clock_label, with_clock_parts, with_hour_bucket, with_issue_date, with_time_24hr,
        with_timestamp)

    df = spark.createDataFrame([("03/05/2014", c[0]) for c in CLOCKS], "issue_date string, violation_time string")
    out = (df.transform(with_issue_date).transform(with_time_24hr).transform(with_timestamp)
           .transform(with_calendar).transform(with_clock_parts).transform(with_hour_bucket)
           .transform(with_clock_label)).collect()
    got = {r.violation_time: (r.time_24hr, r.violation_iso_timestamp, r.hour_24, r.violation_time_24) for r in out}
    for raw, *expected in CLOCKS:
        assert got[raw] == tuple(expected), raw
    assert {r.date_str for r in out} == {"2014-3-5"}
    invalid = [r for r in out if r.hour_24 == -1 and r.violation_time == "0830X"][0]
    assert invalid.valid_time == "" and invalid.hour is None
