"""CSV line parsing against a plain-Python reading of the same grammar."""

import os

from citeflow.sources import csv_lines


def py_split(text):
    """Returns the fields of a well-formed line, or None for a bad quote."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            if '"' in text[i:j]:
                return None
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def py_classify(rows):
    by_file = {}
    for f, ln, line in rows:
        by_file.setdefault(f, []).append((ln, line))
    out = {}
    for f, items in by_file.items():
        items.sort()
        header = items[0][1].rstrip("\r").lstrip("﻿")
        names = [h.lower().replace(" ", "_") for h in py_split(header)]
        for ln, line in items:
            text = line[:-1] if line.endswith("\r") else line
            if ln == 1:
                out[(f, ln)] = ("header", None)
            elif text == "":
                out[(f, ln)] = ("blank", None)
            elif text == header:
                out[(f, ln)] = ("repeated_header", None)
            else:
                fields = py_split(text)
                if fields is None:
                    out[(f, ln)] = ("bad_quote", None)
                elif len(fields) < len(names):
                    out[(f, ln)] = ("too_few_fields", None)
                elif len(fields) > len(names):
                    out[(f, ln)] = ("too_many_fields", None)
                else:
                    rec = {k: (v if v != "" else None) for k, v in zip(names, fields)}
                    out[(f, ln)] = ("parsed", rec)
    return out


# Made-up export lines covering each outcome.
LINES = [
    ("a.csv", 1, "﻿Summons Number,Plate ID,Street Name\r"),
    ("a.csv", 2, '12,AB1,"MAIN ST, REAR"\r'),
    ("a.csv", 3, "\r"),
    ("a.csv", 4, "Summons Number,Plate ID,Street Name\r"),
    ("a.csv", 5, '13,AB"2,BROADWAY\r'),
    ("a.csv", 6, '14,"AB3\r'),
    ("a.csv", 7, "15,AB4\r"),
    ("a.csv", 8, "16,AB5,X,Y\r"),
    ("a.csv", 9, '17,,"""QUOTED"" LN"\r'),
    ("b.csv", 1, "Street Name,Summons Number"),
    ("b.csv", 2, "ELM ST,x99"),
    ("b.csv", 3, ",20"),
]


def _spark_outcomes(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_number bigint, line string")
    classified = csv_lines.classify_lines(df).select("file_name", "line_number", "outcome").collect()
    parsed = {(r.file_name, r.line_number): r.asDict() for r in csv_lines.ingest_ticket_lines(df).collect()}
    return {(r.file_name, r.line_number): r.outcome for r in classified}, parsed


def test_made_up_lines(spark):
    outcomes, parsed = _spark_outcomes(spark, LINES)
    expected = py_classify(LINES)
    assert outcomes == {k: v[0] for k, v in expected.items()}
    assert parsed[("a.csv", 2)]["street_name"] == "MAIN ST, REAR"
    assert parsed[("a.csv", 9)]["street_name"] == '"QUOTED" LN' and parsed[("a.csv", 9)]["plate_id"] is None
    assert parsed[("b.csv", 2)]["summons_number"] is None and parsed[("b.csv", 3)]["summons_number"] == 20
    assert parsed[("b.csv", 2)]["plate_id"] is None


def test_real_lines_match_python(spark, sf0001):
    df = spark.read.parquet(os.path.join(sf0001, "ticket_csv_lines.parquet"))
    rows = [tuple(r) for r in df.select("file_name", "line_number", "line").collect()]
    outcomes, parsed = _spark_outcomes(spark, rows)
    expected = py_classify(rows)
    assert outcomes == {k: v[0] for k, v in expected.items()}
    for key, (outcome, rec) in expected.items():
        if outcome == "parsed":
            got = parsed[key]
            for name, value in rec.items():
                if name == "summons_number":
                    assert got[name] == (int(value) if value and value.isdigit() else None)
                elif name in got:
                    assert got[name] == value, (key, name)


def test_headerless_keeps_header_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_number bigint, line string")
    rows = {(r.file_name, r.line_number): r for r in csv_lines.headerless_fields(df).collect()}
    assert ("a.csv", 3) not in rows
    assert rows[("a.csv", 1)]._c0 == "﻿Summons Number"
    assert rows[("a.csv", 6)]._c1 == "AB3"
    assert rows[("a.csv", 8)]._c3 == "Y" and rows[("a.csv", 8)]._c4 is None
