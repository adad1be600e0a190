"""Parsing CSV export files that are held as raw lines.

The table ``ticket_csv_lines`` has one row per physical line of each export
file (``file_name``, ``line_number``, ``line``).  Parsing works on those rows
with JVM regular expressions only: a line is checked against the CSV grammar
as a whole, split into fields, and bound to the names of its own file's
header, whatever order the file puts its columns in.

Grammar: fields are separated by commas; a field that starts with a quote
ends at the next lone quote, ``""`` inside it standing for one quote; any
other field holds no quote.  An empty field is a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.codes import digits_as_long
from citeflow.session import fresh_path, remove_staged, stage_at

# The possessive quantifiers keep the matcher from recursing, however long a field is.
_OPEN = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'{_OPEN}"'
_PLAIN = r'[^,"]*'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+$"
# Fields are extracted from the line with a comma put in front, so every
# match consumes its comma and an empty first field is never skipped.
FIELDS = f',({_QUOTED}|{_PLAIN})'
# Without a header, a quote inside a plain field is kept as text and an
# unclosed quote runs to the end of the line.
LOOSE_FIELDS = f',({_QUOTED}(?=,|$)|{_OPEN}$|[^,]*)'
BOM = "﻿"

# Columns of a parsed export line, in output order.
TICKET_FIELDS = (
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date", "violation_code",
    "vehicle_body_type", "vehicle_make", "issuing_agency", "violation_location", "violation_time",
    "violation_county", "house_number", "street_name", "vehicle_color", "vehicle_year",
)
OUTCOMES = ("header", "blank", "repeated_header", "bad_quote", "too_few_fields", "too_many_fields", "parsed")
BAD = ("repeated_header", "bad_quote", "too_few_fields", "too_many_fields")


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column, pattern: str = FIELDS) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern), 1)
    return F.transform(raw, unquote_field)


def unquote_field(field: Column) -> Column:
    """A quoted field without its quotes and with ``""`` read as one quote (an
    unclosed one runs to the end); a plain field as it is; empty text is a
    missing value."""
    closed = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    unclosed = F.regexp_extract(field, r'(?s)^"(.*)$', 1)
    # Most fields are plain, and the first test spares them the expressions.
    text = (F.when(~field.startswith('"'), field)
            .when(field.rlike(r'(?s)^".*"$'), F.regexp_replace(closed, '""', '"'))
            .otherwise(F.regexp_replace(unclosed, '""', '"')))
    return F.when(text != "", text)


def header_names(header_line: Column) -> Column:
    """Snake-case names of a header line (BOM and trailing CR removed)."""
    clean = F.regexp_replace(_strip_cr(header_line), f"^{BOM}", "")
    names = F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(FIELDS), 1)
    return F.transform(names, lambda n: F.regexp_replace(F.lower(F.regexp_replace(n, '^"|"$', "")), " ", "_"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``outcome`` and, for lines that parse, its fields.

    Outcomes, first match wins: header (line 1), blank, repeated_header,
    bad_quote, too_few_fields, too_many_fields, parsed.  Each file's header
    is joined to its lines."""
    headers = lines.where(F.col("line_number") == 1).select(
        "file_name",
        F.regexp_replace(_strip_cr(F.col("line")), f"^{BOM}", "").alias("_header_text"),
        header_names(F.col("line")).alias("_names"))
    # Where each ticket field stands is looked up once per file, not per line.
    headers = headers.withColumn("_places", F.array(
        *[F.array_position("_names", name).cast("int") for name in TICKET_FIELDS]))
    x = lines.withColumn("_text", _strip_cr(F.col("line")))
    x = x.join(headers, on="file_name", how="left")
    # Most lines hold no quote: they are well formed, and every comma separates.
    text = F.col("_text")
    plain = F.transform(F.split(text, ",", -1), lambda field: F.when(field != "", field))
    x = x.withColumn("_fields", F.when(~text.contains('"'), plain).when(text.rlike(WELL_FORMED), split_fields(text)))
    n, expected = F.size("_fields"), F.size("_names")
    outcome = (F.when(F.col("line_number") == 1, "header")
               .when(F.col("_text") == "", "blank")
               .when(F.col("_text") == F.col("_header_text"), "repeated_header")
               .when(F.col("_fields").isNull(), "bad_quote")
               .when(n < expected, "too_few_fields")
               .when(n > expected, "too_many_fields")
               .otherwise("parsed"))
    return x.withColumn("outcome", outcome)


def bind_fields(classified: DataFrame) -> DataFrame:
    """Parsed lines as typed ticket rows: each column of ``TICKET_FIELDS`` takes the
    field under the same header name in that line's file, or null."""
    good = classified.where(F.col("outcome") == "parsed")
    cols = {name: F.get("_fields", F.get("_places", F.lit(i)) - 1) for i, name in enumerate(TICKET_FIELDS)}
    cols["summons_number"] = digits_as_long(cols["summons_number"])
    return good.select("file_name", "line_number", *[value.alias(name) for name, value in cols.items()])


def ingest_ticket_lines(lines: DataFrame) -> DataFrame:
    return bind_fields(classify_lines(lines))


def ingest_files(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Writes three tables under the new folder ``target`` and returns the first:
    ``tickets``, the parsed lines; ``quarantine``, the bad lines with their
    reason; and ``file_counts``, how many good, bad and blank lines each file has."""
    path = fresh_path(spark, "classified-lines")
    classified = stage_at(spark, classify_lines(lines).drop("_text", "_header_text", "_names"), path)
    outcome = F.col("outcome")
    bind_fields(classified).write.parquet(f"{target}/tickets")
    classified.where(outcome.isin(*BAD)).select("file_name", "line_number", "line", outcome.alias("reason")).write.parquet(
        f"{target}/quarantine")
    classified.groupBy("file_name").agg(
        F.count_if(outcome == "parsed").alias("good"), F.count_if(outcome.isin(*BAD)).alias("bad"),
        F.count_if(outcome == "blank").alias("blank")).write.parquet(f"{target}/file_counts")
    remove_staged(spark, path)
    return spark.read.parquet(f"{target}/tickets")


def line_outcome_counts(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).groupBy("file_name", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def headerless_fields(lines: DataFrame, width: int = 16) -> DataFrame:
    """Every non-blank line, header lines included, as positional text fields
    ``_c0`` .. ``_c{width-1}``; a byte-order mark stays in the first field."""
    x = lines.withColumn("_text", _strip_cr(F.col("line"))).where(F.col("_text") != "")
    x = x.withColumn("_fields", split_fields(F.col("_text"), LOOSE_FIELDS))
    return x.select("file_name", "line_number",
                    *[F.when(F.size("_fields") > i, F.col("_fields")[i]).alias(f"_c{i}") for i in range(width)])
