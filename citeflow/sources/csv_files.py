"""Reading citation CSV export files with Spark's CSV reader."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.codes import digits_as_long
from citeflow.session import file_system
from citeflow.sources.csv_lines import TICKET_FIELDS

#: Types that a column can turn out to have, the narrowest first.
INFERRED = ("int", "bigint", "double", "boolean")


def snake_case(name: str) -> str:
    """``Plate ID`` -> ``plate_id``; a leading byte-order mark is dropped."""
    return re.sub(r"\s+", "_", name.lstrip("﻿").strip().lower())


def canonical_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename header names to snake case (or by ``mapping``); absent names are
    skipped."""
    renames = {c: (mapping or {}).get(c, snake_case(c)) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k != v})


def first_line(spark: SparkSession, file: str) -> str:
    """The first line of a text file, packed or not; no more of it is read."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    files, path = file_system(spark, file)
    stream = files.open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(text).readLine() or ""
    finally:
        stream.close()


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same first line together."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda f: first_line(spark, f), files)):
            groups.setdefault(header, []).append(file)
    return list(groups.values())


def with_open_fields(spark: SparkSession, files: list[str]) -> set[str]:
    """Those of ``files`` in which some line has an odd number of quotes: a field may run on in the next line."""
    lines = spark.read.text(files).select("value", F.input_file_name().alias("file"))
    odd = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return {unquote(r["file"]) for r in lines.where(odd % 2 == 1).select("file").distinct().collect()}


def read_tickets_csv(spark: SparkSession, path: str, columns=TICKET_FIELDS, infer_schema: bool = False,
                     open_fields: bool | None = None) -> DataFrame:
    """Citation CSV files with a header each, bound by header name: every known
    column is returned as text (null when a file lacks it), in a fixed order,
    whatever order the files use.  Spark's reader takes the columns of all its
    files from one header, so files are read in groups with the same header.

    Quoted fields may hold line breaks; a file that has such fields is read by one
    task, all others by many.  Which files do takes a look at every line; say with
    ``open_fields`` if none or all may have some.  An empty field is null.  With
    ``infer_schema`` columns get the narrowest type that all their values have.
    Parsing of codes, dates and clocks happens in
    :func:`citeflow.plans.prepare.prepare_tickets`."""
    parts = []
    groups = files_by_header(spark, path)
    whole = with_open_fields(spark, sum(groups, [])) if groups and open_fields is None else set()
    for files in groups:
        for by_lines in (True, False):
            mine = [f for f in files if (open_fields or f in whole) != by_lines]
            if mine:
                parts.append(_bound(spark.read.csv(mine, header=True, multiLine=not by_lines, escape='"'), columns))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'summons_number' else 'string'}" for c in columns))
    rows = reduce(DataFrame.unionByName, parts)
    return with_inferred_types(rows) if infer_schema else rows


def _bound(raw: DataFrame, columns) -> DataFrame:
    raw = canonical_columns(raw)
    text = {c: F.when(F.col(c) != "", F.col(c)) if c in raw.columns else F.lit(None).cast("string") for c in columns}
    if "summons_number" in text:
        text["summons_number"] = digits_as_long(text["summons_number"])
    return raw.select(*(v.alias(c) for c, v in text.items()))


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """``rows`` with every text column cast to the first of int, bigint, double
    and boolean that all its values can be read as; columns without values stay text."""
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    fits = {(c, kind): (F.count(F.col(c).try_cast(kind)) == F.count(c)) & (F.count(c) > 0) for c in texts for kind in INFERRED}
    found = rows.agg(*(fit.alias(f"{c}:{kind}") for (c, kind), fit in fits.items())).first()
    kinds = {c: next((kind for kind in INFERRED if found[f"{c}:{kind}"]), "string") for c in texts}
    return rows.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items() if kind != "string"})


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Files read without a header: text columns ``_c0``.. with the header as
    a data row."""
    return spark.read.csv(path)
