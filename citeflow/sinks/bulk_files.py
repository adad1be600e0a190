"""Bulk-load files for a search index that the cluster can't reach.

Every row becomes two lines: an action that names the index, and the row as a
JSON object without its null columns.  The files can be sent to the index's
bulk interface as they are.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citeflow.sinks.publish import publish, read_published


def write_bulk_files(df: DataFrame, index: str, target: str) -> list[tuple[str, str, int, int]]:
    """Replaces the files of ``index`` under ``target`` and returns, for every
    column, (index, column, objects, objects that have it)."""
    filled = Observation()
    rows = df.observe(filled, F.count(F.lit(1)).alias("_objects"), *(F.count(c).alias(c) for c in df.columns))
    action = json.dumps({"index": {"_index": index}})
    publish(rows.select(F.concat(F.lit(action + "\n"), F.to_json(F.struct(*df.columns))).alias("value")), index, target, "text")
    counts = filled.get
    return [(index, c, counts["_objects"], counts[c]) for c in df.columns]


def read_bulk_files(spark: SparkSession, index: str, target: str, schema: str) -> DataFrame:
    """The rows that the files of ``index`` hold."""
    lines = read_published(spark, index, target, "text")
    objects = lines.where(~F.col("value").startswith('{"index": {"_index": '))
    return objects.select(F.from_json("value", schema).alias("row")).select("row.*")
