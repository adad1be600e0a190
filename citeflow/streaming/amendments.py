"""The amendment feed as a stream merged into the citations.

Amendment files may arrive in any order.  Their effect per citation is kept
as a streaming aggregation of order-free summaries (the latest correction of
each field, the latest void/reinstate decision, the applied amendment ids and
the latest change time, see :mod:`citeflow.plans.amendments`), upserted by
``summons_number`` after every micro-batch.  An older change that arrives
after a newer one therefore lands in its right place, and replays change
nothing.  Amendments whose citation is unknown wait in the same table and take
effect once the citation has arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.plans.amendments import ACTIONS, AMENDED_FIELDS, apply_effects
from citeflow.streaming.tables import UpsertTable

AMENDMENT_SCHEMA = ("amendment_id bigint, summons_number bigint, amended_at timestamp_ntz, action string, "
                    "plate_id string, street_name string, violation_code string, issuing_agency string")
EFFECT_SCHEMA = ("summons_number bigint, " + ", ".join(
    f"_{c} struct<at: timestamp_ntz, id: bigint, v: string>" for c in AMENDED_FIELDS)
    + ", _void struct<at: timestamp_ntz, id: bigint, v: boolean>, amendments_applied bigint, "
      "last_amended_at timestamp_ntz")


def amendment_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 500) -> DataFrame:
    return (spark.readStream.schema(AMENDMENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def _stamped(value) -> F.Column:
    return F.struct(F.col("amended_at").alias("at"), F.col("amendment_id").alias("id"), value.alias("v"))


def streaming_effects(amendments: DataFrame) -> DataFrame:
    """Per-citation effect summaries; every aggregate is idempotent, so a
    replayed amendment row changes nothing."""
    x = amendments.withColumn("action", F.upper(F.trim("action"))).where(F.col("action").isin(*ACTIONS))
    correct = F.col("action") == "CORRECT"
    aggs = [F.max(F.when(correct & F.col(c).isNotNull(), _stamped(F.col(c)))).alias(f"_{c}") for c in AMENDED_FIELDS]
    toggle = F.col("action").isin("VOID", "REINSTATE")
    aggs += [F.max(F.when(toggle, _stamped(F.col("action") == "VOID"))).alias("_void"),
             F.collect_set("amendment_id").alias("_ids"), F.max("amended_at").alias("last_amended_at")]
    g = x.groupBy("summons_number").agg(*aggs)
    return g.withColumn("amendments_applied", F.size("_ids").cast("bigint")).drop("_ids")


class AmendmentMerge:
    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work.rstrip("/")
        self.effects = UpsertTable(spark, f"{self.work}/effects", EFFECT_SCHEMA, ["summons_number"])

    def run(self, source_dir: str, files_per_trigger: int = 500, checkpoint: str | None = None) -> None:
        q = (streaming_effects(amendment_stream(self.spark, source_dir, files_per_trigger)).writeStream
             .outputMode("update").foreachBatch(self.effects.write_batch)
             .option("checkpointLocation", checkpoint or os.path.join(self.work, "_checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def current_state(self, citations: DataFrame) -> DataFrame:
        """Every citation with all amendments that have arrived for it, before or after it did."""
        return apply_effects(citations, self.effects.read())

    def orphans(self, citations: DataFrame) -> DataFrame:
        """Effects that wait for a citation."""
        return self.effects.read().join(citations, "summons_number", "left_anti")
