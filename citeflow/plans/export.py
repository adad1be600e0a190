"""Partitioned export of the prepared tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.session import stage


def export_by_month(spark: SparkSession, prepared: DataFrame, target: str,
                    rows_per_file: int = 1_000_000) -> DataFrame:
    """Write every prepared row to ``target`` partitioned by issue year and
    month (undated rows form the null partition), replacing only the
    partitions this write produces.  Returns rows per written partition.

    A month is written by as many tasks as its size asks for, each with about
    ``rows_per_file`` rows."""
    x = stage(spark, prepared.withColumns({"year": F.year("issue_date"), "month": F.month("issue_date")}), "export")
    sizes = stage(spark, x.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")), "export-months")
    files = sizes.select(F.col("year").alias("_y"), F.col("month").alias("_m"),
                         F.ceil(F.col("rows") / rows_per_file).alias("_files"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in prepared.columns]), F.col("_files")).alias("_file")
    dealt = x.join(files, F.col("year").eqNullSafe(F.col("_y")) & F.col("month").eqNullSafe(F.col("_m"))).select(*x.columns, salt)
    (dealt.repartition("year", "month", "_file").drop("_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(target))
    return sizes
