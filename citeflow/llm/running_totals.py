"""Running totals over tables of any size and skew, in two levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.session import stage


def with_total_before(spark: SparkSession, rows: DataFrame, group: str, value: Column, order: list[str],
                      name: str = "before") -> DataFrame:
    """Adds the sum of ``value`` (whole numbers) over the rows of the same
    ``group`` that come earlier by ``order``; rows that tie keep one fixed order.

    Rows are dealt out by ranges of the order, so even a single group or a
    single value is spread over many tasks.  Each range sums its own rows, and
    one row for each range and group carries the totals over.
    """
    numbered = stage(spark, rows.withColumn("_row", F.monotonically_increasing_id()), "totals-rows")
    order = [*order, "_row"]
    ranged = stage(spark, numbered.withColumn("_value", value).repartitionByRange(group, *order)
                   .withColumn("_range", F.spark_partition_id()), "totals-ranges")
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy(F.col("_range").alias("_r"), F.col(group).alias("_g")).agg(F.sum("_value").alias("_sum"))
              .withColumn("_carried", F.sum("_sum").over(Window.partitionBy("_g").orderBy("_r").rowsBetween(
                  Window.unboundedPreceding, -1))))
    return (ranged.withColumn("_within", F.sum("_value").over(within))
            .join(ranges, (F.col("_range") == F.col("_r")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn(name, F.coalesce("_within", F.lit(0)) + F.coalesce("_carried", F.lit(0)))
            .select(*rows.columns, name))
