"""Deterministic deduplication.

``deduplicate`` keeps one row per key, nulls equal, choosing the first row by
an explicit ordering with nulls last.  Both of its plans have a map-side step
that reduces a key to one row per input partition before the shuffle, so a
key holding a third of all rows never lands whole in one task:

* ``method="aggregate"`` (the default): ``min(struct(...))`` per key, whose
  partial aggregate does the reduction.  When a consumer needs only key
  columns, column pruning turns it into a hash distinct on the keys, which
  is much cheaper; it is also the only form streaming state can hold.
* ``method="window"``: ``row_number() == 1`` over a window by key; Spark plans
  a partial ``WindowGroupLimit`` below the exchange.  It avoids sorting a
  struct buffer when every column is consumed, but cannot be pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nulls_last(cols: Sequence[str]) -> list[Column]:
    out: list[Column] = []
    for i, c in enumerate(cols):
        out.append(F.col(c).isNull().alias(f"_n{i}"))
        out.append(F.col(c).alias(f"_v{i}"))
    return out


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                payload: Sequence[str] | None = None, extra: Sequence[Column] = (),
                method: str = "aggregate") -> DataFrame:
    """One row per distinct ``keys``: the first by ``order_by`` ascending,
    nulls last.  ``payload`` columns (default: all others) ride along with the
    chosen row.  Output keeps the input's column order, followed by any
    ``extra`` aliased aggregates."""
    keys = list(keys)
    order_by = list(order_by)
    if method == "window" and not extra and not df.isStreaming:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    payload = [c for c in (payload if payload is not None else df.columns)
               if c not in keys and c not in order_by]
    best = F.min(F.struct(*_nulls_last(order_by), *[F.col(c).alias(c) for c in payload])).alias("_best")
    agg = df.groupBy(*keys).agg(best, *extra)
    chosen = {c: F.col(f"_best._v{i}") for i, c in enumerate(order_by)}
    chosen.update({c: F.col(f"_best.{c}") for c in payload})
    chosen.update({c: F.col(c) for c in keys})
    extra_names = [c for c in agg.columns if c not in keys and c != "_best"]
    return agg.select(*[chosen[c].alias(c) for c in df.columns if c in chosen], *extra_names)


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Alias of :func:`deduplicate` keeping every column of ``df``."""
    return deduplicate(df, keys, order_by)


def dedup_audit(raw: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """One row: rows before and after deduplication and the number dropped.

    The two inputs are tagged, unioned and summed in one global aggregate
    (partial counts per partition, one tiny final step); no join is needed."""
    tagged = raw.select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        deduplicated.select(F.lit(0).alias("b"), F.lit(1).alias("a")))
    totals = tagged.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
                        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"))
    return totals.select("rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"))
