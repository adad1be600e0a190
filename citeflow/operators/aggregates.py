"""Counting, thresholds, daily statistics, ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.session import stage


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key, null being a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def at_least(df: DataFrame, column: str, minimum) -> DataFrame:
    return df.where(F.col(column) >= minimum)


def more_than(df: DataFrame, column: str, threshold) -> DataFrame:
    return df.where(F.col(column) > threshold)


def keep_frequent(df: DataFrame, key: str, minimum: int, count_col: str) -> DataFrame:
    """Every row of ``df`` whose ``key`` occurs at least ``minimum`` times,
    with that number of occurrences appended.

    The counts, a row for each frequent key, are written to the shared work folder
    first.  So both sides of the join are plain shuffles: adaptive execution can
    split the partition of a hot key, which it can't where an aggregate stands
    between the shuffle and the join.
    """
    counts = stage(df.sparkSession, at_least(count_by(df, [key], count_col), count_col, minimum), "frequent-keys")
    return df.join(counts, on=key, how="inner")


def daily_counts(df: DataFrame, key: str, day: str = "issue_date") -> DataFrame:
    """Rows per key and day; days without rows have no row."""
    return count_by(df, [key, day])


def daily_stats(daily: DataFrame, key: str, count_col: str = "count", day: str = "issue_date") -> DataFrame:
    """Mean, min, max and sample standard deviation of the daily counts of
    each key, and its number of active days.  Days are unique per key in the
    input, so counting them needs no distinct aggregation."""
    c = F.col(count_col)
    return daily.groupBy(key).agg(
        F.avg(c).alias("avg_tickets_per_day"),
        F.min(c).alias("min_tickets_per_day"),
        F.max(c).alias("max_tickets_per_day"),
        F.stddev_samp(c).alias("stddev_tickets_per_day"),
        F.count(day).alias("active_days"),
    )


def by_count_desc(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Count descending, ties broken by the keys ascending with nulls first."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def order_counts(df: DataFrame, keys: Sequence[str], by_count: bool = True, count_col: str = "count") -> DataFrame:
    if by_count:
        return df.orderBy(*by_count_desc(count_col, keys))
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` with their position 1..k.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: every partition
    keeps its own best ``k`` and only those reach the final step, so the cost
    does not grow with the data beyond one scan.  The position is assigned on
    the at most ``k`` rows that remain.
    """
    top = df.orderBy(*order_by).limit(k)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select(rank_col, *df.columns)
