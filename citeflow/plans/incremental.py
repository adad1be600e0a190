"""Incremental maintenance of prepared tickets as deliveries arrive.

Each run takes the rows of newly delivered files and updates a persisted
state so that every derived table equals what a full recomputation over all
rows seen so far would give, deduplication across runs included.

State layout (all Parquet, under one state folder):

* ``runs/run=<n>/survivors/part=<p>`` - surviving prepared rows of part ``p``
  as of run ``n``.  The part is the month of the ticket timestamp, or
  ``none`` for tickets without one.  The timestamp is part of a ticket's
  identity, so an identity never changes part and a run only has to rewrite
  the parts its new rows fall in ("months that late rows touch").
* ``runs/run=<n>/<table>/part=<p>`` - derived tables of the same parts.
* ``commits`` - one row per committed run: its number, the last
  ``loaded_at`` it covers and the parts it rewrote.  A run's files are written
  first and its commit row last, so a run stopped before committing is simply
  redone (its folder is overwritten) and no month is counted twice.

The current state of a part is the one written by the latest committed run
that rewrote it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from citeflow.operators.dedup import deduplicate
from citeflow.plans.prepare import IDENTITY, PREPARED_COLUMNS, SURVIVOR_ORDER, parse_tickets, usable_plates
from citeflow.plans.reports import OFFENDER_COLUMNS

NO_PART = "none"
COMMIT_SCHEMA = "run bigint, through_loaded_at timestamp_ntz, parts array<string>"


def _part(ts) -> F.Column:
    return F.coalesce(F.substring(ts, 1, 7), F.lit(NO_PART))


def doc_id(cols=IDENTITY) -> F.Column:
    """Deterministic text id of a ticket identity (nulls and empty text are
    told apart by the JSON form)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def monthly_counts(survivors: DataFrame) -> DataFrame:
    return survivors.groupBy("part", F.year("issue_date").alias("year"), F.month("issue_date").alias("month")).agg(
        F.count(F.lit(1)).alias("count"))


def offender_documents(survivors: DataFrame) -> DataFrame:
    docs = usable_plates(survivors).withColumn("doc_id", doc_id())
    return docs.select("part", "doc_id", *[F.col(c).cast("string").alias(c) if c == "violation_code" else F.col(c)
                                           for c in OFFENDER_COLUMNS])


DERIVED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_counts": monthly_counts,
    "offender_documents": offender_documents,
}


class PreparedState:
    """The persisted, incrementally maintained prepared tickets."""

    def __init__(self, spark: SparkSession, state_dir: str, derived=tuple(DERIVED)):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.derived = tuple(derived)
        self._log: list[tuple[int, object, list[str]]] | None = None

    def _commit_log(self) -> list[tuple[int, object, list[str]]]:
        """The committed runs, read once and then kept up to date in memory
        (one short row per run)."""
        if self._log is None:
            self._log = [(r.run, r.through_loaded_at, list(r.parts)) for r in self.commits().collect()]
        return self._log

    @property
    def commits_dir(self) -> str:
        return f"{self.dir}/commits"

    def _run_dir(self, run: int) -> str:
        return f"{self.dir}/runs/run={run}"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def progress(self) -> tuple[int, object]:
        """(last committed run number or -1, last loaded_at covered or None)."""
        log = self._commit_log()
        if not log:
            return -1, None
        return max(r[0] for r in log), max(r[1] for r in log)

    def latest_parts(self, parts=None) -> list[tuple[str, int]]:
        """(part, run) of the latest committed version of each part; one entry
        per timestamp month."""
        latest: dict[str, int] = {}
        for run, _, run_parts in self._commit_log():
            for p in run_parts:
                if (parts is None or p in parts) and run > latest.get(p, -1):
                    latest[p] = run
        return sorted(latest.items())

    def read(self, table: str = "survivors", parts=None) -> DataFrame | None:
        """Current rows of ``table`` (for the given parts): each run's folder
        filtered to the parts whose latest version it holds."""
        latest = self.latest_parts(parts)
        if not latest:
            return None
        by_run: dict[int, list[str]] = {}
        for part, run in latest:
            by_run.setdefault(run, []).append(part)
        frames = [self.spark.read.parquet(f"{self._run_dir(run)}/{table}").where(F.col("part").isin(ps))
                  for run, ps in sorted(by_run.items())]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def apply(self, new_rows: DataFrame, through_loaded_at) -> list[str]:
        """One run: fold ``new_rows`` (raw delivered tickets) into the state and
        commit.  Returns the parts it rewrote."""
        last_run, _ = self.progress()
        run = last_run + 1
        parsed = parse_tickets(new_rows).withColumn("part", _part(F.col("violation_iso_timestamp")))
        parsed = parsed.select(*PREPARED_COLUMNS, "hidden_time", "part")
        parts = [r.part for r in parsed.select("part").distinct().collect()]
        if not parts:
            return []
        old = self.read("survivors", parts)
        combined = parsed if old is None else parsed.unionByName(old.select(*parsed.columns))
        keys = ["part", *IDENTITY]
        survivors = deduplicate(combined, keys, SURVIVOR_ORDER)
        run_dir = self._run_dir(run)
        survivors.write.mode("overwrite").partitionBy("part").parquet(f"{run_dir}/survivors")
        written = self.spark.read.parquet(f"{run_dir}/survivors")
        for name in self.derived:
            # Derived tables keep ``part`` as a column, so a run whose parts
            # derive no rows still leaves a readable, empty table.
            DERIVED[name](written).write.mode("overwrite").parquet(f"{run_dir}/{name}")
        commit = self.spark.createDataFrame([(run, through_loaded_at, parts)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_dir)
        self._commit_log().append((run, through_loaded_at, parts))
        return parts


def delivery_batches(tickets: DataFrame, after=None, group: str = "delivery") -> list[tuple[object, object]]:
    """Half-open ``loaded_at`` ranges ``(lo, hi]`` of the runs still to do, in
    order.  ``group`` is ``delivery`` (one run per loaded_at value) or a
    ``date_trunc`` unit such as ``day``, ``month`` or ``quarter`` (one run per
    load day, month or quarter).  The list holds one entry
    per run, never rows."""
    loads = tickets.select("loaded_at").distinct()
    if after is not None:
        loads = loads.where(F.col("loaded_at") > F.lit(after))
    if group == "delivery":
        key = F.col("loaded_at")
    else:
        key = F.date_trunc(group, "loaded_at")
    ends = loads.groupBy(key.alias("k")).agg(F.max("loaded_at").alias("hi")).orderBy("hi")
    his = [r.hi for r in ends.collect()]
    out, lo = [], after
    for hi in his:
        out.append((lo, hi))
        lo = hi
    return out


def maintain(spark: SparkSession, tickets: DataFrame, state_dir: str, group: str = "delivery",
             derived=tuple(DERIVED)) -> PreparedState:
    """Run every pending batch of deliveries in ``loaded_at`` order, resuming
    after the last committed run."""
    state = PreparedState(spark, state_dir, derived)
    _, through = state.progress()
    for lo, hi in delivery_batches(tickets, through, group):
        cond = F.col("loaded_at") <= F.lit(hi)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > F.lit(lo))
        state.apply(tickets.where(cond), hi)
    return state


def maintained_monthly_hotspots(state: PreparedState) -> DataFrame:
    counts = state.read("monthly_counts")
    if counts is None:
        return state.spark.createDataFrame([], "year int, month int, count bigint")
    return (counts.groupBy("year", "month").agg(F.sum("count").cast("bigint").alias("count"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()))


def published_offender_documents(state: PreparedState) -> DataFrame:
    docs = state.read("offender_documents")
    if docs is None:
        return state.spark.createDataFrame([], "doc_id string, " + ", ".join(f"{c} string" for c in OFFENDER_COLUMNS))
    return docs.select("doc_id", *OFFENDER_COLUMNS)
