"""Mixes sources to target weights by systematic sampling.

A source's target is its weight's share of all words, but at most
``max_repeats`` times the source; what is over goes to the others by weight.
Each document of a source then expects target / size copies.  The expected
copies are summed up along the source's documents, one random offset for each
source is added, and a document is taken once for every whole number that the
sum crosses on its way.  So the copies of a document differ from what it
expects by less than one.  Documents are summed up in order of size, which
keeps the number of words near the target as well.

A null text has no words; it expects copies like any other.  Documents without
a source form a source of their own, the last.  The same input gives the same
mix.
"""

from __future__ import annotations

import math

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.running_totals import with_total_before
from citeflow.llm.words import WORD

#: Expected copies are summed up as whole numbers of this part of a copy, so sums don't depend on their order.
PART_BITS = 24
ONE = 1 << PART_BITS


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1),
            max_repeats: float = 3) -> dict[str | None, float]:
    """Words to take from each source; the weights repeat along the sorted sources."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left, open_ = {}, float(sum(sizes.values())), [s for s in order if sizes[s]]
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > max_repeats * sizes[s]]
        for s in full or open_:
            out[s] = float(max_repeats * sizes[s]) if full else share * weight[s]
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return {s: out.get(s, 0.0) for s in order}


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3,
                seed: int = 0, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(id, key, source, size, source_size, target, copies) of every document;
    ``key`` is the hash of its text."""
    sized = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("key"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    ranked = with_total_before(spark, sized, "source", F.lit(1).cast("long"), ["size", "key", "id"])
    # One row for each source.
    sizes = {r["source"]: r["size"] for r in ranked.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    plan = []
    for s, target in targets(sizes, weights, max_repeats).items():
        offset = xxhash.xxh64_intdigest(repr(s), seed) % ONE
        plan.append((s, sizes[s], target, math.floor(target / sizes[s] * ONE + 0.5) if sizes[s] else 0, offset))
    plan = spark.createDataFrame(plan, "s string, source_size long, target double, step long, offset long")
    crossed = [F.shiftright(F.col("step") * n + F.col("offset"), PART_BITS) for n in (F.col("before") + 1, F.col("before"))]
    return ranked.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "key", "source", "size", "source_size", "target", (crossed[0] - crossed[1]).alias("copies"))
