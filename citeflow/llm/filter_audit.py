"""Audits how document filters overlap, for every order in which they could run.

Each document is reduced to the set of filters that it fails, and the sets are
counted for each part of the corpus.  From these counts follows, for each of
the coalitions of filters, how many documents it removes.  That table answers
everything else: what a filter removes after others is the difference of two
coalitions, and its Shapley value, its fair share of all removals, is the
solution of a least-squares problem over the coalitions.  The problem is solved
once, in rational numbers and for any removals; its solution times the number
of orders consists of whole numbers, so the counts are exact.

The text is read once.  What is shuffled is a digest of each text, reduced
before copies of it meet; a text or a part that a third of all rows share is no
burden to a single task.

Null texts count as empty, equal to other empty texts; very long texts are read
whole.  Null parts count as the empty string.  A document without an id comes
after all others and has no labels; documents with the same id aren't earlier
than one another.  If an id has several labels, one that is set counts.  An
empty table has no parts and gives no rows.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.llm.words import SPACE

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT = 50  # percent of the words
MOST_CAPITALS = 2  # percent of the code points


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repetitive, full of capitals or holds markup: filters A to D."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return [F.size(words) < LEAST_WORDS,
            100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.length(text),
            text.rlike("[#$%&*|]")]


def failed_sets(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(part, failed, n, good, toxic): documents that fail exactly the filters whose bits
    are set in ``failed``, and those among them with each label.  Filter E is failed by
    texts that a document with a smaller id has as well."""
    failed = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col(text))))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"), failed.alias("failed"))
    marks = labels.groupBy(F.col(id).alias("id")).agg(*(F.max(F.when(F.col(c) == 1, 1)).alias(c) for c in ("quality", "toxic")))
    alike = ["digest", "failed", "part", "quality", "toxic"]
    rows = rows.join(marks, on="id", how="left").groupBy("id", *alike).agg(F.count(F.lit(1)).alias("n"))
    # A row for each text, part and label: its documents, and those of them with the smallest id.
    texts = rows.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "n")).alias("least"))
    texts = texts.withColumn("first", F.min("least").over(Window.partitionBy("digest")))
    first = F.when(F.col("least.id").eqNullSafe(F.col("first.id")), F.col("least.n")).otherwise(0)
    split = F.array(F.struct(F.col("failed"), first.alias("n")),
                    F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), (F.col("n") - first).alias("n")))
    split = texts.select("part", "quality", "toxic", F.inline(split))
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.coalesce(F.sum(F.when(F.col(c) == 1, F.col("n"))), F.lit(0)).alias(name)
                                 for c, name in (("quality", "good"), ("toxic", "toxic"))))


def shapley_weights(players: int) -> list[list[int]]:
    """For each player, the weight of every coalition's value in the player's Shapley
    value times the number of orders.

    The values minimise the squared error of all proper coalitions' sums, weighted by
    the Shapley kernel, while their total is that of the grand coalition.  This solves
    the normal equations with one right-hand side for each coalition.
    """
    everyone = (1 << players) - 1
    kernel = {s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count()))
              for s in range(1, everyone)}
    rows = [[sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in range(players)] + [Fraction(1)]
            + [kernel[s] if s in kernel and s >> i & 1 else Fraction(0) for s in range(everyone + 1)] for i in range(players)]
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(s == everyone) for s in range(everyone + 1)])
    for k in range(players + 1):
        pivot = next(r for r in range(k, players + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(players + 1):
            if r != k:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [[int(x * factorial(players)) for x in row[players + 1:]] for row in rows[:players]]


def filter_steps(spark: SparkSession, sets: DataFrame, filters: str = FILTERS) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley) of every part and order of the filters, from the result of :func:`failed_sets`."""
    everyone = (1 << len(filters)) - 1
    meets = lambda s, n: F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(n))), F.lit(0))
    removals = sets.groupBy("part").agg(F.sum("n").alias("documents"), *(
        F.array(*(meets(s, n) for s in range(everyone + 1))).alias(f"by_{n}") for n in ("n", "good", "toxic")))
    weights, steps = shapley_weights(len(filters)), []
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, 1 << f, before, before | 1 << f, weights[f]))
            before |= 1 << f
    steps = spark.createDataFrame(steps, "filter_order string, step int, own int, before int, after int, weights array<bigint>")
    after = removals.select("*", F.posexplode("by_n").alias("after", "gone")).join(steps, on="after")
    more = lambda by: F.get(by, F.col("after")) - F.get(by, F.col("before"))
    shares = F.aggregate(F.zip_with("by_n", "weights", lambda n, w: n * w), F.lit(0).cast("long"), lambda a, x: a + x)
    return after.select(
        "part", "filter_order", "step", (F.col("documents") - F.col("gone")).alias("kept"), more("by_n").alias("removed"),
        (F.get("by_n", F.col("own")) - more("by_n")).alias("redundant"),
        (F.get("by_n", F.lit(everyone)) - F.get("by_n", everyone - F.col("own"))).alias("unique_fails"),
        more("by_good").alias("good_lost"), more("by_toxic").alias("toxic_lost"), shares.alias("shapley"))
