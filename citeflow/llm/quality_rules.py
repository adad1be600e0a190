"""Rejects documents of outlying shape, by robust statistics of their language and source.

Fixed rules reject texts that are very short or repeat themselves.  The others
are described by five numbers: word length, and the shares of symbols, of
repeated lines, of repeated word windows and of words equal to the one before,
each transformed so that ordinary texts spread evenly.  For each language and
source, the minimum covariance determinant gives centre and covariance of these
vectors: among subsets of three quarters of the documents, it takes the one whose
covariance has the smallest determinant, so junk cannot pull the estimate towards
itself.  The search begins from three estimates on which far vectors have little
weight.  Each is improved by steps that keep the documents closest to the last
estimate and estimate again, and the smallest determinant wins.  A document whose
squared Mahalanobis distance from its group is beyond ``LIMIT`` (more in small
groups) is rejected.

Groups of fewer than ``LEAST_GROUP`` documents share one estimate for their
language; languages with fewer left share one for all.  If these are fewer than
``LEAST_POOL``, too few to estimate five numbers, only the fixed rules hold.  Null languages and sources form groups like any other.
Null and empty texts have no words and fail the fixed rules.  An empty table gives
an empty result.  Equal rows get equal results, one each.  Very long texts are read whole.

All steps are DataFrame expressions.  The text is read once; each estimate is a
map-side combined aggregate over a few numbers for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.words import SPACE
from citeflow.session import stage

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
#: Smaller groups are pooled: a handful of sources' junk could be most of them.
LEAST_GROUP = 200
#: The last pool needs ten documents for each number that is estimated from them.
LEAST_POOL = 50
STEPS = 5
KEPT_SHARE = 0.75
#: Squared distance that one in ten thousand normally spread documents exceeds, with five numbers.
LIMIT = 25.7
#: Estimates from few documents vary, so a group of n has a limit of LIMIT * (1 + SMALL_GROUP / n).
SMALL_GROUP = 50
#: Covariance of normally spread vectors of five numbers, against that of the three quarters closest to their centre.
WIDEN = 1.41
#: The five numbers, and the least standard deviation that they are taken to have.  Word length spreads by about as
#: much within a group; most texts repeat nothing, and there the least keeps a single repeated line from being an outlier.
FEATURES = {"word_length": 0.03, "symbols": 0.05, "lines": 0.12, "windows": 0.12, "stutter": 0.05}
PAIRS = [(a, b) for i, a in enumerate(FEATURES) for b in list(FEATURES)[:i + 1]]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_stutters and n_repeat_words."""
    others = [c for c in docs.columns if c != text]
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(*others, words.alias("_words"), lines.alias("_lines"),
                      F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    out = out.select(*others, "n_symbols", F.size("_words").cast("long").alias("n_words"),
                     F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                     F.size("_lines").cast("long").alias("n_lines"),
                     (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                     F.size(F.filter("_words", lambda w, i: (i > 0) & (w == F.get("_words", i - 1)))).cast("long").alias("n_stutters"),
                     windows.alias("_windows"))
    # Equal windows lie side by side once sorted; only texts that have some are sorted.
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeated, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    same = lambda window, place: F.coalesce(F.get("_sorted", place)["h"] == window["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("_sorted", lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n"), (s + WINDOW).alias("end")))
    return out.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")).drop("_sorted")


def _features() -> list[Column]:
    """The shares are eased towards zero, and the word length towards five, for short texts."""
    n = F.col("n_words")
    return [F.log((F.col("word_chars") + 250) / (n + 50)).alias("word_length"),
            F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 100)).alias("symbols"),
            F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 4)).alias("lines"),
            F.sqrt(F.col("n_repeat_words") / (n + 50)).alias("windows"),
            F.sqrt(F.col("n_stutters") / (n + 50)).alias("stutter")]


def _grouped(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Adds ``group``: language and source, or what stands in for those that are too small; null if all are."""
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("-"))
    parts = stage(spark, rows.where("not base_failed").groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source"))
                  .agg(F.count("*").alias("size")), "quality-sizes")
    parts = parts.withColumn("group", F.concat_ws("/", name(F.col("_lang")), name(F.col("_source"))))
    for wider, least in ((name(F.col("_lang")), LEAST_GROUP), (F.lit("*"), LEAST_GROUP), (F.lit(None).cast("string"), LEAST_POOL)):
        large = parts.groupBy(F.col("group").alias("_group")).agg(F.sum("size").alias("_size")).where(F.col("_size") >= least)
        parts = (parts.join(large, F.col("group") == F.col("_group"), "left")
                 .withColumn("group", F.when(F.col("_group").isNotNull(), F.col("group")).otherwise(wider))
                 .drop("_group", "_size"))
    # One row for each language and source: Spark broadcasts the table while it is small, so documents stay where they are.
    parts = stage(spark, parts.drop("size"), "quality-parts")
    return rows.join(parts, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left").drop(
        "_lang", "_source")


def _factors(covariance: dict[tuple[str, str], Column]) -> dict[tuple[str, str], Column]:
    """The Cholesky factor of a covariance, as columns."""
    names, out = list(FEATURES), {}
    for i, a in enumerate(names):
        for b in names[:i + 1]:
            rest = covariance[a, b]
            for c in names[:names.index(b)]:
                rest = rest - out[a, c] * out[b, c]
            out[a, b] = F.sqrt(F.greatest(rest, F.lit(FEATURES[a] ** 2))) if a == b else rest / out[b, b]
    return out


def _with_distance(rows: DataFrame, shapes: DataFrame, *more: str) -> DataFrame:
    """Adds the squared Mahalanobis distance of each row from its group's estimates, and columns ``more`` of these."""
    out, names = rows.join(shapes, on="group", how="left"), list(FEATURES)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mid_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"f_{a}_{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", rest / F.col(f"f_{a}_{a}"))
    return out.select(*rows.columns, *more, sum(F.col(f"z_{a}") ** 2 for a in names).alias("distance"))


def _moments(rows: DataFrame) -> DataFrame:
    """Means and covariances of the features for each group and start."""
    return rows.groupBy("group", "start").agg(*(F.avg(a).alias(f"mid_{a}") for a in FEATURES), *(
        F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in PAIRS))


def _first_shapes(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Three estimates for each group on which far vectors have little weight.

    Vectors are measured from the medians in units of the quartiles' spread.  Then
    each number is bounded, or each vector gets the same length, or far vectors
    move to the centre.
    """
    names = list(FEATURES)
    thirds = rows.groupBy("group").agg(*(F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(a) for a in names))
    middles = stage(spark, thirds.select("group", *(F.col(a)[1].alias(f"mid_{a}") for a in names), *(
        F.greatest((F.col(a)[2] - F.col(a)[0]) / 1.35, F.lit(FEATURES[a])).alias(f"s_{a}") for a in names)), "quality-middles")
    scaled = rows.join(middles, on="group").select(
        "group", *(((F.col(a) - F.col(f"mid_{a}")) / F.col(f"s_{a}")).alias(a) for a in names))
    length = F.sqrt(sum(F.col(a) ** 2 for a in names))
    forms = (F.tanh, lambda z: F.when(length > 0, z / length).otherwise(0.0),
             lambda z: F.when(length <= len(names) ** 0.5, z).otherwise(0.0))
    tamed = scaled.select("group", F.inline(F.array(*(
        F.struct(F.lit(k).alias("start"), *(form(F.col(a)).alias(a) for a in names)) for k, form in enumerate(forms)))))
    spread = _moments(tamed).drop(*(f"mid_{a}" for a in names)).join(middles, on="group")
    return _shapes(spread, {(a, b): F.col(f"c_{a}_{b}") * F.col(f"s_{a}") * F.col(f"s_{b}") for a, b in PAIRS})


def _shapes(moments: DataFrame, covariance: dict[tuple[str, str], Column]) -> DataFrame:
    """Centre and Cholesky factor of each group and start, and the logarithm of the factor's determinant."""
    factors = _factors({(a, b): c + (FEATURES[a] ** 2 if a == b else 0) for (a, b), c in covariance.items()})
    return moments.select("group", "start", *(f"mid_{a}" for a in FEATURES), *(f.alias(f"f_{a}_{b}") for (a, b), f in factors.items())
                          ).withColumn("volume", sum(F.log(f"f_{a}_{a}") for a in FEATURES))


def group_shapes(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Size, centre and Cholesky factor of each group, from ``rows`` (group and the features)."""
    shapes = _first_shapes(spark, rows)
    for _ in range(STEPS):
        shapes = stage(spark, shapes, "quality-shapes")
        far = _with_distance(rows, shapes, "start")
        limits = stage(spark, far.groupBy("group", "start").agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("at")),
                       "quality-limits")
        near = far.join(limits, on=["group", "start"]).where(F.col("distance") <= F.col("at"))
        shapes = _shapes(_moments(near), {(a, b): F.col(f"c_{a}_{b}") * WIDEN for a, b in PAIRS})
    shapes = stage(spark, shapes, "quality-shapes")
    least = shapes.groupBy("group").agg(F.min_by(F.struct(*shapes.columns[1:]), F.struct("volume", "start")).alias("best"))
    sizes = rows.groupBy("group").agg(F.count("*").alias("size"))
    return stage(spark, least.select("group", "best.*").join(sizes, on="group"), "quality-shapes")


def judge_documents(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """(id, key, the text statistics, base_failed, distance, kept) of every text; ``key`` is the text's hash."""
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("key"), F.col(lang).cast("string").alias("lang"),
                       F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    counts = text_statistics(rows).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    rows = stage(spark, _grouped(spark, stage(spark, counts.select("*", *_features()), "quality-counts")), "quality-groups")
    shapes = group_shapes(spark, rows.where("not base_failed and group is not null").select("group", *FEATURES))
    judged = _with_distance(rows, shapes, "size")
    near = F.col("distance") <= LIMIT * (1 + SMALL_GROUP / F.col("size"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True))).drop("group", "size", *FEATURES)
