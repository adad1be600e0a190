"""Scores texts with a bigram language model held in a log-frequency Bloom filter.

Training counts every word and every pair of neighbouring words.  A count c is
quantised to level ``1 + floor(log(c) / log(LEVEL_BASE))``, and an n-gram is put
into the Bloom filter once with each level that occurs, up to its own.  A worker
reads a level back by probing these from the lowest on until a probe fails, so
the filter never reports less than was stored and rarely reports more.

The filter is as large as its entries need, up to a bound that keeps its
broadcast small.  Beyond that the n-grams of the rarest levels stay in the table
of counts, and texts get the levels of those that the filter lacks by a join.
The model thus holds every n-gram seen, at any size of the corpus.  Word
probabilities use the mean count of their level less an absolute discount; the
discounts give unseen words their share.  Pair probabilities are interpolated
with those.

Exact word counts are kept too, for an add-one unigram score of each text
beside the model's.  The words above a level that bounds them to
``EXACT_WORDS`` rows are broadcast; the others are joined.

A null text counts as empty: it holds the end token alone.  An empty table
gives an empty result.  Rows are scored one by one, so repeated ids and texts
give repeated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.bloom import SEGMENTS, collect_filter, held, segment_of
from citeflow.llm.words import mix, small_slices, word_hashes
from citeflow.session import stage

LEVEL_BASE = 1.3
BITS_PER_ENTRY = 10
#: Most bits of the filter; 128 MB for each worker.
FILTER_BITS = 1 << 30
EXACT_WORDS = 1 << 21
#: Share of the pair probability where the first word of the pair is known.
PAIR_SHARE = 0.1
#: Stands for the start and the end of a text; no word has white space.
EDGE = word_hashes([b"\n"])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words of all texts, the place there of each token,
    and tokens per text.  An end token follows the words of each text."""
    # The space at the end makes the split return an empty word there, and only there.
    ended = pc.binary_join_element_wise(texts.fill_null(""), "", " ")
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))
    found = split.flatten().dictionary_encode()
    words = [word or b"\n" for word in found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)]
    return word_hashes(words), found.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; the first of a text follows the end of another."""
    return np.concatenate([EDGE, tokens[:-1]])


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> Iterator[pa.RecordBatch]:
        tokens = np.concatenate(held)
        held.clear()
        for order, ngrams in ((1, tokens), (2, _pairs(_before(tokens), tokens))):
            ngrams, n = np.unique(ngrams, return_counts=True)
            for at in range(0, len(ngrams), 100_000):
                part = ngrams[at:at + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), order, np.int8)), pa.array(part), pa.array(n[at:at + 100_000])],
                    ["size", "ngram", "n"])

    for batch in small_slices(batches, "text"):
        words, place, _ = _tokens(batch.column("text"))
        held.append(words[place])
        if sum(map(len, held)) > 4_000_000:
            yield from counted()
    if held:
        yield from counted()


def ngram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(size, ngram, n, level): how often each word (size 1) and each pair
    (size 2) occurs; ``ngram`` is the hash of its words."""
    found = docs.select(F.col(text).alias("text")).mapInArrow(_count, "size byte, ngram long, n long")
    # No task gives an n-gram often, so summing before the shuffle would only cost time.
    return found.repartition("size", "ngram").groupBy("size", "ngram").agg(F.sum("n").alias("n")).withColumn("level", _level(F.col("n")))


def _level(n: Column) -> Column:
    # The small addend keeps exact powers of the base in their own level.
    return (F.lit(1) + F.floor(F.log(n) / math.log(LEVEL_BASE) + 1e-9)).cast("int")


def _entry(ngrams: np.ndarray, level: int) -> np.ndarray:
    return mix(ngrams + np.array([level], np.uint64) * np.uint64(0xD6E8FEB86659FD93))


PACKED = {"size": np.int8, "ngram": np.uint64, "level": np.uint8}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the n-grams of a segment together, as arrays: these take half the bytes of single rows."""
    held: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        held.clear()
        columns = [table[name].to_numpy().astype(kind) for name, kind in PACKED.items()]
        segment = segment_of(columns[1])
        order, ends = np.argsort(segment, kind="stable"), np.cumsum(np.bincount(segment, minlength=SEGMENTS))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SEGMENTS)),
             *(pa.array([x.tobytes() for x in np.split(c[order], ends[:-1])], pa.binary()) for c in columns)],
            ["segment", *PACKED])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > 1_000_000:
            yield packed()
    if held:
        yield packed()


def _entries(stored: dict[int, list[int]]):
    """Each n-gram of a group with every level stored for its size, up to its own."""

    def entries(part: pd.DataFrame) -> np.ndarray:
        size, ngrams, levels = (np.frombuffer(b"".join(part[name]), kind) for name, kind in PACKED.items())
        return np.concatenate([_entry(ngrams[(size == k) & (levels >= level)], level)
                               for k, held_levels in stored.items() for level in held_levels])

    return entries


def _log_p(word_p: np.ndarray, word: np.ndarray, known: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """log10 probability of words, from the levels of each, of the word before it and of the pair."""
    p = word_p[word]
    # The least count of the pair over the most of the word: sums stay within 1.
    after = np.where(pair > 0, LEVEL_BASE ** (pair - 1.0 - known), 0.0)
    return np.log10(np.where(known > 0, (1 - PAIR_SHARE) * p + PAIR_SHARE * np.minimum(after, 1.0), p))


@dataclass
class Model:
    bits: np.ndarray  # packed bits, one row for each segment
    stored: dict[int, list[int]]  # levels in the filter, by n-gram size
    rest: dict[int, int]  # n-grams below this level are only in the table of counts; 0 if there are none
    word_p: np.ndarray  # probability of a word by level; at 0 that of an unseen word
    total: int
    distinct: int
    exact: np.ndarray  # sorted hashes of frequent words
    exact_n: np.ndarray
    exact_first: int  # words of lower levels are not in ``exact``

    def count(self, words: np.ndarray) -> np.ndarray:
        """Exact count of each word that is in ``exact``, else 0."""
        if not len(self.exact):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.exact, words), len(self.exact) - 1)
        return np.where(self.exact[at] == words, self.exact_n[at], 0)

    def levels(self, ngrams: np.ndarray, size: int, counts: np.ndarray | None = None) -> np.ndarray:
        """Level of each n-gram, by probing upwards until a level is missing; 0 if the filter lacks it.
        The filter has all levels of a known count, so only those above it are probed."""
        found, segment = np.zeros(len(ngrams), np.int64), segment_of(ngrams)
        if counts is not None:
            known = counts > 0
            found[known] = 1 + np.floor(np.log(counts[known]) / math.log(LEVEL_BASE) + 1e-9)
        left = np.argsort(segment.astype(np.uint8), kind="stable")  # one segment after another fits the processor's cache
        for level in self.stored[size]:
            sure = found[left] >= level
            probed = left[~sure]
            probed = probed[held(self.bits, segment[probed], _entry(ngrams[probed], level))]
            found[probed] = level
            left = np.concatenate([left[sure], probed])
            if not len(left):
                break
        return found

    def score(self, words: np.ndarray, at: np.ndarray,
              counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """log10 probability of each token ``words[at]`` after the one before it; the places of
        those that need levels from the table of counts, which have 0; and for
        these the hashes and levels of the word, the one before, and the pair."""
        tokens = words[at]
        before = _before(tokens)
        level = self.levels(words, 1, counts)[at]
        ngrams = _pairs(before, tokens)
        pairs, place = np.unique(ngrams, return_inverse=True)
        pair = self.levels(pairs, 2)[place]
        known = np.concatenate([self.levels(EDGE, 1), level[:-1]])  # of the word before
        lacking = (pair == 0) & (self.rest[2] > 0) | ((level == 0) | (known == 0)) & (self.rest[1] > 0)
        open = np.flatnonzero(lacking)
        return (np.where(lacking, 0.0, _log_p(self.word_p, level, known, pair)), open,
                [x[open] for x in (tokens, before, ngrams, level, known, pair)])


def _lowest_that_fits(levels: dict[int, int], room: int, stored_levels: bool) -> tuple[int, int]:
    """The lowest level from which on all n-grams fit into ``room`` entries, and how many these take."""
    lowest, entries, above = max(levels, default=0) + 1, 0, 0
    for level in sorted(levels, reverse=True):
        above += levels[level]
        # One more level is stored for all n-grams from here on up.
        more = entries + above if stored_levels else above
        if more > room:
            return lowest, entries
        lowest, entries = level, more
    return 1, entries


def train(spark: SparkSession, counts: DataFrame, filter_bits: int = FILTER_BITS,
          exact_words: int = EXACT_WORDS) -> Model:
    """Builds the filter from a written ``ngram_counts`` table.

    The driver gets at most ``filter_bits`` bits, at most ``exact_words`` exact counts
    and a few rows for each level.
    """
    by_level: dict[int, dict[int, int]] = {1: {}, 2: {}}
    sums: dict[int, int] = {}
    for r in counts.groupBy("size", "level").agg(F.count("*").alias("ngrams"), F.sum("n").alias("n")).collect():
        by_level[r["size"]][r["level"]] = r["ngrams"]
        if r["size"] == 1:
            sums[r["level"]] = r["n"]
    words, room = by_level[1], filter_bits // BITS_PER_ENTRY
    # Words take half of the room at most, pairs what is left.
    first, entries = {}, 0
    for size, part in ((1, room // 2), (2, room)):
        first[size], more = _lowest_that_fits(by_level[size], part - entries, True)
        entries += more
    stored = {size: sorted(q for q in levels if q >= first[size]) for size, levels in by_level.items()}
    rest = {size: first[size] if first[size] > 1 else 0 for size in first}
    whole = 8 * SEGMENTS  # each segment has whole bytes
    bits = collect_filter(
        counts.where(F.col("level") >= F.when(F.col("size") == 1, first[1]).otherwise(first[2]))
        .select(*PACKED).mapInArrow(_pack, "segment long, size binary, ngram binary, level binary"),
        whole * (1 + entries * BITS_PER_ENTRY // whole), _entries(stored))

    total, distinct = sum(sums.values()), sum(words.values())
    once, twice = words.get(1, 0), 1 + int(math.log(2) / math.log(LEVEL_BASE) + 1e-9)  # the level of count 2
    discount = once / (once + 2 * words[twice]) if once and words.get(twice) else 0.5
    word_p = np.zeros(max(words, default=0) + 1)
    for q in words:
        word_p[q] = (sums[q] / words[q] - discount) / total
    word_p[0] = 1 - sum(word_p[q] * words[q] for q in words)

    exact_first, _ = _lowest_that_fits(words, exact_words, False)
    table = counts.where((F.col("size") == 1) & (F.col("level") >= exact_first)).select("ngram", "n").toArrow()
    exact = table["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(exact)
    return Model(bits, stored, rest, word_p, total, distinct, exact[order], table["n"].to_numpy()[order], exact_first)


OPEN = ("word", "before", "pair", "word_level", "before_level", "pair_level")
SCORED = ("id long, flag boolean, n_tokens long, n_known long, base double, score double, others array<long>, "
          f"open array<struct<{','.join(f'{name}:long' for name in OPEN)}>>")


def _with_rare_levels(scored: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Adds the scores of the ``open`` tokens, with the levels of n-grams that only ``counts`` has."""
    def lacked(size: int, *names: str) -> Column:
        ngrams = [F.transform(F.filter("open", lambda o: o[f"{name}_level"] == 0), lambda o: o[name]) for name in names]
        return F.transform(F.array_distinct(F.concat(*ngrams)),
                           lambda x: F.struct(F.lit(size).cast("byte").alias("size"), x.alias("ngram")))

    rare = counts.where(F.col("level") < F.when(F.col("size") == 1, model.rest[1]).otherwise(model.rest[2]))
    found = (scored.select("row", F.explode(F.concat(lacked(1, "word", "before"), lacked(2, "pair"))).alias("lacked"))
             .select("row", "lacked.*").join(rare.select("size", "ngram", "level"), on=["size", "ngram"])
             .groupBy("row").agg(F.collect_list("ngram").alias("ngrams"), F.collect_list("level").alias("levels")))
    word_p = model.word_p

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for open, ngrams, levels in zip(*(batch.column(c) for c in ("open", "ngrams", "levels"))):
                word, before, pair, *known = (open.values.field(name).to_numpy() for name in OPEN)
                if ngrams.is_valid:
                    ngrams, levels = ngrams.values.to_numpy(), levels.values.to_numpy()
                    order = np.argsort(ngrams)
                    ngrams, levels = ngrams[order], levels[order]
                    for k, wanted in enumerate((word, before, pair)):
                        at = np.minimum(np.searchsorted(ngrams, wanted), len(ngrams) - 1)
                        known[k] = np.where((known[k] == 0) & (ngrams[at] == wanted), levels[at], known[k])
                sums.append(_log_p(word_p, *known).sum())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums, pa.float64())], ["row", "rare"])

    sums = (scored.where(F.size("open") > 0).select("row", "open").join(found, on="row", how="left")
            .select("row", "open", "ngrams", "levels").mapInArrow(score, "row long, rare double"))
    return scored.drop("open").join(sums, on="row", how="left").withColumn(
        "score", F.col("score") + F.coalesce("rare", F.lit(0.0)))


def score_texts(spark: SparkSession, docs: DataFrame, counts: DataFrame, model: Model, id: str = "doc_id",
                text: str = "text", flag: Column | None = None) -> DataFrame:
    """One row for each text: id, flag, n_tokens, n_known (tokens that training
    saw), base_score (add-one unigram) and score (the model), both log10."""
    shared = spark.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = Model(**shared.value)
        for batch in small_slices(batches, "text"):
            words, place, sizes = _tokens(batch.column("text"))
            tokens = words[place]
            row, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            counts = m.count(words)
            n = counts[place]
            known = n > 0
            others = tokens[~known] if m.exact_first > 1 else tokens[:0]
            ends = np.cumsum(np.bincount(row[~known], minlength=len(sizes))) if m.exact_first > 1 else sizes * 0
            score, open, lacking = m.score(words, place, counts)
            open_ends = np.searchsorted(open, np.concatenate([starts, [len(tokens)]])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("flag"), pa.array(sizes),
                 pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(np.log10(n + 1.0), starts)),
                 pa.array(np.add.reduceat(score, starts)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                          pa.array(others.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(open_ends), pa.StructArray.from_arrays(
                     [pa.array(x.view(np.int64)) for x in lacking], OPEN))],
                ["id", "flag", "n_tokens", "n_known", "base", "score", "others", "open"])

    rows = docs.select(F.col(id).cast("long").alias("id"),
                       (F.lit(None).cast("boolean") if flag is None else flag).alias("flag"), F.col(text).alias("text"))
    scored = rows.mapInArrow(score, SCORED)
    if model.exact_first > 1 or any(model.rest.values()):
        scored = stage(spark, scored.withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    if any(model.rest.values()):
        scored = _with_rare_levels(scored, counts, model)
    if model.exact_first > 1:
        # Words too rare for the broadcast: their exact counts come by a join.
        rare = counts.where((F.col("size") == 1) & (F.col("level") < model.exact_first)).select("ngram", "n")
        more = (scored.select("row", F.explode("others").alias("ngram")).join(rare, on="ngram")
                .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
        scored = (scored.drop("others").join(more, on="row", how="left")
                  .withColumn("n_known", F.col("n_known") + F.coalesce("more_known", F.lit(0)))
                  .withColumn("base", F.col("base") + F.coalesce("more", F.lit(0.0))))
    each = math.log10(model.total + model.distinct + 1)
    return scored.select("id", "flag", "n_tokens", "n_known",
                         (F.col("base") - F.col("n_tokens") * each).alias("base_score"), "score")


def trained_scores(spark: SparkSession, docs: DataFrame, held_out: Column, filter_bits: int = FILTER_BITS,
                   exact_words: int = EXACT_WORDS) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text) with a model of those that
    are not ``held_out``."""
    counts = stage(spark, ngram_counts(docs.where(~held_out)), "lm-counts")
    model = train(spark, counts, filter_bits, exact_words)
    scores = score_texts(spark, docs, counts, model, flag=held_out)
    return scores.select(F.col("id").alias("doc_id"), F.col("flag").alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
