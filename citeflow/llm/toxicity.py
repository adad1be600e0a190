"""Scores how toxic texts are, by a lexicon learned from labelled ones.

The lexicon holds whole words and beginnings of words that toxic texts have far
more often than clean ones.  Its trie is read together with a Levenshtein
automaton for one error, so misspelled terms are found in one pass over a
word's letters; the joint states are worked out as words need them.  How much a
term counts, and how much its misspellings do, follows from the labelled texts
that have them: a misspelling that is an ordinary word counts for little.

The words around a term tell abuse from quotation: between quotation marks, or
soon after a word of reporting, a term is quoted unless it addresses somebody.
Quoted terms count apart.  A logistic regression on the weight of a text's
abusive terms, its strongest one and its quoted terms gives the score.

The lexicon and the regression are fitted on at most ``MOST_LABELLED`` labelled
texts, chosen by the hash of their ids and free of near copies; terms are
weighted for each by what the other folds show.  Every text is then read whole, once, and scored by itself.

Null and empty texts have no terms and get the lowest score there is.  Very long
texts are read whole.  Texts of equal words get equal scores.  Rows without an id
are scored but never learned from; of several labels for an id the highest
counts.  Without toxic labels every text counts as clean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.words import small_slices, text_bytes
from citeflow.session import stage

MOST_LABELLED = 20000
MOST_TERMS = 2000
FOLDS = 4
#: A text that shares one of so many least hashes with another counts as its copy.
SKETCH = 3
#: Lengths of beginnings of words, and the shortest term that may be misspelled.
STEMS = range(4, 13)
LEAST_MISSPELLED = 5
#: How many times as often a term is in toxic texts as in clean ones, at least.
LEAST_RATIO = 3
#: A misspelling counts like its term from so much of the term's texts on.
TRUST = 0.1
AROUND = 5
REPORTING = {"said", "says", "called", "calls", "quote", "quoted", "word", "term", "insult", "sagte", "nannte", "wort", "dijo",
             "llamó", "palabra", "dit", "appelé", "mot"}
ADDRESS = {"you", "your", "you're", "du", "dich", "dein", "tú", "eres", "tu", "toi", "vous"}
OPENING, CLOSING = "\"'“„«‹‘", "\"'”“»›’"
EDGE = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "“„«‹‘”»›’…¡¿"


class Lexicon(dict):
    """The terms that a word holds, as places 2 * term + errors.  Terms that end in a space are whole words."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.children, self.term, self.terms = [{}], [None], terms
        for place, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = place
        self.states: dict[frozenset, int] = {}
        self.next: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.found: list[tuple[int, ...]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The joint state for (trie node, errors so far), with those that a missing letter leads to."""
        places |= {(child, 1) for node, errors in places if not errors for letter, child in self.children[node].items()
                   if letter != " "}
        key = frozenset(p for p in places if not p[1] or (p[0], 0) not in places)
        if key not in self.states:
            self.states[key] = len(self.next)
            self.next.append({})
            self.sets.append(key)
            self.found.append(tuple(
                2 * self.term[node] + errors for node, errors in key
                if self.term[node] is not None and (not errors or len(self.terms[self.term[node]].rstrip()) >= LEAST_MISSPELLED)))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, errors in self.sets[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], errors))
            if not errors and letter != " ":
                after |= {(node, 1), *((child, 1) for other, child in self.children[node].items() if other not in (letter, " "))}
        self.next[state][letter] = out = self._state(after)
        return out

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 200_000:
            self.clear()
        state, found = self.start, {}
        for letter in word.strip(EDGE) + " ":
            after = self.next[state].get(letter)
            state = self._step(state, letter) if after is None else after
            for place in self.found[state]:
                found[place // 2] = min(place, found.get(place // 2, place))
            if not self.sets[state]:
                break
        self[word] = out = tuple(found.values())
        return out


def is_quoted(words: list[str], at: int) -> bool:
    """Whether the words around the one at ``at`` quote it rather than use it against somebody."""
    before, after = words[max(0, at - AROUND):at + 1], words[at:at + AROUND + 1]
    opened = max((i for i, w in enumerate(before) if w[0] in OPENING), default=None)
    if opened is not None and not any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in before[opened:-1]):
        if any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in after):
            return True
    near = {w.strip(EDGE) for w in before[:-1]}
    return bool(near & REPORTING) and not near & ADDRESS


def terms_of(text: str, lexicon: Lexicon) -> dict[int, bool]:
    """The terms in a text, as places in the lexicon, and whether each is only quoted."""
    words, out = text.lower().split(), {}
    for at, found in enumerate(map(lexicon.__getitem__, words)):
        if found:
            quoted = is_quoted(words, at)
            for place in found:
                out[place] = quoted and out.get(place, True)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's least hashes of five words in a row, under several seeds; near copies share most of them."""
    for batch in small_slices(batches, "text"):
        out = []
        for text in text_bytes(batch.column("text")):
            words = text.split()
            runs = {b" ".join(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
            out.append([min(xxhash.xxh64_intdigest(r, seed) for r in runs) - (1 << 63) for seed in range(SKETCH)])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.list_(pa.int64()))], ["id", "sketch"])


def without_copies(spark: SparkSession, sample: DataFrame) -> DataFrame:
    """``sample`` (id, pick, text, toxic) without the copies and near copies of texts that come
    earlier by ``pick``, which would make each of their words look like a mark of their label."""
    rows = sample.select("id", "text").mapInArrow(_sketches, f"id {sample.schema['id'].dataType.simpleString()}, sketch array<long>")
    seen, alone = set(), []
    # A few numbers for each row of a sample of bounded size.
    for r in rows.join(sample.select("id", "pick"), on="id").orderBy("pick", "id", "sketch").collect():
        values = set(enumerate(r["sketch"]))
        if not values & seen:
            alone.append((r["id"],))
        seen |= values
    return sample.join(F.broadcast(spark.createDataFrame(alone, sample.select("id").schema)), on="id")


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic, n): in how many of a slice's texts each word and beginning of a word is."""
    for batch in small_slices(batches, "text"):
        for label in (0, 1):
            counts: dict[str, int] = {}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                if toxic == label:
                    words = {w.strip(EDGE) for w in (text.as_py() or "").lower().split()}
                    for term in {w[:n] for w in words for n in STEMS if len(w) >= n} | {w + " " for w in words if 2 < len(w) < 30}:
                        counts[term] = counts.get(term, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array([label] * len(counts), pa.int32()),
                                              pa.array(counts.values(), pa.int64())], ["term", "toxic", "n"])


def learn_terms(spark: SparkSession, sample: DataFrame) -> list[str]:
    """The terms that set toxic texts apart in ``sample`` (text, toxic), the strongest first.

    A term must be further from the usual share of toxic texts than chance makes
    any of so many terms: its log likelihood ratio exceeds the log of their number.
    """
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    number = lambda label: F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0))
    counted = stage(spark, sample.select("text", "toxic").mapInArrow(_candidates, "term string, toxic int, n long").groupBy(
        "term").agg(number(1).alias("t"), number(0).alias("c")), "toxic-terms")
    share, n = sizes[1] / sum(sizes.values()), F.col("t") + F.col("c")
    surprise = F.col("t") * F.log(F.col("t") / (n * share)) + F.when(F.col("c") > 0, F.col("c") * F.log(
        F.col("c") / (n * (1 - share)))).otherwise(0)
    ratio = (F.col("t") + 0.5) / (F.col("c") + 0.5) * ((sizes[0] + 1) / (sizes[1] + 1))
    strong = counted.where("t > 0").select("*", surprise.alias("surprise"), ratio.alias("ratio")).where(
        (F.col("ratio") >= LEAST_RATIO) & (F.col("surprise") > math.log(counted.count() + 1))).orderBy(
        F.desc("surprise"), "term").limit(10 * MOST_TERMS).collect()
    known = {r["term"]: r for r in strong}
    # A beginning that always goes on in the same way says no more than the longer one, and
    # a longer one that is no stronger than its own beginning says no more than that.
    longer = {(r["term"][:-1], r["t"], r["c"]) for r in strong}
    firm = {t: r["ratio"] for t, r in known.items() if (t, r["t"], r["c"]) not in longer}
    return [t for t in firm if all(firm.get(t[:n], 0) < firm[t] for n in range(1, len(t)))][:MOST_TERMS]


def _features(found: dict[int, bool], weights: np.ndarray) -> list[float]:
    used = [weights[p] for p, quoted in found.items() if not quoted]
    return [1.0, math.log1p(sum(used)), max(used, default=0.0),
            math.log1p(sum(weights[p] for p, quoted in found.items() if quoted))]


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on all but the constant."""
    penalty = np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    loss = lambda c: np.logaddexp(0, x @ c).sum() - y @ x @ c + c @ penalty @ c / 2
    out = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ out))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ out)
        while loss(out + step) > loss(out) and abs(step).max() > 1e-6:
            step /= 2
        if abs(step).max() <= 1e-6:
            break
        out = out + step
    return out


def learn_weights(rows: list[tuple[int, int, dict[int, bool]]], places: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each place in the lexicon and the regression's coefficients, from (fold, toxic, terms) of each text."""
    counts, sizes = np.zeros((FOLDS, 2, places)), np.zeros((FOLDS, 2))
    for fold, toxic, found in rows:
        counts[fold, toxic, list(found)] += 1
        sizes[fold, toxic] += 1

    def weights(counts, sizes):
        counts = counts.copy()
        counts[:, 1::2] += TRUST * counts[:, ::2]
        clean, toxic = np.log((counts + 0.5) / (sizes[:, None] + 1))
        return np.maximum(toxic - clean, 0)

    apart = [weights(counts.sum(0) - counts[k], sizes.sum(0) - sizes[k]) for k in range(FOLDS)]
    # One clean text without terms stands for what no label says.
    x = np.array([_features(found, apart[fold]) for fold, _, found in rows] + [[1.0, 0.0, 0.0, 0.0]])
    return weights(counts.sum(0), sizes.sum(0)), _fit(x, np.array([float(toxic) for _, toxic, _ in rows] + [0.0]))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """(id, score, terms) of every text: how likely its label is 1, and the terms found in it
    with whether they are misspelled and quoted.  ``labels`` holds those to learn from."""
    marks = labels.where(F.col(id).isNotNull() & F.col(toxic).isNotNull()).groupBy(F.col(id).alias("id")).agg(
        F.max(F.when(F.col(toxic) == 1, 1).otherwise(0)).alias("toxic"))
    chosen = marks.withColumn("pick", F.xxhash64("id")).orderBy("pick", "id").limit(most_labelled)
    sample = stage(spark, docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), on="id"),
                   "toxic-sample")
    sample = stage(spark, without_copies(spark, sample), "toxic-sample")
    terms = learn_terms(spark, sample)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in small_slices(batches, "text"):
            found = [terms_of(t.as_py() or "", lexicon) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("fold"), batch.column("toxic"), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.bool_()))], ["fold", "toxic", "places", "quoted"])

    # At most most_labelled rows of a few numbers each.
    known = sample.select(F.pmod("pick", F.lit(FOLDS)).cast("int").alias("fold"), "toxic", "text").mapInArrow(
        find, "fold int, toxic int, places array<int>, quoted array<boolean>").collect()
    weights, coefficients = learn_weights([(r["fold"], r["toxic"], dict(zip(r["places"], r["quoted"]))) for r in known],
                                          2 * len(terms))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        kind = pa.list_(pa.struct([("term", pa.string()), ("misspelled", pa.bool_()), ("quoted", pa.bool_())]))
        for batch in small_slices(batches, "text"):
            scores, shown = [], []
            for value in batch.column("text"):
                found = terms_of(value.as_py() or "", lexicon)
                scores.append(1 / (1 + np.exp(-np.clip(coefficients @ _features(found, weights), -30, 30))))
                shown.append([{"term": terms[p // 2].rstrip(), "misspelled": p % 2 == 1, "quoted": q} for p, q in found.items()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64()), pa.array(shown, kind)],
                                             ["id", "score", "terms"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, "id long, score double, terms array<struct<term:string,misspelled:boolean,quoted:boolean>>")
