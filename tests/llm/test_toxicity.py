"""Toxicity scores on made-up texts: accuracy on texts not learned from, misspellings, quotations and odd rows."""

import random

from conftest import frame
from pyspark.sql import functions as F

from citeflow.llm import toxicity

INSULTS = ["grobblehead", "snorkwit", "flumpface"]  # made up for the test


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_terms_with_one_error():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(1, 9)))
    terms = sorted({word() + " " for _ in range(30)} | {word() for _ in range(30)})
    lexicon = toxicity.Lexicon(terms)
    for w in {word() for _ in range(800)}:
        want = set()
        for place, term in enumerate(terms):
            read = [w] if term[-1] == " " else [w[:n] for n in range(len(w) + 1)]
            errors = min(distance(x, term.rstrip()) for x in read)
            if errors == 0 or errors == 1 and len(term.rstrip()) >= toxicity.LEAST_MISSPELLED:
                want.add(2 * place + errors)
        assert set(lexicon[w]) == want, w


def test_quotation_and_abuse():
    at = lambda text: (lambda words: toxicity.is_quoted(words, words.index("snorkwit")))(text.split())
    assert at('he wrote "what a snorkwit indeed" and left') and at("the word snorkwit is old")
    assert not at("you called snorkwit") and not at("what a snorkwit") and not at('"fine" he is a snorkwit')


def test_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(400)]

    def text(insults):
        return " ".join(rng.sample(words, 40) + insults + rng.sample(words, 20))

    toxic = [i % 4 == 0 for i in range(400)]
    texts = [text(rng.sample(INSULTS, 2) if t else []) for t in toxic] + [text(["snorkwitt,", "Flumpfac!"]), None, "", "word"]
    # A clean text that occurs many times, and a toxic one: their words are no marks of a label.
    texts += [text([])] * 30 + [copied := text(["snorkwit"])] * 30 + [copied.replace("snorkwit", "")]
    toxic += [True, False, False, False] + [False] * 30 + [True] * 30 + [False]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(t), "clash") for i, t in enumerate(toxic) if i % 5 and i != len(texts) - 1] + [(None, 1, "")],
                                   "doc_id long, toxic int, text string")
    got = {r.id: r for r in toxicity.score_toxicity(spark, docs, labels).collect()}
    assert len(got) == len(texts) and all((got[i].score >= 0.5) == t for i, t in enumerate(toxic))
    assert {(t.term, t.misspelled) for t in got[400].terms} >= {("snorkwit", True), ("flumpface", True)}
    assert got[401].score == got[402].score == min(r.score for r in got.values())


def test_nothing_to_learn_from(spark, texts):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(spark, frame(spark, texts), none).collect())
    assert toxicity.score_toxicity(spark, frame(spark, texts).where(F.lit(False)), none).count() == 0
