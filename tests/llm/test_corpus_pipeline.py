"""Each stage of the document pipeline, and all of them together, on made-up documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, _id long, _key string, secrets string"


def documents(spark, texts):
    rows = [(i, t, "en", "ab"[i is not None and i % 2], len(t or ""), 7, "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def prose(n):
    return " ".join(f"word{(n * 37 + k * k) % 911}" for k in range(60 + n % 50))


def after(spark, stage, texts):
    docs = documents(spark, texts)
    kept = dict(pipeline.STAGES)[stage](spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    return [(r.doc_id, r.text) for r in kept.collect()]


def test_quality_rules_drop_what_they_reject(spark):
    good = [(i, prose(i)) for i in range(5)]
    bad = [(10, None), (11, ""), (12, "too short"), (13, "all the same words again " * 30), (None, "no id")]
    assert sorted(after(spark, "quality rules", good + bad)) == good


def test_one_of_each_group_of_near_duplicates_stays(spark):
    texts = [(5, prose(1)), (3, prose(1)), (None, prose(1)), (4, prose(2)), (4, prose(2)), (None, prose(3))]
    assert Counter(after(spark, "near duplicates", texts)) == Counter([(3, prose(1)), (4, prose(2)), (None, prose(3))])


def test_secrets_are_masked_and_nothing_else(spark):
    # Made-up credentials.
    texts = [(0, 'token = "k3v9x0q2m7tz4h1w8b5n"!'), (1, "token = tokenizer.encode_batch"), (None, "key q9X2mB7vKp4Lw8ZtR3sN6d"), (2, None)]
    assert dict(after(spark, "secrets", texts)) == {0: '[SECRET]"!', 1: texts[1][1], None: "key [SECRET]", 2: None}


def test_the_mix_repeats_whole_documents(spark):
    texts = [(i, prose(i)) for i in range(40)]
    taken = Counter(after(spark, "source mix", texts))
    assert set(taken) <= set(texts) and 0 < max(taken.values()) <= 3 and 30 <= sum(taken.values()) <= 50


def test_all_stages(spark, tmp_path):
    texts = [(i, prose(i)) for i in range(20)] + [(50, prose(3)), (51, "short"), (52, None)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    out = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= set(range(20)) and all(r.decoded == prose(r.doc_id) for r in out) and len(out) > 10


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES])
def test_no_documents(spark, stage):
    assert dict(pipeline.STAGES)[stage](spark, documents(spark, [(1, "x")]).where(F.lit(False)), "").count() == 0
