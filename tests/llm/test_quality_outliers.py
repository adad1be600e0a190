"""The outlier estimate of documents against a plain version in numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeflow.llm import quality_rules as rules

FLOORS = np.array(list(rules.FEATURES.values()))


def rank(values, share):
    return np.sort(values, axis=0)[max(math.ceil(share * len(values)) - 1, 0)]


def distances(x, middle, covariance):
    away = x - middle
    return np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)


def estimate(x):
    """The best centre and covariance over all starts."""
    middle = rank(x, 0.5)
    scale = np.maximum((rank(x, 0.75) - rank(x, 0.25)) / 1.35, FLOORS)
    z = (x - middle) / scale
    length = np.sqrt((z ** 2).sum(axis=1, keepdims=True))
    found = []
    for tamed in (np.tanh(z), z / np.where(length > 0, length, 1), np.where(length <= 5 ** 0.5, z, 0)):
        at, covariance = middle, np.cov(tamed.T, bias=True) * np.outer(scale, scale) + np.diag(FLOORS ** 2)
        for _ in range(rules.STEPS):
            d = distances(x, at, covariance)
            near = x[d <= rank(d, 0.75) * (1 + 1e-12)]
            at, covariance = near.mean(axis=0), np.cov(near.T, bias=True) * 1.41 + np.diag(FLOORS ** 2)
        found.append((np.linalg.det(covariance), at, covariance))
    return min(found, key=lambda f: f[0])


def vectors(seed, n, junk):
    """Made up: linked normal numbers, and a tight cluster of junk far from them."""
    random = np.random.default_rng(seed)
    mix = random.normal(size=(5, 5)) * 0.3 + np.eye(5)
    return np.concatenate([random.normal(size=(n - junk, 5)) @ mix, 6 + 0.1 * random.normal(size=(junk, 5))])


def test_distances_equal_a_plain_estimate(spark):
    groups = {"a": vectors(1, 300, 60), "b": vectors(2, 120, 20), "c": np.tile([1.0, 0, 0, 0, 0], (60, 1))}
    rows = spark.createDataFrame([(g, *map(float, v)) for g, x in groups.items() for v in x], ["group", *rules.FEATURES])
    shapes = rules.group_shapes(spark, rows)
    got = {}
    for r in rules._with_distance(rows, shapes, "size", "volume").collect():
        got.setdefault(r.group, []).append((r.distance, r.size, r.volume))
    for g, x in groups.items():
        volume, middle, covariance = estimate(x)
        assert sorted(d for d, _, _ in got[g]) == pytest.approx(sorted(distances(x, middle, covariance)), rel=1e-6, abs=1e-9)
        assert {n for _, n, _ in got[g]} == {len(x)} and math.exp(2 * got[g][0][2]) == pytest.approx(volume)
    # Junk doesn't hide itself, though a fifth of the group is junk.
    assert sorted(d for d, _, _ in got["a"])[-60] > 2 * rules.LIMIT


def test_small_tables_have_outliers_too(spark):
    # Made up: 70 ordinary texts and 4 full of symbols, each from a source of its own.
    texts = [" ".join(f"word{(i * 37 + k * k) % 911}" for k in range(60 + i % 50)) for i in range(70)]
    junk = [" ".join(f"w{i}{k}$$%" for k in range(60)) for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts + junk)), "doc_id long, text string").withColumn(
        "lang", F.lit(None).cast("string")).withColumn("source", F.col("doc_id").cast("string"))
    assert {r.id for r in rules.judge_documents(spark, docs).where("kept").collect()} == set(range(70))
    assert rules.judge_documents(spark, docs.limit(0)).count() == 0
