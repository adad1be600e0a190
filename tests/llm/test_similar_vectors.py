"""Linked vectors against all pairs, on made-up vectors with clusters and odd rows."""

import numpy as np
import pytest

from citeflow.llm import embedding_dedup


@pytest.mark.parametrize("block", [2000, 40])
def test_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    vectors = [(centres[i % 6] + rng.standard_normal(16) * (0.1 + 0.03 * (i % 6))).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[1]]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    got = {r.id: r for r in embedding_dedup.similar_vectors(spark, rows).collect()}
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.where(near, group, len(group)).min(axis=1)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component) == (near[i].sum() - 1, group[i])
    assert all((got[i].n_links, got[i].component) == (0, i) for i in range(len(vectors), len(vectors) + len(odd)))


def test_no_vectors(spark):
    assert embedding_dedup.similar_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
