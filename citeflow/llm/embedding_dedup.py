"""Links vectors of high cosine similarity and groups them.

Vectors are hashed by the signs of their products with random hyperplanes, in
several tables.  Vectors that share a key in any table are compared, in double
precision.  The number of planes for each key follows the number of vectors, so
buckets stay small, and the number of tables is chosen so that a pair exactly
at the threshold is missed with a probability of at most ``MISSED``; closer
pairs are missed more rarely.

Equal vectors are compared once and counted as often as they occur.  A bucket
of more than ``BLOCK`` vectors is cut into blocks, and each pair of blocks is a
group of its own, so no task holds a whole large bucket.  A pair counts in the
first table in which it meets.  Groups return sums and a spanning forest of
their links rather than the pairs.

Vectors that are null, zero or hold null or non-finite numbers link with
nothing, nor do vectors of different lengths.  Rows with one id are one node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators.components import connected_components
from citeflow.session import stage

MISSED = 0.001
BUCKET = 32
BLOCK = 2000


def planes_and_tables(vectors: int, threshold: float) -> tuple[int, int]:
    """How many hyperplanes make a key, and how many tables there are."""
    planes = min(max(4, round(math.log2(max(vectors, 1) / BUCKET + 1))), 30)
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log1p(-same))


def _keys(vectors: np.ndarray, planes: int, tables: int, seed: int) -> np.ndarray:
    """The key of each vector (row) in each table (column)."""
    normals = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], planes * tables))
    signs = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors, for each length that occurs."""
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()[:-1] - column.offsets[0].as_py()
    flat = flat[column.offsets[0].as_py():]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that its links lead to."""
    roots = np.arange(len(linked))
    while True:
        nearest = np.where(linked, roots[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(roots, nearest)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def similar_vectors(spark: SparkSession, rows: DataFrame, threshold: float = 0.9, seed: int = 7, id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(id, n_links, component) of every row: how many others it is linked with,
    and the smallest id that links lead to."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists(vector, wrong) & F.exists(vector, lambda x: x != 0), F.lit(False))
    all_rows = rows.select(F.col(id).alias("id"), F.when(usable, F.col(vector).cast("array<double>")).alias("vector"))
    distinct = stage(spark, all_rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    planes, tables = planes_and_tables(distinct.count(), threshold)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors in _by_length(batch.column("vector")):
                keys = (_keys(vectors, planes, tables, seed) + (np.arange(tables) << planes)).ravel()
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    large = (distinct.select("vector").mapInArrow(count_keys, "key long, n long").groupBy("key")
             .agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK))
    # At most one row for every BLOCK rows of all tables.
    parts = spark.sparkContext.broadcast({r["key"]: -(-r["n"] // BLOCK) for r in large.toLocalIterator()})
    bundles = max(1, distinct.count() * tables // BLOCK)
    schema = "bundle long, low int, high int, key long, block int, node long, copies long, vector array<double>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                for own, vectors in _by_length(batch.column("vector")):
                    keys = (_keys(vectors, planes, tables, seed) + (np.arange(tables) << planes)).ravel()
                    row = np.repeat(own, tables)
                    many = np.array([parts.value.get(k, 1) for k in keys.tolist()])
                    block = (batch.column("node").to_numpy()[row] * 2654435761 >> 7) % many
                    at = np.repeat(np.arange(len(keys)), many)
                    other = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
                    low, high = np.minimum(block[at], other), np.maximum(block[at], other)
                    # Small buckets share a group; a pair of blocks of a large one has its own.
                    bundle = np.where(many[at] > 1, -1 - keys[at], keys[at] * 2654435761 % bundles)
                    taken = pa.array(row[at])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bundle), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(keys[at]),
                         pa.array(block[at].astype(np.int32)), batch.column("node").take(taken),
                         batch.column("copies").take(taken), batch.column("vector").take(taken)],
                        ["bundle", "low", "high", "key", "block", "node", "copies", "vector"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("key")
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        found = [(np.zeros(0, np.int64),) * 3]
        for rows_, vectors in _by_length(group["vector"].combine_chunks()):
            key, block, node, copies = (group[c].to_numpy()[rows_] for c in ("key", "block", "node", "copies"))
            unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, end in zip(cuts, cuts[1:]):
                if end - start < 2:
                    continue
                near = unit[start:end] @ unit[start:end].T >= threshold
                np.fill_diagonal(near, False)
                if low != high:
                    near &= block[start:end, None] != block[None, start:end]
                rows_near = np.flatnonzero(near.any(axis=1))
                if not len(rows_near):
                    continue
                near, at = near[np.ix_(rows_near, rows_near)], rows_near + start
                table = key[start] >> planes
                earlier = _keys(vectors[at], planes, tables, seed)[:, :table]
                for t in range(table):
                    near &= earlier[:, None, t] != earlier[None, :, t]
                links, roots = near @ copies[at], _local_roots(near)
                some = links > 0
                found.append((node[at][some], links[some], node[at][roots][some]))
        node, links, root = map(np.concatenate, zip(*found))
        return pa.table({"node": pa.array(node, pa.int64()), "links": pa.array(links, pa.int64()), "root": pa.array(root, pa.int64())})

    met = stage(spark, distinct.mapInArrow(deal, schema).groupBy("bundle", "low", "high").applyInArrow(
        compare, "node long, links long, root long"), "vector-links")
    groups = connected_components(spark, met.select("node", "root").where("node <> root").distinct(), "node", "root")
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    known = stage(spark, distinct.join(links, on="node", how="left").join(groups, on="node", how="left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")), "vector-groups")
    return all_rows.join(known, on="vector", how="left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
