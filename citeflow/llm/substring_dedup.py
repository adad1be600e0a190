"""Removes passages that an earlier document already has, word for word.

A word goes if some window of ``window`` consecutive words covers it whose
words also occur in a row in a document with a smaller id.

Every document is cut into blocks of half a window that don't overlap, and the
blocks are indexed.  Each window holds a whole block of either document it
occurs in, so a repeated window shows up when the index is probed with the
rolling half windows of all documents.  The index is a Bloom filter with
``BITS_A_KEY`` bits for each block; where a document's own blocks meet it, only
those that other documents have at a block's place too count as hits.  An index
of more than ``FILTER_BITS`` is split by hash, and the documents probe one part
after another.  Windows around a hit are then grouped by their hash, which finds
the first document of each exactly, and neighbouring windows join into maximal
repeats.  Chance hits let more windows through to that step but never change the
result.  Only documents that lose words are moved to where their windows are; a
second filter tells which.

A null text has no words.  A row without an id comes after all others.  Rows
with the same id don't count as earlier than one another.  Windows are compared
by hashes of 64 bits.  Texts are read whole, however long; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.bloom import collect_filter, held
from citeflow.llm.words import mix, small_slices, text_bytes, word_hashes
from citeflow.session import stage

#: Bits of the largest filter that is broadcast; with so many a key, 1 in 1900 probes and 1 in 70 windows hit by chance.
FILTER_BITS = 1 << 30
BITS_A_KEY = 20
SEGMENT_BITS = 1 << 22
LAST = (1 << 63) - 1
_ROOT = 0x9E3779B97F4A7C15
_INVERSE = pow(_ROOT, -1, 1 << 64)


class Rolling:
    """Hashes of all runs of so many consecutive values, at a cost that doesn't depend on the run's length."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, length: int) -> np.ndarray:
        if len(values) > len(self.up):
            powers = np.full(2 * len(values), _ROOT, np.uint64), np.full(2 * len(values), _INVERSE, np.uint64)
            for p in powers:
                p[0] = 1
            self.up, self.down = (np.multiply.accumulate(p) for p in powers)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.up[:len(values)])])
        return (sums[length:] - sums[:len(sums) - length]) * self.down[:len(values) - length + 1]


def _blocks(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in small_slices(batches, "text", 1 << 20):
            found = [np.zeros(0, np.uint64)]
            for text in text_bytes(batch.column("text")):
                words = word_hashes(text.split())
                if len(words) >= length:
                    found.append(mix(rolling(words, length)[::length]))
            blocks, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(blocks.view(np.int64)), pa.array(n)], ["block", "n"])

    return run


def _twice(blocks: np.ndarray) -> np.ndarray:
    """The key that says that a block occurs more than once."""
    return mix(blocks + np.uint64(_ROOT))


def filter_size(keys: int, filter_bits: int) -> tuple[int, int, int]:
    """Parts, segments in each part and bits in each segment of a filter for so many keys."""
    width = min(SEGMENT_BITS, filter_bits)
    segments = max(1, -(-keys * BITS_A_KEY // width))
    parts = -(-segments // (filter_bits // width))
    return parts, -(-segments // parts), width


def repeated_windows(spark: SparkSession, rows: DataFrame, window: int, filter_bits: int) -> DataFrame:
    """(window, id, key, start) of all windows that may occur elsewhere, for ``rows`` (id, key, text)."""
    half = window // 2
    blocks = stage(spark, rows.select("text").mapInArrow(_blocks(half), "block long, n long").groupBy("block").agg(
        (F.sum("n") > 1).alias("twice")), "repeat-blocks")
    size = blocks.agg(F.count(F.lit(1)) + F.count_if("twice")).first()[0]
    parts, segments, width = filter_size(size, filter_bits)
    # The remainder of the hash as an unsigned number.
    high = F.shiftrightunsigned("block", 1) % (parts * segments)
    blocks = blocks.withColumn("place", (high * 2 + F.col("block").bitwiseAND(1)) % (parts * segments))

    def keys(part):
        found = part["block"].to_numpy().view(np.uint64)
        return np.concatenate([found, _twice(found[part["twice"].to_numpy()])])

    def probe(part: int, shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, rolling = shared.value, Rolling()
            for batch in small_slices(batches, "text", 1 << 20):
                found = []
                for row, text in enumerate(text_bytes(batch.column("text"))):
                    words = word_hashes(text.split())
                    if len(words) < window:
                        continue
                    probes = mix(rolling(words, half))
                    wanted = probes.copy()
                    wanted[::half] = _twice(probes[::half])
                    segment = (probes % np.uint64(parts * segments)).astype(np.int64) - part * segments
                    mine = np.flatnonzero((segment >= 0) & (segment < segments))
                    hits = np.zeros(len(words) + 1, np.int64)
                    hits[mine[held(index, segment[mine], wanted[mine])] + 1] = 1
                    hits = np.cumsum(hits)
                    starts = np.flatnonzero(hits[window - half + 1:][:len(words) - window + 1] > hits[:len(words) - window + 1])
                    if len(starts):
                        whole = rolling(words, window)[starts]
                        found.append((mix(whole), np.full(len(starts), row), starts))
                if found:
                    whole, row, starts = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(whole.view(np.int64)), batch.column("id").take(pa.array(row)),
                         batch.column("key").take(pa.array(row)), pa.array(starts.astype(np.int32))],
                        ["window", "id", "key", "start"])

        return run

    out = None
    for part in range(parts):
        mine = blocks.withColumn("segment", F.col("place") - part * segments).where(F.col("segment").between(0, segments - 1))
        shared = spark.sparkContext.broadcast(collect_filter(mine, segments * width, keys, segments))
        found = stage(spark, rows.mapInArrow(probe(part, shared), "window long, id long, key long, start int"), "repeat-windows")
        shared.unpersist()
        out = found if out is None else out.unionByName(found)
    return out


def _row_hash(id: np.ndarray, key: np.ndarray) -> np.ndarray:
    return mix(mix(id.view(np.uint64)) + key.view(np.uint64))


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = 50, id: str = "doc_id", text: str = "text",
                   filter_bits: int = FILTER_BITS) -> DataFrame:
    """(id, n_words, n_removed, kept): each text's words that stay, joined by single spaces."""
    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("key"),
                       F.col(text).alias("text"))
    windows = repeated_windows(spark, rows, window, filter_bits)
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    starts = stage(spark, windows.join(first, on="window").where("first < id").groupBy("id", "key")
                   .agg(F.collect_set("start").alias("starts")), "repeat-starts")
    # A filter too small for all of them moves more documents than need be.
    _, segments, width = filter_size(min(starts.count(), filter_bits // BITS_A_KEY), filter_bits)
    segment = F.pmod(F.xxhash64("id", "key"), F.lit(segments))
    losing = spark.sparkContext.broadcast(collect_filter(
        starts.select(segment.alias("segment"), "id", "key"), segments * width,
        lambda part: _row_hash(part["id"].to_numpy(), part["key"].to_numpy()), segments))

    def dealt(batches: Iterator[pa.RecordBatch], moving: bool) -> Iterator[pa.RecordBatch]:
        """The documents that may lose words, or the others."""
        for batch in batches:
            id, key, place = (batch.column(c).to_numpy() for c in ("id", "key", "segment"))
            found = np.zeros(batch.num_rows, bool)
            found[held(losing.value, place, _row_hash(id, key))] = True
            yield batch.filter(pa.array(found == moving))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", 1 << 20):
            sizes, removed, kept = [], [], []
            gone = batch.column("starts") if "starts" in batch.schema.names else [None] * batch.num_rows
            for text, found in zip(text_bytes(batch.column("text")), gone):
                words = text.split()
                sizes.append(len(words))
                if found is not None and found.is_valid:
                    at = np.array(found.values)
                    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    placed = rows.select("id", "key", "text", segment.alias("segment"))
    moved = placed.mapInArrow(lambda b: dealt(b, True), placed.schema).join(starts, on=["id", "key"], how="left")
    schema = "id long, n_words long, n_removed long, kept string"
    whole = placed.mapInArrow(lambda b: cut(dealt(b, False)), schema)
    return moved.select("id", "text", "starts").mapInArrow(cut, schema).unionByName(whole).withColumn(
        "id", F.when(F.col("id") != LAST, F.col("id")))
