"""Groups near-duplicate texts by SimHash fingerprints at a small bit distance.

A fingerprint has 64 bits; bit b is set if more than half the text's word
shingles have it set in their XXH64.  Two fingerprints are linked if they
differ in at most two bits.

Links are found by a grid join.  A fingerprint is cut into 16 segments of 4
bits, and its point in the grid is the number of set bits in each segment.
The Manhattan distance of two points never exceeds the number of differing
bits, so linked fingerprints have a grid cell within one step of both.  Each
fingerprint visits its own cell and those one step away; a cell visited by a
single fingerprint holds no link, and nearly all are of this kind.

What is left is verified exactly, without comparing pairs: two fingerprints
differ in at most two bits if and only if some 64-bit value differs from each
of them in at most one.  For each cell that it shares, a fingerprint emits
those values that lie in the cell; the fingerprints (65 at most) that meet at
a value are linked.  So a group of any size costs work in proportion to its
members, and connected components finish the job.

Null and empty texts have fingerprint zero, linked like any other.  Rows with
equal texts share a fingerprint and a group.  Rows without an id take part, but
don't name a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.bloom import SEGMENTS, collect_filter, held, segment_of
from citeflow.llm.words import mix, small_slices, text_bytes
from citeflow.operators.components import connected_components
from citeflow.session import stage

SEGMENT_BITS = 4
SEED = 42
SHARED_BITS = 1 << 26
#: For each byte value, its bits from the lowest to the highest.
_BITS_OF = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    digest, joined = xxhash.xxh64_intdigest, b" ".join(words)
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())], "<u8")
    # How often each value occurs in each of the eight bytes, then how often each bit is set.
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = (np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF).ravel()
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, key, fingerprint) of every text; ``key`` is the hash of the text as it
    stands, ``fingerprint`` holds its 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            found = np.array([_fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(found.view(np.int64))],
                                             ["id", "key", "fingerprint"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, key long, fingerprint long")


def _cells(batches: Iterator[pa.RecordBatch], shared: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The cells that a fingerprint visits, and the segment and step that lead
    there; only those in the filter ``shared``, if it is given."""
    shifts = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        counts = np.bitwise_count((prints[:, None] >> shifts) & np.uint64(2 ** SEGMENT_BITS - 1)).astype(np.int64)
        home = (counts.astype(np.uint64) << shifts).sum(axis=1, dtype=np.uint64)
        rows, segments, steps = [np.arange(len(prints))], [np.zeros(len(prints), np.int64)], [np.zeros(len(prints), np.int64)]
        for step, room in ((1, counts < SEGMENT_BITS), (-1, counts > 0)):
            row, segment = np.nonzero(room)
            rows.append(row), segments.append(segment), steps.append(np.full(len(row), step))
        row, segment, step = map(np.concatenate, (rows, segments, steps))
        cell = home[row] + (step.astype(np.uint64) << shifts[segment])
        if shared is not None:
            chosen = held(shared, segment_of(cell), mix(cell))
            row, segment, step, cell = (x[chosen] for x in (row, segment, step, cell))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cell.view(np.int64)), pa.array(prints[row].view(np.int64)), pa.array(segment.astype(np.int8)),
             pa.array(step.astype(np.int8))], ["cell", "fingerprint", "segment", "step"])


def linked_fingerprints(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """(src, dst) edges that join all distinct ``fingerprint`` values within two bits of one another."""
    schema = "cell long, fingerprint long, segment byte, step byte"
    shared = (prints.select("fingerprint").mapInArrow(_cells, schema).groupBy("cell")
              .agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least <> most"))
    # A filter of fixed size tells which visits matter; a few more than needed do no harm.
    found = spark.sparkContext.broadcast(collect_filter(
        shared.select(F.pmod("cell", F.lit(SEGMENTS)).alias("segment"), "cell"), SHARED_BITS,
        lambda part: mix(part["cell"].to_numpy().view(np.uint64))))
    near = prints.select("fingerprint").mapInArrow(lambda batches: _cells(batches, found.value), schema)
    # The values in the visited cell one bit away: a step up sets a bit of the segment, a step down clears one.
    bits = F.transform(F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1)),
                       lambda i: F.call_function("shiftleft", F.lit(1).cast("long"),
                                                 F.col("segment") * SEGMENT_BITS + i))
    wanted = F.filter(bits, lambda b: (F.col("fingerprint").bitwiseAND(b) == 0) == (F.col("step") == 1))
    values = F.when(F.col("step") == 0, F.array("fingerprint")).otherwise(
        F.transform(wanted, lambda b: F.col("fingerprint").bitwiseXOR(b)))
    met = (near.select("fingerprint", F.explode(values).alias("value")).groupBy("value")
           .agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1))
    return met.select(F.array_min("all").alias("src"), F.explode("all").alias("dst")).where("src <> dst").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, key, fingerprint, group, component) of every row: ``group`` is the same
    for linked texts, ``component`` the smallest id in the group."""
    rows = stage(spark, fingerprints(docs, shingle_words, id, text), "simhash")
    prints = stage(spark, rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")
    groups = connected_components(spark, linked_fingerprints(spark, prints))
    joined = prints.join(groups.withColumnRenamed("node", "fingerprint"), on="fingerprint", how="left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    joined = stage(spark, joined, "simhash-groups")
    least = joined.groupBy("component").agg(F.min("least").alias("first"))
    names = stage(spark, joined.join(least, on="component").select(
        "fingerprint", F.col("component").alias("group"), F.col("first").alias("component")), "simhash-names")
    return rows.join(names, on="fingerprint").select("id", "key", "fingerprint", "group", "component")
