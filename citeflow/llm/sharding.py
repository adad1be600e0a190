"""Deals rows out to shards on a consistent-hash ring with bounded loads.

The ring is a circle of equal cells.  Each shard has virtual nodes at cells
that depend on the shard alone, and a row belongs to the cell of its key's
hash.  It goes to the next virtual node clockwise.  A shard takes no more than
its share, so that the shards' row counts differ by one at most; rows that
find their shard full continue clockwise to the next one with room.  With
another number of shards, most rows stay where they are.

Only the number of rows in each cell reaches the driver, which plans the
overflow for whole stretches of a cell.  Rows without a key share one cell;
neither they nor a key with many rows are a burden to a single task.  An empty
table gives no rows.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.running_totals import with_total_before

NODES = 64
#: Cells for each node; with few, rows near a node change shards where the number of cells grows.
CELLS_A_NODE = 8
LEAST_CELLS = 16384


def cell_bits(shards: int) -> int:
    """So many bits of a hash, the highest, name a cell."""
    return max(CELLS_A_NODE * NODES * shards - 1, LEAST_CELLS - 1).bit_length()


def ring(shards: int) -> list[int]:
    """The shard of each cell: that of the next virtual node clockwise."""
    bits, nodes = cell_bits(shards), {}
    for node in range(NODES):
        for shard in range(shards):
            cell = xxhash.xxh64_intdigest(f"{shard}/{node}") >> 64 - bits
            while cell in nodes:
                cell = (cell + 1) % (1 << bits)
            nodes[cell] = shard
    owners, owner = [0] * (1 << bits), nodes[min(nodes)]
    for cell in reversed(range(1 << bits)):
        owner = owners[cell] = nodes.get(cell, owner)
    return owners


def plan(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, start, end, shard, slot): the stretch of a cell's rows that goes to
    a shard, and the place of its first row there."""
    owners, total = ring(shards), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken, out, over = [0] * shards, [], []
    after = list(range(1, len(owners))) + [0]

    def take(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - taken[shard])
        if n:
            out.append((cell, start, start + n, shard, taken[shard]))
            taken[shard] += n
        return start + n

    def with_room(cell: int) -> int:
        """The first cell from this one on whose shard has room; full ones on the way are skipped from then on."""
        way = []
        while taken[owners[cell]] == room[owners[cell]]:
            way.append(cell)
            cell = after[cell]
        for full in way:
            after[full] = cell
        return cell

    for cell, n in sorted(counts.items()):
        over.append((cell, take(cell, 0, n, owners[cell]), n))
    for cell, start, end in over:
        while start < end:
            start = take(cell, start, end, owners[with_room(cell)])
    return out


def assign_shards(spark: SparkSession, rows: DataFrame, shards: int, key: str) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard from 0 on, to ``rows``; columns of these names are replaced."""
    rows = rows.select("*", F.xxhash64(key).alias("_hash")).drop("shard", "slot")
    hashed = rows.withColumn("_cell", F.shiftrightunsigned("_hash", 64 - cell_bits(shards)).cast("int"))
    placed = with_total_before(spark, hashed, "_cell", F.lit(1).cast("long"), ["_hash"], "_at")
    # At most a row for each cell; their number depends on the shards alone.
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    stretches = spark.createDataFrame([(s,) for s in plan(counts, shards)],
                                      "_stretch struct<cell:int,start:long,end:long,shard:int,slot:long>")
    to = lambda name: F.col(f"_stretch.{name}")
    mine = (F.col("_cell") == to("cell")) & (F.col("_at") >= to("start")) & (F.col("_at") < to("end"))
    # At most a row for each cell and one more for each time that a shard fills up.
    return placed.join(F.broadcast(stretches), mine).select(
        *rows.drop("_hash").columns, to("shard").alias("shard"), (to("slot") + F.col("_at") - to("start")).alias("slot"))
