"""Shards of equal row counts on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring. A row belongs to the first point at or after its
hash, so a new shard only takes over arcs of the ring. Arcs alone leave shards uneven; here no shard takes
more rows than its bound, and the rows of a full shard go on clockwise to the next one with room. The
bounds differ by one row at most and add up to all rows, so balance is exact and movement stays limited.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points of the ring that each shard owns.
POINTS = 64
#: The ring has 2 ** GRID_BITS steps, on which points lie.
GRID_BITS = 14
#: Rows that are numbered together, about: steps of the ring are cut finer for larger tables.
CELL_ROWS = 5_000


def ring_owners(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(step, shard) of all virtual nodes in ring order. A shard's points don't depend on the others; where
    points share a step, the first in order of shard has the arc."""
    digests = ((s, hashlib.sha256(f"{s}/{p}".encode()).digest()) for s in range(shards) for p in range(points))
    return sorted((int.from_bytes(d[:8], "big") >> (64 - GRID_BITS), s) for s, d in digests)


def divide(arcs: list[int], owners: list[int], shards: int) -> list[dict[str, int]]:
    """Shares of the rows of each arc, numbered from 0: rows `first` to `end` of `arc` go to `shard`, from
    its slot `slot` on. Given are the rows on each arc and its owner, in ring order."""
    total = sum(arcs)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, shares = [0] * shards, []

    def take(arc: int, first: int, shard: int) -> int:
        end = first + min(arcs[arc] - first, room[shard] - used[shard])
        if end > first:
            shares.append({"arc": arc, "first": first, "end": end, "shard": shard, "slot": used[shard]})
            used[shard] += end - first
        return end

    placed = [take(arc, 0, owner) for arc, owner in enumerate(owners)]
    for arc, first in enumerate(placed):
        step = arc
        while first < arcs[arc]:
            step = (step + 1) % len(owners)
            first = take(arc, first, owners[step])
    return shares


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", points: int = POINTS) -> DataFrame:
    """The rows with `shard` (0 to shards - 1) and `slot`, which numbers each shard's rows from 0 without gaps.

    Shard sizes differ by one row at most. The result depends on the rows alone, not on their order or
    partitions. Rows that share a key, null included, are spread by their other columns; rows equal in
    every column are interchangeable, lie together on the ring and are numbered by one task. All columns
    are kept, but for former ones named shard or slot. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    others = [c for c in rows.columns if c != key]
    ring = ring_owners(shards, points)
    arc_of_step, arc = [], 0
    for step in range(1 << GRID_BITS):
        while arc < len(ring) and ring[arc][0] < step:
            arc += 1
        arc_of_step.append(arc % len(ring))
    finer = max(0, (rows.count() // CELL_ROWS >> GRID_BITS).bit_length())

    steps = F.split(F.lit(",".join(map(str, arc_of_step))), ",").cast("array<int>")
    spot = F.shiftrightunsigned(F.xxhash64(F.xxhash64(key), *others), 1)
    placed = (rows.select(F.struct("*").alias("row"), spot.alias("spot"))
              .withColumn("cell", F.shiftright("spot", 63 - GRID_BITS - finer))
              .withColumn("arc", F.element_at(steps, (F.shiftright("spot", 63 - GRID_BITS) + 1).cast("int"))))
    # The first arc also takes what lies past the last point; those cells come after its own.
    cells = placed.groupBy("arc", "cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("arc", "cell", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    on_arc = {r.arc: r.n for r in cells.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    shares = divide([on_arc.get(a, 0) for a in range(len(ring))], [s for _, s in ring], shards)

    # One row for each arc and, where a shard was full, each further shard: few, whatever the table's size.
    fields = "array<struct<arc: int, first: bigint, end: bigint, shard: int, slot: bigint>>"
    share = (rows.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(shares)), fields)).alias("s")).select("s.*"))
    numbered = placed.withColumn("n", F.row_number().over(Window.partitionBy("arc", "cell").orderBy("spot")) - 1)
    ranked = numbered.join(cells.select("arc", "cell", "before"), ["arc", "cell"]).withColumn("n", F.col("n") + F.col("before"))
    return (ranked.join(F.broadcast(share), "arc").where("n >= first and n < end")
            .select("row.*", "shard", (F.col("slot") + F.col("n") - F.col("first")).alias("slot")))
