"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns `virtual_nodes` points of a hash ring. A key belongs to the first point
clockwise of its own hash. Shards take at most a fixed number of keys: those that find
their shard full walk on clockwise to the next point whose shard has room. Sizes are
therefore guaranteed, and only keys that overflow leave their ring owner.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Hashes are 64-bit; their upper bits name a cell of the ring. Ring points are looked up
# and ranks are counted cell by cell, so no task holds more than a cell of an arc.
POINT_CELL_BITS = 12
RANK_CELL_BITS = 20


def ring_points(spark: SparkSession, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The ring as sorted (position, shard); its length is shards * virtual_nodes."""
    nodes = spark.range(shards * virtual_nodes).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        F.xxhash64(F.lit("ring"), F.col("id") % shards, F.floor(F.col("id") / shards)).alias("at"),
    )
    return sorted((r["at"], r["shard"]) for r in nodes.collect())


def point_cells(points: list[tuple[int, int]]) -> list[tuple[int, list[int], list[int]]]:
    """For each ring cell: the positions inside it, and the arcs their keys belong to."""
    at = [p for p, _ in points]
    width = 1 << (64 - POINT_CELL_BITS)
    cells = []
    for cell in range(-(1 << (POINT_CELL_BITS - 1)), 1 << (POINT_CELL_BITS - 1)):
        lo = bisect_left(at, cell * width)
        hi = bisect_left(at, (cell + 1) * width)
        cells.append((cell, at[lo:hi], [i % len(at) for i in range(lo, hi + 1)]))
    return cells


def capacities(keys: int, shards: int, slack: float) -> list[int]:
    """Most keys of each shard. Without slack they sum to `keys`, at most one apart."""
    if slack:
        return [ceil((1 + slack) * keys / shards)] * shards
    return [keys // shards + (s < keys % shards) for s in range(shards)]


def place(counts: dict[int, int], points: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Spread each arc's keys over shards: (arc, first rank, end rank, shard, first slot).

    Every arc first fills its own shard. What is left walks clockwise from its arc.
    """
    room, used = list(room), [0] * len(room)
    spans, waiting = [], []

    def put(arc: int, start: int, shard: int, n: int) -> None:
        spans.append((arc, start, start + n, shard, used[shard]))
        used[shard] += n
        room[shard] -= n

    for arc in sorted(counts):
        own = points[arc][1]
        n = min(counts[arc], room[own])
        if n:
            put(arc, 0, own, n)
        if n < counts[arc]:
            waiting.append((arc, n))
    for arc, start in waiting:
        step = 1
        while start < counts[arc]:
            shard = points[(arc + step) % len(points)][1]
            n = min(counts[arc] - start, room[shard])
            if n:
                put(arc, start, shard, n)
                start += n
            step += 1
    return spans


def ring_shards(
    rows: DataFrame, key: str, tie_breakers: list[str], shards: int = 8, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """Add `ring_shard` (the ring owner), `shard` (after bounding loads) and `slot`.

    Slots number the rows of a shard from 0 without gaps. With `slack` 0 shard sizes are
    at most one row apart; otherwise none exceeds (1 + slack) times the mean.

    Rows with equal keys share a ring position and are told apart by `tie_breakers`; rows
    equal in all of these are interchangeable. A null key has a position like any other.
    An empty table gives an empty result. Columns of `rows` are kept; the added names must
    be free. Two small tables are broadcast: ring cells (4,096) and spans (at most a few
    for each virtual node), both independent of the data's size.
    """
    spark = rows.sparkSession
    points = ring_points(spark, shards, virtual_nodes)
    cells = spark.createDataFrame(point_cells(points), "_point_cell int, _at array<bigint>, _arcs array<int>")

    def on_ring(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_pos", F.xxhash64(F.lit("key"), F.col(key)))
        hashed = hashed.withColumn("_point_cell", F.shiftright("_pos", 64 - POINT_CELL_BITS).cast("int"))
        passed = F.size(F.filter("_at", lambda p: p < F.col("_pos")))
        return (
            hashed.join(F.broadcast(cells), "_point_cell")
            .withColumn("_arc", F.element_at("_arcs", passed + 1))
            .withColumn("_cell", F.shiftright("_pos", 64 - RANK_CELL_BITS).cast("int"))
            .drop("_point_cell", "_at", "_arcs")
        )

    sizes = on_ring(rows.select(key)).groupBy("_arc", "_cell").agg(F.count("*").alias("_n"))
    counts = {r["_arc"]: r["n"] for r in sizes.groupBy("_arc").agg(F.sum("_n").alias("n")).collect()}
    spans = place(counts, points, capacities(sum(counts.values()), shards, slack))
    owners = [(arc, points[arc][1], lo, hi, shard, slot) for arc, lo, hi, shard, slot in spans]
    spans = spark.createDataFrame(owners, "_arc int, ring_shard int, _lo bigint, _hi bigint, shard int, _slot bigint")

    before = Window.partitionBy("_arc").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_arc", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_arc", "_cell").orderBy("_pos", key, *tie_breakers)
    ranked = (
        on_ring(rows)
        .withColumn("_nth", F.row_number().over(inside) - 1)
        .join(offsets, ["_arc", "_cell"])
        .withColumn("_rank", F.col("_before") + F.col("_nth"))
    )
    placed = ranked.join(
        F.broadcast(spans.withColumnRenamed("_arc", "_span_arc")),
        (F.col("_arc") == F.col("_span_arc")) & (F.col("_rank") >= F.col("_lo")) & (F.col("_rank") < F.col("_hi")),
    )
    return placed.select(*rows.columns, "ring_shard", "shard", (F.col("_slot") + F.col("_rank") - F.col("_lo")).alias("slot"))
