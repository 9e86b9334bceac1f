"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal arcs, and every shard sits on it at many places
(virtual nodes). A key belongs to the next node clockwise from its hash. Each
shard has a capacity; keys that a full shard cannot take continue clockwise to the
next node whose shard has room. Capacities differ by one row at most and add up to
the number of rows, so all shards end up equally full while most keys stay where
the plain ring puts them, also after a change in the number of shards.

Only the number of keys per arc reaches the driver (at most ``arcs`` numbers). The
plan made from it is a small table that the rows join on their arc.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import number_rows, row_slice, written

PLAN_SCHEMA = "_arc int, _first long, _end long, shard int, _slot long"


def ring_nodes(shards: int, nodes_per_shard: int, arcs: int) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, clockwise."""
    nodes = []
    for shard in range(shards):
        for node in range(nodes_per_shard):
            spot = int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")
            nodes.append((spot % arcs, spot, shard))
    return [(arc, shard) for arc, _, shard in sorted(nodes)]


def bounded_load_plan(counts: dict[int, int], shards: int, nodes_per_shard: int, arcs: int) -> list[tuple[int, int, int, int, int]]:
    """Which keys of each arc go to which shard: (arc, first, end, shard, slot).

    Keys number ``first`` to ``end - 1`` of the arc take the shard's slots from
    ``slot`` on. Every shard serves the keys that belong to it first; then what is
    left over moves clockwise.
    """
    nodes = ring_nodes(shards, nodes_per_shard, arcs)
    even, odd = divmod(sum(counts.values()), shards)
    room = [even + (shard < odd) for shard in range(shards)]
    filled = [0] * shards
    plan, left = [], []

    def give(arc: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard])
        if taken:
            plan.append((arc, first, first + taken, shard, filled[shard]))
            room[shard] -= taken
            filled[shard] += taken
        return first + taken

    at = 0
    for arc in sorted(counts):
        while at < len(nodes) and nodes[at][0] < arc:
            at += 1
        first = give(arc, 0, counts[arc], nodes[at % len(nodes)][1])
        if first < counts[arc]:
            left.append((arc, at, first))
    for arc, at, first in left:
        while first < counts[arc]:
            at += 1
            first = give(arc, first, counts[arc], nodes[at % len(nodes)][1])
    return plan


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    shards: int,
    nodes_per_shard: int = 64,
    arcs: int = 4096,
    slices: int = 16,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in it, from 0 without gaps).

    ``keys`` name the columns that place a row on the ring; nulls are allowed and
    lie together. Rows with equal keys are dealt over ``slices`` tasks while they
    are numbered. An empty table gives an empty result. ``df`` is written once, so
    pass only the columns that the result needs; ``shard`` and ``slot`` replace
    columns of these names.
    """
    df = df.drop("shard", "slot")
    placed = written(
        df.withColumns({"_arc": F.pmod(F.xxhash64(*keys), F.lit(arcs)).cast("int"), "_slice": row_slice(slices)}),
        "ring-keys",
    )
    counts = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    plan = df.sparkSession.createDataFrame(bounded_load_plan(counts, shards, nodes_per_shard, arcs), PLAN_SCHEMA)
    rows = number_rows(placed, ["_arc"], "_slice", list(keys), "_key")
    inside = (F.col("_key") >= F.col("_first")) & (F.col("_key") < F.col("_end"))
    return (
        rows.join(plan.withColumnRenamed("_arc", "_plan_arc"), (F.col("_arc") == F.col("_plan_arc")) & inside)
        .withColumn("slot", F.col("_slot") + F.col("_key") - F.col("_first"))
        .select(*df.columns, "shard", "slot")
    )
