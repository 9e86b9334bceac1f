"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every text gets a 64-bit fingerprint from its word shingles. Two fingerprints link
when they differ in at most ``max_bits`` bits, and linked documents form groups.

Equal fingerprints are merged first. The rest is partitioned by Hamming distance:
the 64 bits fall into ``max_bits + 1`` blocks, and a shard holds the fingerprints at
distance 0 from one value on one block. Linked fingerprints agree on a block, so
each link lies whole in a shard. A very large shard, such as that of many pages made
from one template, is split further: each fingerprint goes to the nearest of several
vantage points, and is also looked up at those that are hardly farther away, where the
triangle inequality allows links. In a task, vantage-point trees split by distance
to a chosen fingerprint in the same way: only fingerprints near the boundary are
compared with the other side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components, join_roots
from loanlens.llm.tables import written

LANES = np.uint64(0x0101010101010101)
LEAF = 512


def majority_bits(hashes: np.ndarray) -> int:
    """64-bit number whose bits are set in over half of the hashes."""
    n = len(hashes)
    counts = np.zeros((8, 8), np.int64)
    # Eight counters of one byte each share a word; 255 hashes cannot overflow them.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    rows = padded.reshape(-1, 255)
    for bit in range(8):
        lanes = ((rows >> np.uint64(bit)) & LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, axis=1, bitorder="little").tobytes(), "little")


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of the whole UTF-8 text; 0 if it has no word."""
    words = text.lower().split()  # lower-cases A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle_words - 1 :]) if len(words) > shingle_words else [(0, ends[-1])]
    return majority_bits(np.array([digest(joined[a : b - 1], seed) for a, b in spans], np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; null texts count as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(rows, "doc_id long, fingerprint long")


def near_pairs(prints: np.ndarray, max_bits: int, homes: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs at most ``max_bits`` apart, block by block, by vantage-point splits.

    With ``homes``, pairs among the fingerprints after the first ``homes`` are left out.
    """
    first, rest = np.split(np.arange(len(prints)), [len(prints) if homes is None else homes])
    todo = [(first, None), (first, rest)]
    while todo:
        left, right = todo.pop()
        other = left if right is None else right
        if not len(left) or not len(other):
            continue
        if max(len(left), len(other)) > LEAF:
            vantage = prints[left[len(left) // 2]]
            near = np.bitwise_count(prints[left] ^ vantage).astype(int)
            far = near if right is None else np.bitwise_count(prints[right] ^ vantage).astype(int)
            edge = int(np.median(np.concatenate([near, far])))
            inner, outer = near <= edge, near > edge
            # |d(x, v) - d(y, v)| <= d(x, y): across the edge only the boundary can link.
            if right is None and outer.any():
                todo += [(left[inner], None), (left[outer], None)]
                todo.append((left[inner & (near > edge - max_bits)], left[outer & (near <= edge + max_bits)]))
                continue
            if right is not None and (outer.any() or (far > edge).any()):
                within, beyond = far <= edge, far > edge
                parts = [
                    (left[inner], right[within]),
                    (left[outer], right[beyond]),
                    (left[inner & (near > edge - max_bits)], right[beyond & (far <= edge + max_bits)]),
                    (left[outer & (near <= edge + max_bits)], right[within & (far > edge - max_bits)]),
                ]
                # Splitting pays only where it rules out comparisons.
                if sum(len(a) * len(b) for a, b in parts) < 0.9 * len(left) * len(right):
                    todo += parts
                    continue
        for start in range(0, len(left), LEAF):
            block = left[start : start + LEAF]
            for begin in range(start if right is None else 0, len(other), LEAF):
                facing = other[begin : begin + LEAF]
                a, b = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[facing]) <= max_bits)
                yield block[a], facing[b]


def deal_prints(prints: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """``prints`` with the shards (``block``, ``value``, ``cell``) that each one is compared in.

    About one fingerprint in ``crowd`` is a vantage point of its shards, so only shards of
    about that size and more are split into cells. A fingerprint has its ``home`` at the
    nearest vantage point. Two linked ones with different homes differ by at most
    ``2 * max_bits`` in their distances to both, so the one with the later home also visits
    the earlier one. Where all of a shard lie close together, all visit all cells before
    their own; the comparisons are then as many as before, but spread over the cells.
    """
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]

    def in_shards(rows: DataFrame) -> DataFrame:
        return rows.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("node", "fingerprint", "key.*")

    chosen = in_shards(prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(crowd)) == 0))
    points = chosen.groupBy("block", "value").agg(F.sort_array(F.collect_list("fingerprint")).alias("points")).where(F.size("points") > 1)
    away = F.transform("points", lambda point: F.bit_count(F.col("fingerprint").bitwiseXOR(point)))
    placed = in_shards(prints).join(points, ["block", "value"], "left").withColumn("away", away)
    placed = placed.withColumn("home", F.coalesce(F.array_position("away", F.array_min("away")), F.lit(1)).cast("int"))
    reach = F.array_min("away") + 2 * max_bits
    near = lambda cell: (cell == F.col("home")) | (F.element_at("away", cell) <= reach)
    visited = F.filter(F.sequence(F.lit(1), F.col("home")), near)
    return placed.select("node", "fingerprint", "block", "value", "home", F.explode(visited).alias("cell")).withColumn("home", F.col("home") == F.col("cell"))


def shard_links(prints: DataFrame, max_bits: int, crowd: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all near fingerprints of ``prints`` (``node``, ``fingerprint``).

    A shard returns a spanning forest of its links, not every pair. Shards of more than about
    ``crowd`` fingerprints are split (see :func:`deal_prints`).
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        node, prints, block, value, home, cell = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
        shard = block.astype(np.int64) << 48 | value
        order = np.lexsort((node, ~home, cell, shard))
        node, prints, shard, home, cell = (x[order] for x in (node, prints.view(np.uint64), shard, home, cell))
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1) | np.diff(cell, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            root = np.arange(b - a)
            for left, right in near_pairs(prints[a:b], max_bits, np.count_nonzero(home[a:b])) if b - a > 1 else ():
                root = join_roots(root, left, right)
            linked = np.flatnonzero(root != np.arange(b - a))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(node[a:b][linked]), pa.array(node[a:b][root[linked]])], ["a", "b"])

    return (
        deal_prints(prints, max_bits, crowd)
        .select("node", "fingerprint", "block", "value", "home", "cell")
        .repartition("block", "value", "cell")
        .mapInArrow(search, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.
    Texts without a word share fingerprint 0 and link like any others. Rows that
    repeat a ``doc_id`` each get their row; an empty table gives an empty result.
    """
    stored = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = written(stored.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    groups = connected_components(shard_links(classes, max_bits))
    named = written(
        classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return stored.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents of ``docs`` that carry their group's smallest ``doc_id``."""
    kept = near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
