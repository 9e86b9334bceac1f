"""Connected components of a large set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import written


def local_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``nodes - 1`` and links ``a[i]``-``b[i]``: the smallest node reachable from each."""
    return join_roots(np.arange(nodes), a, b)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add links to components given by the smallest node reachable from each node."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component_id``) for every node of ``links`` (``a``, ``b``: long).

    ``component_id`` is the smallest node reachable. Each round moves every node to
    the neighbour of least priority, a hash that changes by round, and merges links
    that now coincide; their number falls by a constant factor, whatever the shape of
    the graph. Rounds work on written tables, and only the number of remaining links
    reaches the driver.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    member = None
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c), F.col(c).alias("node"))
        moves = written(
            both.groupBy("a").agg(F.least(F.min(rank("b")), F.first(rank("a")))["node"].alias("to")), "component-moves"
        )
        if member is None:
            member = moves.select(F.col("a").alias("node"), F.col("to").alias("at"))
        else:
            member = member.join(moves.withColumnRenamed("a", "at"), "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        member = written(member, "component-members")
        links = written(
            links.join(moves.withColumnRenamed("to", "x"), "a")
            .join(moves.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
    if member is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    least = written(member.groupBy("at").agg(F.min("node").alias("component_id")), "component-ids")
    return member.join(least, "at").select("node", "component_id")
