"""Near-duplicate vectors found with hierarchical navigable small-world graphs.

Vectors are compared within their label. Equal vectors are merged first. The vectors
of a label are dealt to shards of bounded size, and every shard gets a graph: each
layer holds a fraction of the one below, and links its vectors to near ones in different
directions. Vectors of every shard are then searched in every shard of their label. A
search keeps a beam of the best vectors seen. The beam is widened until

* an audit against exact comparison finds, for each of some vectors and of some made-up
  ones at the wanted similarity from a vector of the shard, (nearly) all links that a beam
  of this width can hold, and
* for each vector, the beam ends below the wanted similarity, so that it cut off no link.

Vectors that do not even find themselves in their graph are compared with all others.
Links are verified by cosine in double precision, counted, and joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components, local_roots
from loanlens.llm.tables import written

DEGREE = 16


def diverse_neighbours(vectors: np.ndarray, degree: int = DEGREE, pool: int = 48, block: int = 512) -> np.ndarray:
    """For every vector up to ``degree`` near ones, none nearer to a chosen one than to the vector; -1 fills up."""
    n = len(vectors)
    pool = min(pool, n - 1)
    links = np.full((n, degree), -1, np.int32)
    for start in range(0, n if pool > 0 else 0, block):
        rows = np.arange(start, min(start + block, n))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -np.inf
        picks = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        values = np.take_along_axis(near, picks, 1)
        order = np.argsort(-values, axis=1, kind="stable")
        picks, values = np.take_along_axis(picks, order, 1), np.take_along_axis(values, order, 1)
        between = vectors[picks] @ vectors[picks].transpose(0, 2, 1)
        chosen = np.zeros(picks.shape, bool)
        for i in range(pool):
            shaded = (chosen[:, :i] & (between[:, i, :i] > values[:, i, None])).any(axis=1)
            chosen[:, i] = ~shaded & (chosen.sum(axis=1) < degree)
        place = np.cumsum(chosen, axis=1) - 1
        at, which = np.nonzero(chosen)
        links[rows[at], place[at, which]] = picks[at, which]
    return links


def both_ways(links: np.ndarray) -> np.ndarray:
    """Add the reverse of every link, up to twice the degree."""
    n, degree = links.shape
    source, spot = np.nonzero(links >= 0)
    target = links[source, spot]
    order = np.lexsort((spot, target))
    source, target = source[order], target[order]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, degree), -1, np.int32)
    fits = nth < degree
    back[target[fits], nth[fits]] = source[fits]
    return np.hstack([links, back])


def build_layers(vectors: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """Links of every layer, lowest first; the vectors of a layer are the first of the one below."""
    layers, size = [], len(vectors)
    while not layers or size > DEGREE:
        layers.append(both_ways(diverse_neighbours(vectors[:size])))
        size //= DEGREE
    return layers


def beam_search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best vectors met for every query, with their similarities, best first."""
    rows = np.arange(len(queries))[:, None]
    best, near = np.zeros((len(queries), 1), np.int64), queries @ vectors[:1].T
    for depth in reversed(range(len(layers))):
        links, width = layers[depth], beam if depth == 0 else 4
        met = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for no link
        met[rows, best] = met[:, -1:] = True
        done = np.zeros(best.shape, bool)
        while not done.all():
            turn = np.argsort(done, axis=1, kind="stable")[:, :4]
            ahead = np.where(np.take_along_axis(done, turn, 1), -1, np.take_along_axis(best, turn, 1))
            np.put_along_axis(done, turn, True, 1)
            new = np.where(ahead[:, :, None] >= 0, links[ahead], -1).reshape(len(queries), -1).astype(np.int64)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[met[rows, new]] = -1
            met[rows, new] = True
            values = np.einsum("qnd,qd->qn", vectors[new], queries)
            values[new < 0] = -np.inf
            best, near = np.hstack([best, new]), np.hstack([near, values])
            done = np.hstack([done, new < 0])
            order = np.argsort(-near, axis=1, kind="stable")[:, :width]
            best, near, done = (np.take_along_axis(x, order, 1) for x in (best, near, done))
            done |= near == -np.inf
    return best, near


def widened(beam: int, size: int) -> int:
    """The beam, or all vectors where following its links would take more comparisons than that."""
    return beam if 2 * DEGREE * beam < size else size


def hidden_vectors(vectors: np.ndarray, layers: list[np.ndarray], beam: int, block: int = 256) -> np.ndarray:
    """Positions of the vectors that a search for themselves does not find."""
    lost = []
    for start in range(0, len(vectors) if beam < len(vectors) else 0, block):
        rows = np.arange(start, min(start + block, len(vectors)))
        found, _ = beam_search(vectors, layers, vectors[rows], beam)
        lost.append(rows[(found != rows[:, None]).all(axis=1)])
    return np.concatenate(lost) if lost else np.array([], int)


def probes_near(vectors: np.ndarray, similarity: float, count: int = 64) -> np.ndarray:
    """Made-up vectors, each at this cosine from one of ``vectors``."""
    near = vectors[np.linspace(0, len(vectors) - 1, min(len(vectors), count)).astype(int)]
    aside = np.random.default_rng(3).standard_normal(near.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return (similarity * near + np.sqrt(max(1 - similarity**2, 0)) * aside).astype(np.float32)


def links_between(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float, beam: int, recall: float,
    hidden: np.ndarray | None = None, block: int = 256,
) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions of all pairs at ``least`` or more that the search finds.

    ``hidden`` are the positions from :func:`hidden_vectors`, compared with every query.
    """
    if hidden is None:
        hidden = hidden_vectors(vectors, layers, beam)
    edge = np.float32(least - 1e-4)  # single precision; exact cosines follow
    audit = np.linspace(0, len(queries) - 1, min(len(queries), 64)).astype(int)
    audited = np.concatenate([queries[audit], probes_near(vectors, least)])
    seen = np.ones(len(vectors), bool)
    seen[hidden] = False
    truth = ((audited @ vectors.T >= edge) & seen).sum(axis=1)
    while beam < len(vectors):
        found, near = beam_search(vectors, layers, audited, beam)
        if (((near >= edge) & seen[found]).sum(axis=1) >= recall * np.minimum(truth, beam - (~seen[found]).sum(axis=1))).all():
            break
        beam = widened(2 * beam, len(vectors))
    todo, out = np.arange(len(queries)), []
    for start in range(0, len(queries) if len(hidden) else 0, block):
        q, v = np.nonzero(queries[start : start + block] @ vectors[hidden].T >= edge)
        out.append((start + q, hidden[v]))
    while len(todo):
        wider = []
        for start in range(0, len(todo), block):
            part = todo[start : start + block]
            if beam >= len(vectors):
                q, v = np.nonzero((queries[part] @ vectors.T >= edge) & seen)
                out.append((part[q], v))
                continue
            found, near = beam_search(vectors, layers, queries[part], beam)
            full = near[:, -1] >= edge
            wider.append(part[full])
            q, i = np.nonzero((near >= edge) & seen[found] & ~full[:, None])
            out.append((part[q], found[q, i]))
        todo, beam = np.concatenate(wider) if wider else np.array([], int), widened(4 * beam, len(vectors))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.array([], int), np.array([], int))


def exact_cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Single-precision vectors of length one, for the search."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.93, shard_rows: int = 4096, beam: int = 64, recall: float = 0.99
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable. Vectors link when their labels are equal and their cosine is
    ``least`` or more. Null, zero, or partly null or non-finite vectors, and those without
    a label, link with nothing. Rows that repeat a ``vec_id`` count as separate vectors.
    """
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    alike = ["label", "embedding"]
    classes = written(
        rows.where(usable).groupBy(*alike).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes"
    )
    sizes = classes.groupBy("label", F.size("embedding").alias("length")).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = (
        classes.withColumn("length", F.size("embedding"))
        .join(sizes, ["label", "length"])
        .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
    )
    label = vectors.schema["label"].dataType.simpleString()
    shard = ["label", "length", "shard", "shards"]

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        values = np.array(table["embedding"].to_pylist(), np.float64)
        values /= np.abs(values).max(axis=1, keepdims=True)
        spread = np.random.default_rng(len(values)).permutation(len(values))  # any vector may be on a high layer
        values = values[spread]
        one = {c: table[c][:1] for c in shard}
        for name in ("node", "copies"):
            one[name] = pa.array([table[name].to_numpy()[spread].tobytes()])
        one["vectors"] = pa.array([values.tobytes()])
        layers = build_layers(unit(values))
        one["layers"] = pa.array([[x.tobytes() for x in layers]], pa.list_(pa.binary()))
        one["hidden"] = pa.array([hidden_vectors(unit(values), layers, beam).astype(np.int64).tobytes()])
        return pa.table(one)

    def search(table: pa.Table) -> pa.Table:
        """Search the vectors of one shard in the graph of another, or of the same."""
        rows = table.sort_by("shard").to_pylist()
        nodes, copies = ([np.frombuffer(r[c], np.int64) for r in rows] for c in ("node", "copies"))
        values = [np.frombuffer(r["vectors"]).reshape(-1, r["length"]) for r in rows]
        layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * DEGREE) for x in rows[0]["layers"]]
        query, hit = links_between(unit(values[0]), layers, unit(values[-1]), least, beam, recall, np.frombuffer(rows[0]["hidden"], np.int64))
        if len(rows) == 1:
            query, hit = np.unique(np.sort(np.stack([query, hit]), axis=0)[:, query != hit], axis=1)
        sure = np.concatenate([exact_cosine(values[-1][q], values[0][h]) >= least for q, h in blocks_of(query, hit)] or [np.zeros(0, bool)])
        query, hit = query[sure], hit[sure]
        at = hit if len(rows) == 1 else hit + len(nodes[-1])
        node = np.concatenate(nodes[::-1])
        n_links = np.bincount(query, copies[0][hit], len(node)) + np.bincount(at, copies[-1][query], len(node))
        linked = np.flatnonzero(n_links)
        root = local_roots(len(node), query, at)
        return pa.table({"node": node[linked], "n_links": n_links[linked].astype(np.int64), "root": node[root[linked]]})

    graph = f"label {label}, length int, shard int, shards int, node binary, copies binary, vectors binary, layers array<binary>, hidden binary"
    graphs = dealt.groupBy(*shard).applyInArrow(build, graph)
    other = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    pairs = written(graphs, "vector-graphs").withColumn("other", other)
    pairs = pairs.withColumns({"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}).drop("shards", "other")
    found = written(pairs.groupBy("label", "length", "low", "high").applyInArrow(search, "node long, n_links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (
        classes.join(found.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
        .join(groups, "node", "left")
        .select(*alike, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    )
    linked = written(linked, "vector-groups")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where(usable).join(linked, alike).select("vec_id", "n_links", "component_id").union(alone)


def blocks_of(query: np.ndarray, hit: np.ndarray, block: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(query), block):
        yield query[start : start + block], hit[start : start + block]
