from __future__ import annotations

import numpy as np

from loanlens.llm.embeddings import build_layers, links_between, near_duplicate_vectors, unit


def clustered(rng, groups: int, n: int, dim: int, noise: float) -> np.ndarray:
    centres = rng.standard_normal((groups, dim))
    return centres[rng.integers(0, groups, n)] + noise * rng.standard_normal((n, dim))


def test_graph_search_finds_the_links():
    rng = np.random.default_rng(2)
    vectors = unit(clustered(rng, 400, 3000, 32, 0.15))
    queries = unit(clustered(np.random.default_rng(2), 400, 1000, 32, 0.15))
    want = queries @ vectors.T >= 0.93
    query, hit = links_between(vectors, build_layers(vectors), queries, 0.93, 64, 0.99)
    found = np.zeros(want.shape, bool)
    found[query, hit] = True
    assert (found & want).sum() >= 0.98 * want.sum() > 1000


def test_links_outside_a_large_group_are_found():
    """Vectors cut off from the graph are found though a third of all vectors has very many links."""
    rng = np.random.default_rng(4)
    group = rng.standard_normal(32) + 0.02 * rng.standard_normal((1000, 32))
    vectors = unit(np.concatenate([group, rng.standard_normal((2000, 32))])[rng.permutation(3000)])
    single = np.flatnonzero((vectors @ vectors.T >= 0.93).sum(axis=1) == 1)
    cut = single[1::2]
    layers = [np.where(np.isin(x, cut), -1, x) for x in build_layers(vectors)]
    for queries in (vectors, vectors[single]):  # the second has few links, or none without the cut vectors
        want = queries @ vectors.T >= 0.93
        for hidden in (None, np.array([], int)):  # compared one by one, or noticed by the audit
            query, hit = links_between(vectors, layers, queries, 0.93, 64, 0.99, hidden)
            found = np.zeros(want.shape, bool)
            found[query, hit] = True
            assert len(query) == found.sum() and (found == want)[:, single].all()


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Links and components by comparing all pairs."""
    usable = {}
    for i, vector, label in rows:
        ok = vector and label is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
        if ok:
            usable[i] = np.array(vector) / np.linalg.norm(vector), label
    links = {i: {j for j in usable if j != i and usable[i][1] == usable[j][1] and len(usable[i][0]) == len(usable[j][0]) and usable[i][0] @ usable[j][0] >= 0.93} for i in usable}
    root = {i: i for i, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for i in links:
            low = min([root[i], *(root[j] for j in links[i])])
            changed |= low != root[i]
            root[i] = low
    return {i: (len(links.get(i, ())), root[i]) for i, _, _ in rows}


def test_matches_all_pairs_over_several_shards(spark):
    rng = np.random.default_rng(7)
    vectors = clustered(rng, 60, 700, 16, 0.1).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(40)]  # exact copies
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1)]
    rows += [(2004, rows[5][1], None), (2005, [float("inf")] * 16, 0), (2006, [], 0), (2007, [1.0, 2.0], 0), (2008, [2.0, 4.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df, shard_rows=150).collect()}
    want = expected(rows)
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert got == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(df).count() == 0
