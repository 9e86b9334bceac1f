from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.simhash import deal_prints, drop_near_duplicates, fingerprint, near_duplicates, near_pairs, shard_links


def plain_fingerprint(text: str, k: int = 4) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_a_plain_one():
    rng = random.Random(2)
    for n in (0, 1, 3, 4, 5, 300, 2000):
        text = " \n".join(rng.choice(["Ab", "ä", "cD", "e", "Éf"]) for _ in range(n))
        assert fingerprint(text.encode(), 4) == plain_fingerprint(text)


def test_near_pairs_are_complete():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, *[centres[rng.integers(0, 40, 1500)] ^ (np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64)) for _ in range(2)]]))
    a, b = (np.concatenate(x) for x in zip(*near_pairs(prints, 4)))
    want = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 4, 1))
    assert {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist()) if x != y} == set(map(tuple, want.tolist()))


def test_one_large_family_is_spread_and_keeps_its_links(spark):
    """Made-up fingerprints that all share their first half, as pages of one template do."""
    rng = np.random.default_rng(4)
    prints = np.concatenate([np.uint64(7 << 32) | rng.integers(0, 1 << 32, 900, dtype=np.uint64), rng.integers(0, 1 << 62, 50, dtype=np.uint64)])
    near = prints[:600] ^ (np.uint64(1) << rng.integers(0, 32, 600).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 32, 600).astype(np.uint64))
    prints = np.unique(np.concatenate([prints, near]))
    table = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "node long, fingerprint long")
    cells = deal_prints(table, 4, crowd=200).where("home").groupBy("block", "value").agg(F.count_distinct("cell").alias("cells"), F.count("*").alias("n"))
    assert cells.where("n > 1000 AND cells < 3").count() == 0 and cells.where("n > 1000").count() > 0
    links = [(r.a, r.b) for r in shard_links(table, 4, crowd=200).collect()]
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 4, 1)).tolist()
    assert components(range(len(prints)), links) == components(range(len(prints)), near)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300), (301, 300)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component_id for r in connected_components(df).collect()}
    links = [(a, b) for a, b in links if a != b]
    want = components({n for link in links for n in link}, links)
    assert got == want
    assert connected_components(df.limit(0)).count() == 0


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(400)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(400)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one two", "One TWO"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: p for i, (p, _) in got.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: c for i, (_, c) in got.items()} == components(prints, links)
    assert len(links) > 100
    kept = drop_near_duplicates(docs.withColumn("component_id", F.lit("x")), 4, 4).collect()
    assert {r.doc_id for r in kept} == set(components(prints, links).values())


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e")] * 3, "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [1, 1, 1]
    assert near_duplicates(docs.limit(0)).count() == 0
