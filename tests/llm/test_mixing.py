from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.llm.mixing import mix_sources, repeat_by_copies

WEIGHTS = (5, 2, 1)


def expected_targets(sizes: dict, weights=WEIGHTS, epochs=3) -> dict:
    """Share the total by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if rest * weight[s] / total > epochs * sizes[s]}
        if not full:
            return target | {s: rest * weight[s] / total for s in free}
        for s in full:
            target[s] = float(epochs * sizes[s])
        rest -= sum(target[s] for s in full)
        free -= full
    return target


def corpus(spark, counts: dict, words: int = 12):
    rows, doc = [], 0
    for source, n in counts.items():
        for i in range(n):
            rows.append((doc, " ".join(["word"] * (1 + (doc * 7) % words)), source, "x"))
            doc += 1
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_targets_and_taken_sizes(spark):
    docs = corpus(spark, {"b": 500, "a": 20, "é": 300, None: 200, "Z": 3})
    rows = mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 3
    for source, target in want.items():
        assert abs(taken[source] - target) <= 6  # half of the longest document
    assert sum(want.values()) == pytest.approx(sum(sizes.values()))


def test_reruns_agree_and_every_document_stays(spark):
    docs = corpus(spark, {"a": 50, "b": 70})
    once = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()}
    assert once == again and len(once) == 120


def test_better_documents_are_drawn_more_often(spark):
    docs = corpus(spark, {"a": 400, "b": 2000}, words=2)
    mixed = mix_sources(docs, weights=(1, 1), quality=F.when(F.col("doc_id") % 2 == 0, 0.9).otherwise(0.1))
    share = {r.good: r.share for r in mixed.where("source = 'b'").groupBy((F.col("doc_id") % 2 == 0).alias("good")).agg(F.avg("copies").alias("share")).collect()}
    assert share[True] > share[False] + 0.2


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "one two", "a"), (4, "one two", "a"), (5, "x " * 5000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (5, 5000)]
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("doc_id < 4")).where("target <> 0").count() == 0


def test_copies_become_rows(spark):
    docs = spark.createDataFrame([(1, 0), (2, 1), (3, 3)], "doc_id long, copies int")
    assert sorted(r.doc_id for r in repeat_by_copies(docs).collect()) == [2, 3, 3, 3]
