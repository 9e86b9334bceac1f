from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.sharding import assign_shards, bounded_load_plan


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(0, 63), st.integers(1, 50), max_size=64), st.integers(1, 9))
def test_plan_fills_shards_evenly(counts, shards):
    plan = bounded_load_plan(counts, shards, 8, 64)
    keys, slots = Counter(), {}
    for arc, first, end, shard, slot in plan:
        for i in range(end - first):
            keys[arc, first + i] += 1
            slots.setdefault(shard, []).append(slot + i)
    assert keys == {(a, i): 1 for a, n in counts.items() for i in range(n)}
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def placed(spark, n: int, shards: int) -> dict[int, int]:
    rows = assign_shards(spark.range(n).withColumnRenamed("id", "doc_id"), ["doc_id"], shards).collect()
    return {r.doc_id: r.shard for r in rows}


def test_most_rows_stay_when_a_shard_is_added(spark):
    before, after = placed(spark, 4000, 8), placed(spark, 4000, 9)
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.4 * 4000  # a plain modulo moves eight ninths


def test_repeated_and_null_keys(spark):
    df = spark.createDataFrame([(7, "a")] * 50 + [(None, "b")] * 30 + [(i, "c") for i in range(20)], "k long, shard string")
    rows = assign_shards(df, ["k"], 4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [25] * 4
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(25))
    assert assign_shards(df.limit(0), ["k"], 4).count() == 0
