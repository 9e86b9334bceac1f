from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from loanlens.llm import exact_index
from loanlens.llm.exact_index import CuckooFilter, add_texts, empty_index, exact_duplicates, remove_texts, text_digests
from loanlens.llm.tables import written


def digests(first, end):
    return [hashlib.sha256(str(i).encode()).digest() for i in range(first, end)]


def test_filter_keeps_what_it_holds_through_overflow_and_removal():
    cuckoo, held, resized = CuckooFilter(), [], 0
    for digest in digests(0, 5000):
        held.append(digest)
        if not cuckoo.add(digest):
            cuckoo.resize(held)
            resized += 1
        if len(held) % 500 == 0:
            assert all(d in cuckoo for d in held)
    assert resized >= 2
    assert sum(d in cuckoo for d in digests(5000, 25000)) < 40
    for digest in held[:2500]:
        cuckoo.remove(digest)
    assert all(d in cuckoo for d in held[2500:])
    assert sum(d in cuckoo for d in held[:2500]) < 10


def texts_of(index):
    return {bytes(r.digest): (r.keep_id, r.copies) for r in index.texts().collect()}


def test_texts_are_added_and_removed_in_batches(spark):
    rng = random.Random(3)
    docs = [(i, f"text {rng.randint(0, 900)}") for i in range(3000)]
    rng.shuffle(docs)
    sha = lambda text: hashlib.sha256(text.encode()).digest()
    index, live = empty_index(spark, 0), {}
    for start in range(0, 3000, 1000):
        batch = docs[start : start + 1000]
        index = add_texts(index, written(text_digests(spark.createDataFrame(batch, "doc_id long, text string")), "batch"))
        for doc, text in batch:
            keep, copies = live.get(sha(text), (-1, 0))
            live[sha(text)] = max(keep, doc), copies + 1
        assert texts_of(index) == live
        gone = [f"text {n}" for n in range(start // 10, start // 10 + 50)] + ["never seen"]
        index = remove_texts(index, text_digests(spark.createDataFrame([(0, t) for t in gone], "doc_id long, text string")))
        live = {d: v for d, v in live.items() if d not in set(map(sha, gone))}
        assert texts_of(index) == live


def test_groups_match_a_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_index, "HELD", 20)
    rng = random.Random(6)
    docs = [(i, rng.choice([None, "", " ", "a", "A", "a ", "é", "é"] + [f"t{n}" for n in range(200)])) for i in range(900)]
    docs += [(i, "very common") for i in range(900, 1500)] + [(2000, "x" * 2_000_000), (2001, "x" * 2_000_000)]
    rng.shuffle(docs)
    groups = defaultdict(list)
    for doc, text in docs:
        groups[text or ""].append(doc)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"digest": F.lit("clash"), "row": F.lit(1)}).repartition(6)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_duplicates(table).collect()}
    want = {d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for d in g}
    assert got == want


def test_repeated_and_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")], "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows if r.kept) == [("1", "1", 3), ("2", "2", 1), ("None", "None", 2)]
    assert len(rows) == 6
    assert exact_duplicates(docs.limit(0)).count() == 0
