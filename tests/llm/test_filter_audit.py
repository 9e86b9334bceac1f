from __future__ import annotations

import random
from itertools import permutations

from loanlens.llm import jobs
from loanlens.llm.filter_audit import audit_filters, repeated_texts, text_counts


def plain_audit(docs, names):
    """Walk every order filter by filter. ``docs``: (part, failed filters, lost)."""
    found = {}
    for part in {d[0] for d in docs}:
        here = [d for d in docs if d[0] == part]
        removed = {}
        for order in permutations(names):
            left = here
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed.setdefault(name, []).append(len(out))
                taken = sum(name in d[1] for d in here) - len(out)
                alone = sum(d[1] == {name} for d in here)
                found[part, "".join(order), step] = [len(left), len(out), taken, alone, sum(d[2] for d in out)]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(sum(removed[order[step - 1]]))
    return found


def test_every_order_matches_a_plain_walk(spark):
    rng = random.Random(4)
    names = ["P", "Q", "R", "S"]
    docs = [(rng.choice("xyy"), {n for n in names if rng.random() < 0.3}, rng.randint(0, 1)) for _ in range(300)] + [("clean", set(), 1)]
    table = spark.createDataFrame([(i, part, lost, sorted(failed)) for i, (part, failed, lost) in enumerate(docs)], "id long, part string, lost int, failed array<string>")
    failing = {name: table.where(f"array_contains(failed, '{name}')") for name in names}
    got = audit_filters(table.drop("failed"), failing, "part", ["lost"], "id").collect()
    columns = ["kept", "removed", "redundant", "unique_fails", "lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in got} == plain_audit(docs, names)
    assert len(got) == 3 * 24 * 4
    assert audit_filters(table.limit(0), {n: f.limit(0) for n, f in failing.items()}, "part", ["lost"], "id").count() == 0


def test_text_filters_on_odd_texts(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(80))
    docs = [
        (1, long, "a"), (2, None, None), (3, "", "a"), (4, long, "a"), (5, long.upper(), ""), (6, "ab cd " * 60, "b"), (7, long + " #", "a"),
        (8, long + " " + "É" * 100_000, "b"),
    ]
    labels = [(4, 1, 0), (4, 1, 0), (7, 0, 1), (9, 1, 1), (3, None, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = jobs.audit_text_filters(spark, str(tmp_path)).where("filter_order in ('ABCDE', 'EDCBA')").collect()
    got = {(r.part, r.filter_order[r.step - 1], r.filter_order): (r.kept, r.removed, r.redundant, r.good_lost, r.toxic_lost) for r in rows}
    assert len(got) == 3 * 10
    # Source a: the empty text is short, one text repeats an earlier one, one holds a sign.
    assert got["a", "A", "ABCDE"] == (3, 1, 0, 0, 1)
    assert got["a", "D", "ABCDE"] == (2, 1, 0, 0, 1)
    assert got["a", "E", "ABCDE"] == (1, 1, 1, 1, 0)
    assert got["a", "E", "EDCBA"] == (2, 2, 0, 1, 1)
    # Without a source: a null text and one in capitals.
    assert got["", "A", "ABCDE"] == (1, 1, 0, 0, 0)
    assert got["", "C", "ABCDE"] == (0, 1, 0, 0, 0)
    assert got["b", "B", "ABCDE"] == (1, 1, 0, 0, 0)


def test_a_repeated_text_fails_for_all_but_the_smallest_id(spark):
    docs = spark.createDataFrame([(3, "x", "s"), (1, "x", "s"), (1, "x", "s"), (2, "y", "s"), (None, "x", "s"), (None, "z", "s")], "doc_id long, text string, source string")
    assert sorted(str(r.doc_id) for r in repeated_texts(text_counts(docs)).collect()) == ["3", "None"]
