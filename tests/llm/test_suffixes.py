from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import suffixes
from loanlens.llm.suffixes import drop_repeats, remove_repeats, suffix_array


def brute_force(texts: dict[int, bytes], length: int) -> dict[int, tuple[bytes, int]]:
    """Remaining bytes and number of removed runs, window by window."""
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            window = text[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = bytes(c for c, g in zip(text, gone) if not g), runs
    return out


@settings(max_examples=300, deadline=None)
@given(st.binary(min_size=1, max_size=200) | st.text("ab", min_size=1, max_size=200).map(str.encode))
def test_suffix_array_is_sorted(text):
    got = suffix_array(np.frombuffer(text, np.uint8), len(text) + 8).tolist()
    assert got == sorted(range(len(text)), key=lambda i: text[i:])


def check(spark, texts: dict[int, str | None], length: int, **options):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    want = brute_force({k: (t or "").encode() for k, t in texts.items()}, length)
    rows = remove_repeats(docs, length, **options).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in rows} == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows)


def test_matches_brute_force(spark):
    rng = random.Random(8)
    passages = ["".join(rng.choice("abcde fgh") for _ in range(500)) for _ in range(5)]
    texts = {}
    for doc in range(90):
        parts = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(450)
            parts.append(rng.choice(passages)[start : start + rng.randrange(300)])
            parts.append("".join(rng.choice("xyzü") for _ in range(rng.randrange(80))))
        texts[doc] = "".join(parts)
    texts |= {90: texts[3], 91: "a" * 2000, 92: "ab" * 400, 93: None, 94: "", 95: "ä" * 120, 96: "short", 97: "short"}
    check(spark, texts, 100)
    check(spark, texts, 64)
    check(spark, texts, 100, crowd=2)  # nearly all anchors count as very common


def test_a_line_in_many_contexts_is_no_repeat_until_it_is_long_enough(spark):
    rng = random.Random(1)
    line = "This line of ninety-nine bytes stands in every text, each time between other words, and it stays so"
    for size in (99, 100):
        own = lambda: "".join(rng.choice("klmnop") for _ in range(150))
        texts = {i: own() + line.ljust(size, ".")[:size] + own() for i in range(40)}
        check(spark, texts, 100)
        check(spark, texts, 100, crowd=10)


def test_cleaned_documents_keep_their_columns(spark):
    passage = "0123456789" * 11
    rows = [(1, passage + "é", "s", 111), (2, passage, "s", 110), (3, "new " + passage, None, 114), (4, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_chars long")
    got = {r.doc_id: r.text for r in drop_repeats(docs.select("doc_id", "text", "n_chars")).collect()}
    assert set(got) == {1, 3, 4} and got[3] == "new " and got[4] == ""
    assert remove_repeats(docs).columns == ["doc_id", "n_chars", "kept", "n_bytes", "n_removed", "n_spans"]
    assert remove_repeats(docs.limit(0)).count() == 0
    assert remove_repeats(docs.union(docs)).count() == 4


def test_memory_of_a_task_does_not_grow_with_the_texts(spark, monkeypatch):
    rng = random.Random(3)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(40)]
    texts = [(i, "".join(rng.choice(lines) + rng.choice("xyz") * rng.randrange(9) for _ in range(30))) for i in range(60)]
    items, parts = [], []
    for doc, text in texts:
        anchor, first, last = suffixes.segments(text.encode(), 100)
        item = np.zeros(len(first), suffixes.SEGMENT)
        item["anchor"], item["doc"], item["start"], item["end"] = anchor, doc, first, last
        items.append(item)
        parts += [text.encode()[a : b + 100] + suffixes.CLOSE for a, b in zip(first.tolist(), last.tolist())]
    items = np.concatenate(items)
    at_once = suffixes.repeated_windows(b"".join(parts), items, 100)
    sorted_sizes, sort = [], suffixes.suffix_array
    monkeypatch.setattr(suffixes, "SORTED_BYTES", 10_000)
    monkeypatch.setattr(suffixes, "suffix_array", lambda text, depth: sorted_sizes.append(len(text)) or sort(text, depth))
    found = suffixes.repeated_by_anchor(b"".join(parts), items, 100)
    assert suffixes.joined_ranges(found).tolist() == at_once.tolist() and len(at_once)
    assert len(sorted_sizes) > 5 and max(sorted_sizes) < len(b"".join(parts)) / 5

    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert suffixes.bucket_count(docs) == 4
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 10_000)
    assert suffixes.bucket_count(docs) == -(-sum(len(t) for _, t in texts) // 10_000)
    check(spark, dict(texts), 100)


def test_segments_are_stored_in_less_space_than_they_take():
    items = np.zeros(5000, suffixes.SEGMENT)
    items["anchor"], items["doc"] = np.random.default_rng(4).integers(0, 1 << 62, 5000), np.arange(5000) // 50
    stored = suffixes.compressed(items)
    assert suffixes.restored(stored, suffixes.SEGMENT).tolist() == items.tolist()
    assert len(stored) < items.nbytes / 2
    assert len(suffixes.restored(suffixes.compressed(items[:0]), suffixes.SEGMENT)) == 0


def test_filed_anchors_fill_all_buckets_and_take_few_bytes():
    rng = np.random.default_rng(5)
    anchor, first, last = suffixes.segments(rng.integers(97, 123, 400_000, np.uint8).tobytes(), 100)
    items = np.zeros(len(anchor), suffixes.SEGMENT)
    items["anchor"] = suffixes.filed_anchors(anchor)
    assert len(np.unique(items["anchor"])) == len(np.unique(anchor))
    sizes = np.bincount(suffixes.anchor_bucket(items, 8), minlength=8)
    assert len(sizes) == 8 and sizes.min() > 0.9 * sizes.mean()
    items, _ = suffixes.earliest_only(items)
    one = items[suffixes.anchor_bucket(items, 8) == 3]
    assert len(suffixes.compressed(one)) < 4.5 * len(one)
