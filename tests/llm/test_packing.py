from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.llm.packing import encode, load_encoding, pack_pieces, packing_plan, token_pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    None, "", " ", "\n\n", "Hello  world", "a\n b\t c ", "it's I'll don't", "über straße 123 ...!!", "x" * 3000,
    "<|endoftext|> in a text", "日本語のテキスト", "word " * 700, "mixed\r\n  lines \n", "\0 zero",
]


def expand(counts: dict[int, int], capacity: int) -> dict[int, list[int]]:
    """Lengths in every sequence of a plan; checks that each piece is placed once."""
    sequences, placed, at = defaultdict(list), defaultdict(list), 0
    for bins in packing_plan(counts, capacity):
        for i in range(bins.count):
            end = 0
            for length, first, each, offset in bins.parts:
                assert offset == end
                placed[length] += range(first + i * each, first + (i + 1) * each)
                sequences[at + i] += [length] * each
                end += each * length
            assert end == capacity - bins.gap <= capacity
        at += bins.count
    assert {n: sorted(x) for n, x in placed.items()} == {n: list(range(c)) for n, c in counts.items()}
    return sequences


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60), max_size=15))
def test_plan_places_every_piece_once(counts):
    expand(counts, 40)


def test_plan_needs_few_sequences():
    rng = random.Random(4)
    counts = defaultdict(int)
    for _ in range(5000):
        counts[min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1)] += 1
    used = len(expand(dict(counts), 2048))
    least = -(-sum(n * c for n, c in counts.items()) // 2048)
    assert used <= least * 1.01 + 1


def test_large_items_pair_greedily():
    assert sorted(map(sorted, expand({60: 2, 40: 1, 35: 2}, 100).values())) == [[35], [35, 60], [40, 60]]


def test_tokens_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    encoding = load_encoding(RANKS)
    for text in TEXTS:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoding.encode_to_numpy(text or "", allowed_special="all").tolist() == want


def test_very_long_runs_of_blanks(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    texts = ["Before" + blank * 1_200_000 + "after <|endoftext|>" for blank in " \n"]
    for text in texts:
        assert encode(text, RANKS).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(0, texts[0]), (1, "short")], "doc_id long, text string")
    n_tokens = {r.doc_id: r.n for r in token_pieces(docs, RANKS).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert n_tokens == {i: len(encode(t, RANKS)) + 1 for i, t in enumerate([texts[0], "short"])}


def test_documents_survive_a_round_trip(spark):
    capacity = 64
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string").repartition(3)
    packed = pack_pieces(token_pieces(docs, RANKS, capacity), capacity).collect()
    encoding = load_encoding(RANKS)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length <= 4 * capacity
        documents[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, pieces in documents.items():
        ids = np.frombuffer(b"".join(p[2] for p in sorted(pieces)), "<u4").tolist()
        assert ids == [*encoding.encode_to_numpy((TEXTS * 3)[doc] or "", allowed_special="all"), 0]
        starts = np.cumsum([0] + [len(p[2]) // 4 for p in sorted(pieces)])
        assert [p[1] for p in sorted(pieces)] == starts[:-1].tolist()
        assert all(len(p[2]) == 4 * capacity for p in sorted(pieces)[1:])
    assert len(documents) == len(TEXTS) * 3
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_empty_table_and_clashing_columns(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(none, RANKS)).count() == 0
    pieces = spark.createDataFrame([(1, 0, 5, "x"), (1, 0, 5, "x")], "doc_id long, piece int, length long, offset string")
    assert sorted(r.offset for r in pack_pieces(pieces, 10).collect()) == [0, 5]


def test_unknown_file_fails():
    with pytest.raises(OSError):
        load_encoding(RANKS + ".missing")
