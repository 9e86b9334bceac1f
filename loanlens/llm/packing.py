"""Packing tokenized documents into fixed-length sequences.

Documents are tokenized and cut only where they are longer than a sequence. How
the pieces are packed depends on their lengths alone, and there are at most
``capacity`` different lengths, so the plan is made from the count of pieces per
length:

1. Large items - pieces above a third of the capacity, of which at most two fit in
   a sequence - are matched greedily: the largest takes the largest partner that fits.
2. Smaller pieces, longest first, go where they leave the smallest gap (best fit).

The pieces are then numbered within their length on the cluster and look up their
place in the plan.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from loanlens.llm.tables import row_slice, written

# How byte-level BPE of this family splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Tokenizer from a file with a token in base 64 and its id on every line.

    It takes much memory, so a Python worker builds it once for all its tasks.
    The text of the end marker, which follows the last id, is read as that marker.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def load_tokenizer(json_file: str) -> Tokenizer:
    """The same vocabulary for the slower library, which has no limit on runs of blanks."""
    return Tokenizer.from_file(json_file)


def encode(text: str, ranks_file: str) -> np.ndarray:
    """Token ids of a text.

    The fast library gives up on about a million blanks in a row; such a text is encoded
    whole by the other one, from the ``.json`` file beside ``ranks_file``.
    """
    encoding = load_encoding(ranks_file)
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        tokenizer = load_tokenizer(os.path.splitext(ranks_file)[0] + ".json")
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``text`` and cut it to pieces of at most ``capacity`` tokens.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). ``end_id`` closes every document, so a
    null or empty text is one piece of one token. All pieces but a document's first
    are full. ``ranks_file`` and the ``.json`` file of the same name must be readable on
    every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    ids = np.append(encode(text or "", ranks_file), end_id).astype("<u4")
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(doc_id, i, s, e - s, ids[s:e].tobytes()) for i, (s, e) in enumerate(zip(edges, edges[1:]))]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


@dataclass
class Bins:
    """Equally filled sequences: bin ``i`` holds, for each part (length, first, each,
    offset), the pieces ``first + i * each`` to ``first + (i + 1) * each - 1`` of that
    length from ``offset`` on."""

    count: int
    gap: int
    parts: list[tuple[int, int, int, int]]

    def split(self, count: int) -> "Bins":
        """Take the first ``count`` bins out."""
        taken = Bins(count, self.gap, self.parts)
        self.parts = [(length, first + count * each, each, offset) for length, first, each, offset in self.parts]
        self.count -= count
        return taken


def packing_plan(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Pack ``counts[length]`` pieces of every length into sequences."""
    used = dict.fromkeys(counts, 0)
    left = dict(counts)
    gaps: list[int] = []
    open_bins: dict[int, list[Bins]] = {}
    full: list[Bins] = []

    def fill(bins: Bins, length: int, each: int) -> None:
        """Put ``each`` pieces of this length in every one of the bins."""
        bins.parts = [*bins.parts, (length, used[length], each, capacity - bins.gap)]
        bins.gap -= each * length
        used[length] += bins.count * each
        left[length] -= bins.count * each

    def keep(bins: Bins) -> None:
        if not bins.gap:
            full.append(bins)
        elif bins.count:
            if bins.gap not in open_bins:
                insort(gaps, bins.gap)
            open_bins.setdefault(bins.gap, []).append(bins)

    large = sorted(n for n in counts if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            fits = large[: bisect_left(large, min(length, capacity - length) + 1)]
            partner = next((n for n in reversed(fits) if left[n] > (n == length)), None)
            if partner is None:
                pairs = left[length]
            else:
                pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            bins = Bins(pairs, capacity, [])
            fill(bins, length, 2 if partner == length else 1)
            if partner not in (None, length):
                fill(bins, partner, 1)
            keep(bins)

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                bins = Bins(max(1, left[length] // (capacity // length)), capacity, [])
            else:
                bins = open_bins[gaps[at]].pop()
                if not open_bins[gaps[at]]:
                    del open_bins[gaps.pop(at)]
                whole = max(1, left[length] // (bins.gap // length))
                if whole < bins.count:
                    rest, bins = bins, bins.split(whole)
                    keep(rest)
            fill(bins, length, min(bins.gap // length, left[length] // bins.count))
            keep(bins)
    return full + list(chain.from_iterable(open_bins.values()))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, slices: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, gapless from 0).

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity``; other
    columns are carried along, so leave out wide ones. It is written once. Pieces of one
    length are dealt over up to ``slices`` tasks. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    stored = written(pieces.withColumn("_slice", row_slice(slices)), "pieces")
    # How many pieces of a length come before each slice: at most capacity times slices numbers.
    before = np.zeros((capacity + 1, slices + 1), np.int64)
    for row in stored.groupBy("length", "_slice").count().collect():
        before[row["length"], row["_slice"] + 1] = row["count"]
    before = before.cumsum(axis=1)
    counts = {int(n): int(before[n, -1]) for n in np.flatnonzero(before[:, -1])}
    runs, sequences = [], 0
    for bins in packing_plan(counts, capacity):
        runs += [(length, first, each, offset, sequences) for length, first, each, offset in bins.parts]
        sequences += bins.count
    plan = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = before[:, :-1].ravel()  # a copy: numbers go up as pieces are placed
        begins = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, part = batch.column("length").to_numpy(), batch.column("_slice").to_numpy()
            key = length * slices + part
            order = np.argsort(key, kind="stable")
            number = np.empty(len(key), np.int64)
            number[order] = following[key[order]] + np.arange(len(key)) - np.searchsorted(key[order], key[order])
            np.add.at(following, key, 1)
            run = np.empty(len(key), np.int64)
            for n in np.unique(length):
                a, b = begins[n : n + 2]
                run[length == n] = a + np.searchsorted(plan[a:b, 1], number[length == n], "right") - 1
            _, first, each, offset, sequence = plan[run].T
            bin_, nth = np.divmod(number - first, each)
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + bin_), pa.array(offset + nth * length)], [*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return stored.repartition("length", "_slice").sortWithinPartitions("doc_id", "piece").mapInArrow(place, schema)
