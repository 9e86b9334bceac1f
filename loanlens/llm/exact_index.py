"""Exact duplicates found through an index of all live texts.

Texts are dealt to buckets by their SHA-256 digest. A bucket keeps its content (digest, the
document that stays, the number of copies) and a cuckoo filter over it. A text that misses
the filter is new for certain; a hit is compared with the content. Texts can be taken out
again, which a Bloom filter would not allow. A filter that overflows is built anew, twice
as large, from the stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.tables import written

SLOTS, KICKS = 4, 200
# Different texts that a task holds before it passes them on; texts planned per bucket.
HELD, BUCKET_ROWS = 200_000, 200_000
TEXT = ["digest", "keep_id", "keep_row", "copies"]
TEXT_SCHEMA = "digest binary, keep_id long, keep_row long, copies long"
INDEX_SCHEMA = "bucket int, slots binary, digest array<binary>, keep_id array<long>, keep_row array<long>, copies array<long>"
TEXT_TYPES = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]


class CuckooFilter:
    """Digests as 16-bit marks, each in one of two places. May report a digest that it does
    not hold, never misses one that it does."""

    def __init__(self, slots: bytes | None = None):
        self.table = array("H", slots or bytes(2 * SLOTS * 256))
        self.turn = 0

    def other(self, at: int, mark: int) -> int:
        return at ^ mark * 0x5BD1E995 % (len(self.table) // SLOTS)

    def places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        at = int.from_bytes(digest[2:10], "little") % (len(self.table) // SLOTS)
        return mark, at, self.other(at, mark)

    def __contains__(self, digest: bytes) -> bool:
        mark, *places = self.places(digest)
        return any(mark in self.table[at * SLOTS : (at + 1) * SLOTS] for at in places)

    def swap(self, at: int, old: int, new: int) -> bool:
        """Replace a mark (0: a free slot) in one place."""
        for slot in range(at * SLOTS, (at + 1) * SLOTS):
            if self.table[slot] == old:
                self.table[slot] = new
                return True
        return False

    def add(self, digest: bytes) -> bool:
        """Add a digest, moving others to their second place; false if the filter overflows,
        which leaves it without one of its marks."""
        mark, at, second = self.places(digest)
        if self.swap(at, 0, mark) or self.swap(second, 0, mark):
            return True
        for _ in range(KICKS):
            self.turn += 1
            slot = at * SLOTS + self.turn % SLOTS
            mark, self.table[slot] = self.table[slot], mark
            at = self.other(at, mark)
            if self.swap(at, 0, mark):
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Take out a digest that was added before."""
        mark, first, second = self.places(digest)
        if not self.swap(first, mark, 0):
            self.swap(second, mark, 0)

    def resize(self, digests: Iterable[bytes]) -> None:
        """Start again with all ``digests`` and at least twice the slots."""
        while True:
            self.table = array("H", bytes(4 * len(self.table)))
            if all(self.add(digest) for digest in digests):
                return


@dataclass(frozen=True)
class TextIndex:
    """Live texts in ``table``, one row per bucket in use."""

    table: DataFrame
    buckets: int

    def texts(self) -> DataFrame:
        """One row per live text: ``digest``, ``keep_id``, ``keep_row``, ``copies``."""
        return self.table.select(F.inline(F.arrays_zip(*TEXT)))


def empty_index(spark: SparkSession, expected_texts: int) -> TextIndex:
    """An index without texts, with buckets for about ``expected_texts``."""
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), expected_texts // BUCKET_ROWS)
    return TextIndex(spark.createDataFrame([], INDEX_SCHEMA), buckets)


def text_digests(docs: DataFrame) -> DataFrame:
    """``row`` (a number of its own for every row), ``doc_id`` and ``digest``; null texts count
    as empty. Store the result before use, so that numbers stay with their rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"))


def merge(texts: dict[bytes, list], digest: bytes, doc: int | None, row: int, copies: int) -> None:
    """Count copies of a known text; its greatest ``doc_id`` stays, nulls being the smallest."""
    known = texts[digest]
    known[2] += copies
    if (doc is not None, doc or 0, row) > (known[0] is not None, known[0] or 0, known[1]):
        known[:2] = doc, row


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and task, so that a text with very many copies stays small."""
    texts: dict[bytes, list] = {}

    def rows() -> pa.RecordBatch:
        columns = [list(texts), *(zip(*texts.values()) if texts else ((), (), ()))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TEXT_TYPES)], TEXT)

    for batch in batches:
        for digest, doc, row in zip(*(batch.column(c).to_pylist() for c in ("digest", "doc_id", "row"))):
            if digest in texts:
                merge(texts, digest, doc, row, 1)
            else:
                texts[digest] = [doc, row, 1]
        if len(texts) > HELD:
            yield rows()
            texts.clear()
    yield rows()


def stored_bucket(stored: pa.Table) -> tuple[CuckooFilter, dict[bytes, list]]:
    """Filter and content of a bucket; new ones if it is not in the index yet."""
    if not stored.num_rows:
        return CuckooFilter(), {}
    digests, *values = (stored[c][0].as_py() for c in TEXT)
    return CuckooFilter(stored["slots"][0].as_py()), dict(zip(digests, map(list, zip(*values))))


def bucket_row(key: tuple, cuckoo: CuckooFilter, texts: dict[bytes, list]) -> pa.Table:
    columns = [list(texts), *(zip(*texts.values()) if texts else ((), (), ()))]
    arrays = [pa.array([list(c)], pa.list_(t)) for c, t in zip(columns, TEXT_TYPES)]
    return pa.table([pa.array([key[0].as_py()], pa.int32()), pa.array([cuckoo.table.tobytes()]), *arrays], ["bucket", "slots", *TEXT])


def add_to_bucket(key: tuple, added: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo, texts = stored_bucket(stored)
    for digest, doc, row, copies in zip(*(added[c].to_pylist() for c in TEXT)):
        if digest in cuckoo and digest in texts:
            merge(texts, digest, doc, row, copies)
            continue
        texts[digest] = [doc, row, copies]
        if not cuckoo.add(digest):
            cuckoo.resize(texts)
    return bucket_row(key, cuckoo, texts)


def remove_from_bucket(key: tuple, removed: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo, texts = stored_bucket(stored)
    for digest in removed["digest"].to_pylist():
        if digest in cuckoo and texts.pop(digest, None):
            cuckoo.remove(digest)
    return bucket_row(key, cuckoo, texts)


def changed(index: TextIndex, texts: DataFrame, change) -> TextIndex:
    dealt = texts.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(index.buckets)).cast("int"))
    table = dealt.groupBy("bucket").cogroup(index.table.groupBy("bucket")).applyInArrow(change, INDEX_SCHEMA)
    return TextIndex(written(table, "text-index"), index.buckets)


def add_texts(index: TextIndex, digests: DataFrame) -> TextIndex:
    """The index with the rows of ``digests`` (see :func:`text_digests`) added."""
    return changed(index, digests.mapInArrow(merge_copies, TEXT_SCHEMA), add_to_bucket)


def remove_texts(index: TextIndex, digests: DataFrame) -> TextIndex:
    """The index without the texts of ``digests``; unknown ones are ignored. A removed text
    counts as new when it is added again."""
    return changed(index, digests.select("digest").distinct(), remove_from_bucket)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` of every document.

    Of equal texts one row stays: that with the greatest ``doc_id`` and, where rows repeat
    an id, one of them. Null texts are equal to empty ones; a null id is the smallest. An
    empty table gives an empty result.
    """
    stored = written(text_digests(docs), "text-digests")
    index = add_texts(empty_index(docs.sparkSession, stored.count()), stored)
    # Written first: adaptive execution then splits a text with very many copies over tasks.
    groups = written(index.texts().where("copies > 1"), "repeated-texts")
    return stored.join(groups, "digest", "left").select(
        "doc_id",
        "digest",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_row", "row") == F.col("row")).alias("kept"),
    )
