"""Removal of passages that occur earlier in the corpus, found by suffix arrays.

A byte is removed when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same document.

A suffix array over the whole corpus fits on no machine, so windows (strings of
``length`` bytes) that can be equal are first brought together. Each window is
filed under its anchor, the ``GRAM``-byte string in it with the smallest hash;
consecutive windows with the same anchor form one segment.

1. Segments are compared by digest. Of equal segments only the earliest is kept to be
   sorted; all windows of the others have occurred before.
2. Where different segments share an anchor, their text is sorted in a suffix array
   (:func:`suffix_array`). Neighbours that share ``length`` bytes are equal windows, and
   all but the earliest are removed.
3. An anchor inside a very common line may stand in a large share of all documents, each
   time in another context. Windows around such an anchor are dealt by their own digest
   instead, so that no task has to sort them all.
4. Every document cuts out the marked ranges.

Work moves between the steps as packed and compressed arrays, a few rows per task and bucket,
and the text itself is shuffled once, by document. The number of buckets grows with the text,
so that what a task holds at a time does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

GRAM = 32
COUNTS = ("n_bytes", "n_removed", "n_spans")
CLOSE = b"\xff"  # occurs in no UTF-8 text
# All carry ``home``, the bucket that holds the document's text. A segment's ``end`` is the
# start of its last window, a range's ``end`` the byte after its last.
SEGMENT = np.dtype([("anchor", "<u8"), ("digest", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("end", "<i4"), ("home", "<i4")])
WINDOW = np.dtype([("digest", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("home", "<i4")])
RANGE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4"), ("home", "<i4")])
PACKED = "bucket int, kind string, items binary, bytes binary"
BUCKET_BYTES = 16 << 20  # text in a bucket
FILED_BYTES = 64 << 20  # documents packed together
TEXT_LEVEL = 3  # a higher level than the default 1, for an eighth less disk
SORTED_BYTES = 1 << 20  # text in a suffix array, which takes about a hundred times as much memory
MIX = np.uint64(0x9E3779B97F4A7C15)
# Bits of an anchor that are filed. Different anchors with the same ones are sorted together,
# which costs a little time and changes no result.
ANCHOR_BITS = 40


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mix)."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and last window of every segment of the text."""
    n = len(text) - length + 1
    if n < 1:
        return np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64)
    gram, size = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        while size < GRAM:
            factor = np.uint64(pow(0x100000001B3, size, 1 << 64))
            gram, size = gram[:-size] * factor + gram[size:], 2 * size
        gram = mixed(gram)
    # The smallest hash in the window, the leftmost of equal ones.
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: -(width - size)], least[width - size :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return gram[anchor[first]], first, np.append(first[1:], n) - 1


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number; zeros follow the end."""
    word, size = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64), 1
    while size < 8:
        word, size = (word[:-size] << np.uint64(8 * size)) | word[size:], 2 * size
    return word[: len(text)]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` bytes, by two-stage sorting.

    Only suffixes smaller than their successor are sorted directly. A scan over the
    buckets of first bytes then puts every other suffix in place: it follows from the
    place of its successor, which is smaller and so already known.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.flatnonzero(text[:-1] != text[1:])
    following = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, bool)
    known = following < len(change)
    at = change[following[known]]
    smaller[known] = text[at] < text[at + 1]

    word = words_at(text)
    order = np.flatnonzero(smaller)
    tie = np.zeros(len(order), np.int64)
    open_ = np.arange(len(order))
    for step in range(0, depth, 8):
        if not len(open_):
            break
        spot = order[open_] + step
        key = np.where(spot < n, word[np.minimum(spot, n - 1)], np.uint64(0))
        by = np.lexsort((key, tie[open_]))
        order[open_], key, group = order[open_][by], key[by], tie[open_][by]
        new = np.ones(len(by), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        tie[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]

    starts = np.searchsorted(text[order], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[n - 1]].append(np.array([n - 1]))
    result = []

    def induce(sorted_suffixes: np.ndarray) -> None:
        before = sorted_suffixes[sorted_suffixes > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        by = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[by])) + 1
        for part in np.split(before[by], cuts):
            if len(part):
                larger[text[part[0]]].append(part)

    for byte in range(256):
        at = 0
        while at < len(larger[byte]):
            result.append(larger[byte][at])
            induce(larger[byte][at])
            at += 1
        direct = order[starts[byte] : starts[byte + 1]]
        if len(direct):
            result.append(direct)
            induce(direct)
    return np.concatenate(result)


def repeated_windows(text: bytes, items: np.ndarray, length: int) -> np.ndarray:
    """Ranges covered by windows that occur earlier among the segments ``items``.

    ``text`` holds the bytes of the segments in turn, each closed by ``CLOSE``.
    """
    joined = np.frombuffer(text, np.uint8)
    sizes = (items["end"] - items["start"]).astype(np.int64) + length + 1
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(items)), sizes)
    order = suffix_array(joined, length)
    within = order - begins[owner[order]]
    order = order[within + length < sizes[owner[order]]]
    word = words_at(joined)
    equal = np.ones(max(len(order) - 1, 0), bool)
    for step in [*range(0, length - 8, 8), length - 8]:
        at = np.flatnonzero(equal)
        equal[at] = word[order[at] + step] == word[order[at + 1] + step]
    group = np.cumsum(np.append(True, ~equal))[: len(order)]
    seg = owner[order]
    doc, start = items["doc"][seg], items["start"][seg] + order - begins[seg]
    by = np.lexsort((start, doc, group))
    again = by[1:][group[by[1:]] == group[by[:-1]]]
    found = np.zeros(len(again), RANGE)
    found["doc"], found["start"], found["end"] = doc[again], start[again], start[again] + length
    found["home"] = items["home"][seg[again]]
    return joined_ranges(found)


def repeated_by_anchor(text: bytes, items: np.ndarray, length: int) -> np.ndarray:
    """:func:`repeated_windows` for a few anchors at a time. Equal windows have the same anchor."""
    if not len(items):
        return np.zeros(0, RANGE)
    sizes = (items["end"] - items["start"]).astype(np.int64) + length + 1
    ends = np.cumsum(sizes)
    order = np.argsort(items["anchor"], kind="stable")
    anchors = np.flatnonzero(np.append(True, np.diff(items["anchor"][order]) != 0))
    part = (np.cumsum(sizes[order]) - sizes[order])[anchors] // SORTED_BYTES
    found = []
    for chosen in np.split(order, anchors[1:][np.diff(part) > 0]):
        cuts = zip((ends[chosen] - sizes[chosen]).tolist(), ends[chosen].tolist())
        found.append(repeated_windows(b"".join([text[a:b] for a, b in cuts]), items[chosen], length))
    return np.concatenate(found)


def joined_ranges(ranges: np.ndarray) -> np.ndarray:
    """Overlapping or touching ranges of a document joined into one."""
    if not len(ranges):
        return ranges
    ranges = ranges[np.lexsort((ranges["start"], ranges["doc"]))]
    # Documents are set apart on one axis, so that one running maximum serves all.
    _, doc = np.unique(ranges["doc"], return_inverse=True)
    shift = doc.astype(np.int64) << 33
    start, end = ranges["start"] + shift, np.maximum.accumulate(ranges["end"] + shift)
    new = np.append(True, start[1:] > end[:-1])
    out = ranges[new]
    out["end"] = (end - shift)[np.append(np.flatnonzero(new)[1:], len(ranges)) - 1]
    return out


def earliest_only(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments in order of anchor and digest, and which of them are the earliest of equal ones."""
    items = items[np.lexsort((items["start"], items["doc"], items["digest"], items["anchor"]))]
    first = np.ones(len(items), bool)
    first[1:] = (items["anchor"][1:] != items["anchor"][:-1]) | (items["digest"][1:] != items["digest"][:-1])
    return items, first


def filed_anchors(anchors: np.ndarray) -> np.ndarray:
    """``ANCHOR_BITS`` bits of each anchor. Anchors are the smallest hashes of their windows, so
    they are spread anew first."""
    with np.errstate(over="ignore"):
        return mixed(anchors) >> np.uint64(64 - ANCHOR_BITS)


def anchor_bucket(items: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket takes a range of anchors. They have their first bits in common and are stored
    in order, so that :func:`compressed` needs few bytes for them."""
    low = np.uint64(ANCHOR_BITS - 24)
    return (((items["anchor"] >> low) * np.uint64(buckets)) >> np.uint64(24)).astype(np.int64)


def digest_bucket(items: np.ndarray, buckets: int) -> np.ndarray:
    return (items["digest"] % np.uint64(buckets)).astype(np.int64)


def repeated_digests(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The earliest window of every digest, and the ranges covered by the others."""
    windows = windows[np.lexsort((windows["start"], windows["doc"], windows["digest"]))]
    first = np.append(True, windows["digest"][1:] != windows["digest"][:-1])[: len(windows)]
    again = np.zeros(len(windows) - first.sum(), RANGE)
    for name in ("doc", "start", "home"):
        again[name] = windows[name][~first]
    again["end"] = again["start"] + length
    return windows[first], joined_ranges(again)


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every bucket that occurs, with the positions of its items."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for part in np.split(order, cuts[1:]) if len(order) else ():
        yield int(bucket[part[0]]), part


def dealt(kind: str, items: np.ndarray, bucket: np.ndarray) -> list[tuple[int, str, bytes, None]]:
    """One row for every bucket that gets some of the items."""
    return [(b, kind, compressed(items[part]), None) for b, part in by_bucket(bucket)]


def window_ranges(items: np.ndarray, length: int) -> np.ndarray:
    """The bytes covered by all windows of the segments."""
    ranges = np.zeros(len(items), RANGE)
    for name in ("doc", "start", "home"):
        ranges[name] = items[name]
    ranges["end"] = items["end"] + length
    return joined_ranges(ranges)


def compressed(items: np.ndarray) -> bytes:
    """The items byte by byte: all first bytes, all second bytes and so on, which compresses well."""
    planes = np.ascontiguousarray(items).view(np.uint8).reshape(len(items), items.itemsize).T.tobytes()
    return len(items).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(stored: bytes, dtype: np.dtype) -> np.ndarray:
    """The items that :func:`compressed` stored."""
    n = int.from_bytes(stored[:8], "little")
    planes = pa.decompress(stored[8:], n * dtype.itemsize, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, n).T).view(dtype).reshape(n)


def filed_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents packed by ``bucket``, many to a row."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=TEXT_LEVEL))

    def filed(docs: pa.Table) -> list[pa.RecordBatch]:
        rows = []
        for bucket, part in by_bucket(docs["bucket"].to_numpy()):
            chosen, sink = docs.take(part), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chosen.schema, options=options) as stream:
                stream.write_table(chosen)
            rows.append((bucket, "documents", sink.getvalue().to_pybytes(), None))
        return packed(rows).to_batches()

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) >= FILED_BYTES:
            yield from filed(pa.Table.from_batches(waiting))
            waiting = []
    if waiting:
        yield from filed(pa.Table.from_batches(waiting))


def documents_of(table: pa.Table) -> pa.Table:
    """The documents of one bucket."""
    return pa.concat_tables([pa.ipc.open_stream(docs.as_buffer()).read_all() for docs in table["items"]])


def bucket_count(docs: DataFrame) -> int:
    """As many buckets as the text fills, and one for each shuffle partition at least."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def packed(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    types = {"bucket": pa.int32(), "kind": pa.string(), "items": pa.binary(), "bytes": pa.binary()}
    return pa.table({name: pa.array(c, t) for c, (name, t) in zip(columns, types.items())})


def items_of(table: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    found = [restored(items, dtype) for k, items in zip(table["kind"].to_pylist(), table["items"].to_pylist()) if k == kind]
    return np.concatenate([np.zeros(0, dtype), *found])


def texts_of(table: pa.Table) -> dict[int, tuple[bytes, int]]:
    """Text and row by document; of rows that repeat an id, the one whose text sorts first."""
    texts = [text or b"" for text in table["text"].to_pylist()]
    rows = sorted(zip(table["_doc"].to_pylist(), texts, range(len(texts))), reverse=True)
    return {doc: (text, row) for doc, text, row in rows}


def remove_repeats(
    docs: DataFrame, length: int = 100, as_text: bool = False, buckets: int | None = None, crowd: int = 10_000
) -> DataFrame:
    """Replace ``text`` by ``kept``, the remaining bytes, and add ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``n_spans`` counts the maximal removed runs. With ``as_text``, ``kept`` is a string, and
    a character that a range cuts in half goes with it. A null text counts as empty. Rows
    that repeat a ``doc_id`` count as one document, the one whose text sorts first. Added
    columns replace columns with the same names. ``length`` is at least 40. ``buckets`` (default:
    :func:`bucket_count`, which reads the texts once) sets how finely texts and segments are
    dealt; a bucket must fit in a task's memory. Anchors with more than ``crowd`` different
    segments are compared by digests of their windows.
    """
    buckets = buckets or bucket_count(docs)

    def cut(table: pa.Table) -> pa.Table:
        """File the segments of a group of documents; mark those that repeat within the group."""
        texts = documents_of(table)
        found = [np.zeros(0, SEGMENT)]
        for doc, (text, _) in texts_of(texts).items():
            anchor, first, last = segments(text, length)
            item = np.zeros(len(first), SEGMENT)
            view, digest = memoryview(text), xxhash.xxh3_64_intdigest
            item["anchor"], item["doc"], item["start"], item["end"] = filed_anchors(anchor), doc, first, last
            item["home"] = texts["bucket"][0].as_py()
            item["digest"] = [digest(view[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
            found.append(item)
        items, earliest = earliest_only(np.concatenate(found))
        again = window_ranges(items[~earliest], length)
        return packed(dealt("segments", items[earliest], anchor_bucket(items[earliest], buckets)) + dealt("ranges", again, again["home"]))

    def compare(table: pa.Table) -> pa.Table:
        """Mark later copies of equal segments; ask for the text of unequal ones with one anchor."""
        items, earliest = earliest_only(items_of(table, "segments", SEGMENT))
        again = np.concatenate([window_ranges(items[~earliest], length), items_of(table, "ranges", RANGE)])
        items = items[earliest]
        same = items["anchor"][1:] == items["anchor"][:-1]
        shared = items[np.append(same, False) | np.append(False, same)] if len(items) else items
        _, anchor, members = np.unique(shared["anchor"], return_inverse=True, return_counts=True)
        crowded = members[anchor] > crowd
        asked = dealt("wanted", shared[~crowded], shared["home"][~crowded]) + dealt("crowded", shared[crowded], shared["home"][crowded])
        return packed(asked + dealt("ranges", again, again["home"]))

    def read(texts: pa.Table, table: pa.Table) -> pa.Table:
        """Cut the wanted segments, or digests of their windows, out of a group of documents."""
        items, crowded = items_of(table, "wanted", SEGMENT), items_of(table, "crowded", SEGMENT)
        text = texts_of(documents_of(texts)) if len(items) or len(crowded) else {}
        windows, again = repeated_digests(np.concatenate([np.zeros(0, WINDOW), *(digests(text[s["doc"]][0], s) for s in crowded)]), length)
        again = np.concatenate([again, items_of(table, "ranges", RANGE)])
        rows = dealt("ranges", again, again["home"]) + dealt("windows", windows, digest_bucket(windows, buckets))
        for bucket, part in by_bucket(anchor_bucket(items, buckets)):
            chosen = items[part]
            cuts = zip(chosen["doc"].tolist(), chosen["start"].tolist(), (chosen["end"] + length).tolist())
            joined = b"".join([text[doc][0][a:b] + CLOSE for doc, a, b in cuts])
            rows.append((bucket, "texts", compressed(chosen), compressed(np.frombuffer(joined, np.uint8))))
        return packed(rows)

    def digests(text: bytes, segment: np.void) -> np.ndarray:
        """All windows of one segment."""
        starts = range(segment["start"], segment["end"] + 1)
        found = np.zeros(len(starts), WINDOW)
        found["digest"] = [xxhash.xxh3_64_intdigest(text[i : i + length]) for i in starts]
        found["doc"], found["start"], found["home"] = segment["doc"], starts, segment["home"]
        return found

    def sort(table: pa.Table) -> pa.Table:
        """Sort the suffixes of segments that share anchors; compare digests of windows."""
        items = items_of(table, "texts", SEGMENT)
        text = b"".join(restored(b, np.dtype(np.uint8)).tobytes() for b in table["bytes"].to_pylist() if b)
        _, by_digest = repeated_digests(items_of(table, "windows", WINDOW), length)
        again = np.concatenate([repeated_by_anchor(text, items, length), by_digest, items_of(table, "ranges", RANGE)])
        return packed(dealt("ranges", again, again["home"]))

    def finish(texts: pa.Table, table: pa.Table) -> pa.Table:
        """Remove the marked ranges from a group of documents."""
        texts = documents_of(texts)
        drop = joined_ranges(items_of(table, "ranges", RANGE))
        kept, counts, rows = [], [], []
        for doc, (text, row) in texts_of(texts).items():
            a, b = np.searchsorted(drop["doc"], [doc, doc + 1])
            starts, ends = drop["start"][a:b].tolist(), drop["end"][a:b].tolist()
            left = b"".join([text[x:y] for x, y in zip([0, *ends], [*starts, len(text)])])
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
            counts.append((len(text), len(text) - len(left), len(starts)))
            rows.append(row)
        out = texts.select(others).take(rows).append_column("kept", pa.array(kept, pa.string() if as_text else pa.binary()))
        for name, values in zip(COUNTS, np.array(counts, np.int64).reshape(-1, len(COUNTS)).T):
            out = out.append_column(name, pa.array(values))
        return out

    others = [c for c in docs.columns if c not in ("text", "kept", *COUNTS)]
    doc = F.col("doc_id").cast("long")
    home = F.pmod(F.xxhash64(doc), F.lit(buckets)).cast("int")
    result = docs.select(*others).schema.add("kept", "string" if as_text else "binary")
    for name in COUNTS:
        result.add(name, "long")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def grouped(rows: DataFrame) -> GroupedData:
        """Rows by bucket, with enough partitions for one to hold few buckets."""
        return (rows.repartition(buckets, "bucket") if buckets > partitions else rows).groupBy("bucket")

    texts = docs.select(*others, F.col("text").cast("binary"), doc.alias("_doc"), home.alias("bucket"))
    texts = grouped(texts.mapInArrow(filed_documents, PACKED))
    # Every step hands on the ranges found so far, so that each step runs once.
    compared = grouped(texts.applyInArrow(cut, PACKED)).applyInArrow(compare, PACKED)
    wanted = texts.cogroup(grouped(compared)).applyInArrow(read, PACKED)
    ranges = grouped(wanted).applyInArrow(sort, PACKED)
    return texts.cogroup(grouped(ranges)).applyInArrow(finish, result)


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` without repeated passages; documents of which nothing is left go."""
    left = remove_repeats(docs, length, as_text=True).where("n_removed < n_bytes OR n_bytes = 0")
    left = left.withColumn("text", F.col("kept"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
