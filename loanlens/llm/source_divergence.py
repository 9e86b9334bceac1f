"""How differently the sources of each language use words.

Identical texts of a language are collapsed before they are shuffled: a text travels once
per task that reads it, with the number of its copies in each source, and is split into
terms once. Term counts are added with these numbers as weights. Sources are then compared
on the terms that occur in either of them; all other terms have the same share within a
source, so their part of the distance is one product.
"""

from __future__ import annotations

import hashlib
import string
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import written

# Letters stay (A-Z in lower case), as does every byte of a character beyond ASCII.
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in string.ascii_letters else 32 for b in range(256))
COPIES_SCHEMA = "lang string, digest binary, source string, copies long, text binary"
TERMS_SCHEMA = "lang string, source string, term string, docs long, count long"
# Entries that a task holds before it passes them on.
HELD = 500_000
# Added to every count; shares are in billionths.
PRIOR, SCALE = 5, 1_000_000_000


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text at its first sight, later copies only as numbers per source."""
    seen: set[tuple[str, bytes]] = set()
    again: Counter = Counter()

    def numbers() -> pa.RecordBatch:
        rows = [(lang, digest, source, n, None) for (lang, digest, source), n in again.items()]
        return to_batch(rows, COPIES_SCHEMA)

    for batch in batches:
        rows = []
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            digest = hashlib.sha256(text).digest()
            if (lang, digest) in seen:
                again[lang, digest, source] += 1
            else:
                seen.add((lang, digest))
                rows.append((lang, digest, source, 1, text))
        yield to_batch(rows, COPIES_SCHEMA)
        if len(seen) + len(again) > HELD:
            yield numbers()
            seen.clear()
            again.clear()
    yield numbers()


def to_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms per language and source; rows arrive with equal texts side by side.

    Each source also gets a row with a null term, so that none is lost without terms.
    """
    docs: dict[tuple[str, str], Counter] = {}
    counts: dict[tuple[str, str], Counter] = {}

    def tables() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in docs.items():
            count = counts[lang, source]
            rows = [(lang, source, term.decode(), n, count[term]) for term, n in found.items()]
            yield to_batch([(lang, source, None, 0, 0), *rows], TERMS_SCHEMA)
        docs.clear()
        counts.clear()

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    held = 0
    for (lang, _), copies in groupby(rows, itemgetter(0, 1)):
        sources: Counter = Counter()
        text = None
        for _, _, source, n, given in copies:
            sources[source] += n
            text = given if text is None else text
        terms = text.translate(FOLD).split()
        distinct = set(terms)
        for source, n in sources.items():
            in_docs, count = docs.setdefault((lang, source), Counter()), counts.setdefault((lang, source), Counter())
            held -= len(in_docs)
            if n == 1:
                in_docs.update(distinct)
                count.update(terms)
            else:
                in_docs.update(dict.fromkeys(distinct, n))
                count.update({term: n * times for term, times in Counter(terms).items()})
            held += len(in_docs)
        if held > HELD:
            yield from tables()
            held = 0
    yield from tables()


def source_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` with the documents that hold it and its occurrences.

    Rows of one term lie together, also for what follows. Tasks have added up their own
    terms already, so nothing is lost by dealing rows before the groups are formed.
    """
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    copies = docs.select(empty("lang"), empty("source"), empty("text").cast("binary").alias("text")).mapInArrow(collapse, COPIES_SCHEMA)
    together = copies.repartition("lang", "digest").sortWithinPartitions("lang", "digest")
    counted = together.mapInArrow(count_terms, TERMS_SCHEMA)
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in billionths, rounded down, plus one; null without any term."""
    dividend = (count + PRIOR).cast("decimal(20,0)") * F.lit(SCALE)
    divisor = F.nullif(total + PRIOR * terms, F.lit(0)).cast("decimal(20,0)")
    return F.call_function("div", dividend, divisor) + 1


def pair_distances(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Distance of each two sources over one slice of a language's terms."""
    lang, part = (k.as_py() for k in key)
    names, base = groups["source"].to_pylist(), groups["base"].fill_null(0).to_numpy()
    at = terms["term"].combine_chunks().dictionary_encode()
    size, at = len(at.dictionary), at.indices.to_numpy()
    owner, values = pc.index_in(terms["source"], groups["source"].combine_chunks()).to_numpy(), terms["share"].to_numpy()
    own = [(at[owner == i], values[owner == i]) for i in range(len(names))]
    rows = []
    for i, (places, mine) in enumerate(own if size or part == 0 else []):
        full, has = np.full(size, base[i]), np.zeros(size, bool)
        full[places], has[places] = mine, True
        for j in range(i + 1, len(names)):
            others, theirs = own[j]
            common = has[others]
            distance = np.abs(full[others] - theirs).sum() + np.abs(mine - base[j]).sum()
            distance -= np.abs(full[others][common] - base[j]).sum()
            distance += (size - len(places) - len(others) + common.sum()) * abs(base[i] - base[j])
            rows.append((lang, names[i], names[j], int(distance)))
    return pa.Table.from_batches([to_batch(rows, "lang string, a string, b string, value long")])


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source.

    A language keeps the terms in at least ``least_docs`` of its documents. Returned are
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for part ``pair`` every
    other source with the sum of differences in share, for part ``term`` the ``top`` terms
    whose share in the source exceeds that in the language most. Null languages, sources
    and texts count as empty; an empty table gives an empty result.
    """
    term = Window.partitionBy("lang", "term")
    counted = written(
        source_terms(docs)
        .withColumns({
            "in_docs": F.sum("docs").over(term), "lang_count": F.sum("count").over(term),
            "first": (F.col("source") == F.min("source").over(term)).cast("long"),
        })
        .where((F.col("in_docs") >= least_docs) | F.col("term").isNull()),
        "source-terms",
    )
    kept = counted.where("term is not null")
    lang = Window.partitionBy("lang")
    sums = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.sum("first").alias("first"))
    groups = counted.where("term is null").select("lang", "source").join(sums, ["lang", "source"], "left").fillna(0, ["total", "first"])
    groups = groups.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("first").over(lang).alias("terms"))
    groups = written(groups.withColumn("base", share(F.lit(0), F.col("total"), F.col("terms"))), "source-totals")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term",
        share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("part"), "source", "term", "share")
    everywhere = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("part"), "source", "base")
    distances = (
        sliced.groupBy("lang", "part")
        .cogroup(everywhere.groupBy("lang", "part"))
        .applyInArrow(pair_distances, "lang string, a string, b string, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    pairs = distances.select("lang", sides.alias("s"), "value").select("lang", "s.source", F.lit("pair").alias("part"), "s.item", "value")
    typical = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    return pairs.select("*", rank).union(typical.select("*", rank).where(F.col("rank") <= top))
