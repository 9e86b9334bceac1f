"""How filters interact: what each removes after others, in every order.

Each filter is a table of the ids that fail it. A filter's removals behind a set of earlier
filters are its ids without theirs (left-anti joins); those that an earlier filter took are
redundant (left-semi joins). The joins run once per set of earlier filters, not per order,
and only over ids that fail something; documents that pass everything are just counted.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import written

CAPITALS, SYMBOLS = string.ascii_uppercase.encode(), b"#$%&*|"
COUNTS = "n_words long, n_distinct long, n_capitals long, n_symbols long, digest binary"


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``n_chars`` and what simple text filters need to know.

    Words are runs without white space; the digest identifies the text. Null texts and
    sources count as empty.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                words = text.split()
                signs = (len(text) - len(text.translate(None, marks)) for marks in (CAPITALS, SYMBOLS))
                found.append((len(words), len(set(words)), *signs, hashlib.sha256(text).digest()))
            columns = [pa.array(c) for c in zip(*found)] if found else [pa.array([], t) for t in [pa.int64()] * 4 + [pa.binary()]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["doc_id", "source", "n_chars", *COUNTS.split()[::2]])

    text = F.coalesce("text", F.lit(""))
    given = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), F.length(text).cast("long").alias("n_chars"),
        text.cast("binary").alias("text"),
    )
    return given.mapInArrow(rows, f"doc_id long, source string, n_chars long, {COUNTS}")


def repeated_texts(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``digest`` also belongs to a smaller ``doc_id``; a null id is the greatest."""
    firsts = texts.groupBy(F.col("digest").alias("_text")).agg(F.min("doc_id").alias("_first"))
    return texts.join(firsts, (F.col("digest") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left_anti")


def removals(failing: dict[str, DataFrame], key: str, about: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Ids that each filter removes behind every set of others, and ids that others took before.

    Both tables hold ``filter`` and ``behind`` (a number with a bit for each earlier filter)
    beside ``key`` and the columns ``about``. A taken id is listed for the first filter of the
    set, in the order of ``failing``, that it fails; the bits above that one are not set.
    """
    ids = {name: written(rows.select(key, *about), f"failing-{name}") for name, rows in failing.items()}
    columns = [F.lit(0).alias("behind"), key, *about]
    left = written(reduce(DataFrame.union, (rows.select(F.lit(name).alias("filter"), *columns) for name, rows in ids.items())), "removals")
    taken = []
    for place, (name, rows) in enumerate(ids.items()):
        others = left.where(F.col("filter") != name).withColumn("behind", F.col("behind") + (1 << place))
        taken.append(others.join(rows, key, "left_semi"))
        left = written(left.unionByName(others.join(rows, key, "left_anti")), "removals")
    return left, reduce(DataFrame.union, taken)


def order_steps(filters: Sequence[str]) -> list[tuple[str, int, str, int, bool]]:
    """What to add up for every step of every order: (order, step, filter, behind, taken)."""
    bit = {name: 1 << place for place, name in enumerate(filters)}
    steps = []
    for order in permutations(filters):
        for at, name in enumerate(order):
            earlier = sorted(bit[other] for other in order[:at])
            steps.append(("".join(order), at + 1, name, sum(earlier), False))
            steps += [("".join(order), at + 1, name, sum(earlier[: n + 1]), True) for n in range(at)]
    return steps


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame], part: str, losses: Sequence[str], key: str) -> DataFrame:
    """Effect of every filter at every step of every order, for each value of ``part``.

    ``docs`` has one row per document with a unique ``key``; ``failing`` maps a filter's name
    to its failing rows of ``docs``. Of the 0/1 columns ``losses`` the removed documents are
    summed up. Returned per ``filter_order`` and ``step``: ``kept`` after it, ``removed``,
    ``redundant`` (taken by an earlier filter), the sums of ``losses``, ``unique_fails`` (fails
    no other filter) and ``shapley`` (removals summed over all orders). Every part gets all
    rows, zeros included. The number of orders grows with the factorial of the filters: for
    more than six, audit groups of them. An empty table gives an empty result.
    """
    names = list(failing)
    left, taken = removals(failing, key, [part, *losses])
    sums = [F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in losses]]
    step = [part, "filter", "behind"]
    counted = left.groupBy(*step).agg(*sums).withColumn("taken", F.lit(False))
    counted = counted.union(taken.groupBy(*step).agg(*sums).withColumn("taken", F.lit(True))).withColumn("docs", F.lit(0))
    sets = [
        F.struct(F.lit(name).alias("filter"), F.lit(sum(1 << names.index(o) for o in others)).alias("behind"))
        for name in names
        for n in range(len(names))
        for others in combinations([o for o in names if o != name], n)
    ]
    zeros = docs.groupBy(part).agg(F.count("*").alias("docs")).select(part, F.explode(F.array(*sets)).alias("s"), "docs")
    zeros = zeros.select(part, "s.*", F.lit(0).alias("rows"), *[F.lit(0).alias(c) for c in losses], F.lit(False).alias("taken"), "docs")
    steps = docs.sparkSession.createDataFrame(order_steps(names), "filter_order string, step int, filter string, behind int, taken boolean")
    figures = written(counted.unionByName(zeros), "filter-counts").join(steps, ["filter", "behind", "taken"])

    here = lambda c: F.sum(F.when(~F.col("taken"), F.col(c)).otherwise(0))
    by_step = figures.groupBy(part, "filter_order", "step", "filter").agg(
        F.sum("docs").alias("docs"), here("rows").alias("removed"), F.sum(F.when(F.col("taken"), F.col("rows")).otherwise(0)).alias("redundant"),
        *[here(c).alias(c) for c in losses],
    )
    so_far = Window.partitionBy(part, "filter_order").orderBy("step")
    same = Window.partitionBy(part, "filter")
    return by_step.select(
        part, "filter_order", "step",
        (F.col("docs") - F.sum("removed").over(so_far)).alias("kept"),
        "removed", "redundant",
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(same).alias("unique_fails"),
        *losses,
        F.sum("removed").over(same).alias("shapley"),
    )
