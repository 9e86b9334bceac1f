"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the whole corpus by its weight, but never more than
``max_epochs`` times its own size. A source's target is met with complete epochs
of all its documents first; the rest is drawn by Efraimidis-Spirakis sampling:
each document gets an exponential key divided by its quality weight, and documents
are taken in key order until their sizes add up to the rest.

Keys come from a hash of the document, so reruns agree. No source is sorted as a
whole: keys fall into ranges, sizes are summed per range, and only the range in
which the rest runs out is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of letters and spaces in the text."""
    clutter = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(clutter / F.greatest(F.length(text), F.lit(1)), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn. Targets add up
    to the sum of all sizes; what a source cannot take is shared among the others by
    weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.lit(float(max_epochs)) * F.col("source_size")
    everything = Window.partitionBy()
    # In order of limit per weight, the sources that reach their limit come first.
    before = Window.orderBy("_full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    rest_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    open_level = F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))
    return (
        sizes.withColumns({"_weight": weight, "_limit": limit})
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", rest / rest_weight)
        .withColumn("_level", F.min(open_level).over(everything)["_level"])
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 17,
    key_ranges: int = 4096,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``size`` defaults to the
    number of words and ``quality`` (positive) to :func:`prose_weight`. ``copies`` is
    how often the mix takes the document; 0 leaves it out. Each source's taken size
    differs from its target by half a document at most. Documents without words have
    size 0, which changes no total. Rows that repeat both ``doc_id`` and ``text``
    share a key and are taken or left together. Null sources form a source of their
    own. Columns with the names of added ones are replaced; an empty table stays empty.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    key = -F.log(uniform) / (prose_weight(F.col("text")) if quality is None else quality)
    keyed = docs.withColumns({"size": word_count(F.col("text")) if size is None else size, "_key": key})
    keyed = keyed.withColumn("_range", F.floor(F.col("_key") / (1 + F.col("_key")) * key_ranges).cast("int"))
    narrow = written(keyed.groupBy("source", "_range", "_key").agg(F.sum("size").alias("size")), "mix-keys")
    ranges = narrow.groupBy("source", "_range").agg(F.sum("size").alias("size"))
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    targets = targets.withColumn("_epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    targets = written(targets.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")), "mix-targets")
    same = F.col("source").eqNullSafe(F.col("_source"))
    aims = targets.select(F.col("source").alias("_source"), "_rest")

    upto = Window.partitionBy("source").orderBy("_range")
    last = (
        ranges.withColumn("_end", F.sum("size").over(upto))
        .join(aims, same)
        .where((F.col("_end") > F.col("_rest")) & (F.col("_end") - F.col("size") <= F.col("_rest")))
        .groupBy("source")
        .agg(F.min(F.struct("_range", (F.col("_rest") - F.col("_end") + F.col("size")).alias("_room"))).alias("_last"))
        .select(F.col("source").alias("_source"), F.col("_last._range").alias("_last_range"), "_last._room")
    )
    before = F.sum("size").over(Window.partitionBy("source").orderBy("_key")) - F.col("size")
    cuts = (
        narrow.join(last, same & (F.col("_range") == F.col("_last_range")))
        .withColumn("_taken", before + F.col("size") / 2 <= F.col("_room"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("_taken"), F.col("_key"))).alias("_cut"), F.first("_last_range").alias("_last_range"))
        .select(F.col("source").alias("_cut_source"), "_cut", "_last_range")
    )
    plan = written(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left").select(
            F.col("source").alias("_source"), "source_size", "target", "_epochs", "_rest", "_last_range", "_cut"
        ),
        "mix-plan",
    )
    drawn = (F.col("_range") < F.col("_last_range")) | ((F.col("_range") == F.col("_last_range")) & (F.col("_key") <= F.col("_cut")))
    drawn = (F.col("_rest") > 0) & F.coalesce(drawn, F.lit(False))
    return (
        keyed.join(plan, same)
        .withColumn("copies", F.col("_epochs") + drawn.cast("int"))
        .select(*docs.columns, *added)
    )


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as ``copies`` says."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy")
