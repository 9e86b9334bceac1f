"""Sequences of warning signs that precede a loan's first default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import KEY
from loanlens.operators.windows import EVENT, LEVEL, M, assisted, deferred, modified, whole_history

SIGNS = ("DPD1", "DPD2", "MODIFIED", "DEFERRED", "ASSISTED")
BASE = len(SIGNS) + 1


def paths_to_default(featured: DataFrame, months: int = 12, longest: int = 4, least_share: float = 0.05) -> DataFrame:
    """Paths of up to ``longest`` signs that at least ``least_share`` of the defaulted loans follow.

    A loan follows a path if its signs occur in that order, each in a later month, within the
    ``months`` before the first default event; other signs may lie between. While a loan's
    months are read in order, each known path is extended by the month's signs. A path is
    held as one number with a digit per sign, so a loan's set of paths stays small.
    """
    first = F.min(F.when(F.col(EVENT) == 1, F.col(M))).over(whole_history())
    conditions = (F.col(LEVEL) == 1, F.col(LEVEL) == 2, modified(), deferred(), assisted())
    signs = F.array_compact(F.array(*[F.when(seen, F.lit(digit)) for digit, seen in enumerate(conditions, 1)]))
    before = featured.select(KEY, M, signs.alias("_signs"), first.alias("_first")).where(
        F.col(M).between(F.col("_first") - months, F.col("_first") - 1)
    )
    by_month = before.groupBy(KEY, M).agg(F.flatten(F.collect_list("_signs")).alias("_signs"))
    loans = by_month.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct(M, "_signs")))["_signs"].alias("_months"))

    def extend(paths, month):
        short = F.filter(paths, lambda path: path < BASE ** (longest - 1))
        longer = F.flatten(F.transform(short, lambda path: F.transform(month, lambda sign: path * BASE + sign)))
        return F.array_distinct(F.concat(paths, longer))

    followed = loans.select(F.explode(F.aggregate("_months", F.array(F.lit(0)), extend)).alias("_path"))
    counts = followed.groupBy("_path").agg(F.count("*").alias("LOANS"))
    # Every loan follows the empty path.
    total = counts.where("_path = 0").select("LOANS").scalar()
    digits = F.array(*[F.floor(F.col("_path") / BASE**place) % BASE for place in reversed(range(longest))])
    names = F.transform(F.filter(digits, lambda digit: digit > 0), lambda digit: F.element_at(F.array(*map(F.lit, SIGNS)), digit.cast("int")))
    shares = counts.select("_path", names.alias("PATH"), "LOANS", (F.col("LOANS") / total).alias("SHARE"))
    return shares.where((F.col("_path") > 0) & (F.col("SHARE") >= least_share)).drop("_path")
