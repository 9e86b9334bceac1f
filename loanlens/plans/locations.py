"""Default rates of a loan's state, metropolitan area and postal code as features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.catalog import KEY

STATE, MSA, POSTAL = ("STATE",), ("STATE", "MSA"), ("STATE", "POSTAL_CODE")
COUNTS = ("LOANS", "DEFAULTS")


def _known_outcomes(outcomes: DataFrame, asked: DataFrame, area: tuple[str, ...], name: str) -> DataFrame:
    """Outcomes of each ``area`` known by each month asked for. Both sides hold one row per area
    and month, so that a very large area stays as small as any other."""
    questions = asked.select(*area, "_month").distinct().select("*", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS], F.lit(True).alias("_asked"))
    months = outcomes.select(*area, "_month", *COUNTS, F.lit(False).alias("_asked")).unionByName(questions)
    months = months.groupBy(*area, "_month").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("_asked").alias("_asked"))
    so_far = Window.partitionBy(*area).orderBy("_month")
    counts = [F.sum(c).over(so_far).alias(f"_{name}_{c}") for c in COUNTS]
    return months.select(*area, "_month", *counts, "_asked").where("_asked").drop("_asked")


def encode_locations(loans: DataFrame, label: str, horizon: int = 24, weight: float = 100.0) -> DataFrame:
    """Default rates of each loan's areas, from other loans whose outcome was known before it began.

    ``loans`` carries ``_start`` (index of the first month of its vintage), ``_first`` (its
    first reported month) and ``label``, which is known ``horizon`` months after ``_first``. A
    rate is drawn to the rate of the wider area as if ``weight`` further loans had defaulted at
    that rate: the state to all loans, the two smaller areas to the state. Missing area codes
    form an area of their own. Without any earlier outcome the three rates are null.
    """
    known = F.when(F.col(label).isNotNull(), F.col("_first") + horizon)
    outcomes = loans.where(known.isNotNull()).groupBy("STATE", "MSA", "POSTAL_CODE", known.alias("_month")).agg(
        F.count("*").alias("LOANS"), F.sum(F.col(label).cast("bigint")).alias("DEFAULTS")
    )
    asked = loans.where(F.col("_start").isNotNull()).select("STATE", "MSA", "POSTAL_CODE", F.col("_start").alias("_month")).distinct()
    # Repeated keys can put a loan's first report years before its vintage; its own outcome never counts.
    own = F.coalesce(known <= F.col("_start"), F.lit(False))
    placed = loans.withColumn("_month", F.col("_start")).withColumns(
        {"_own_LOANS": own.cast("int"), "_own_DEFAULTS": F.when(own, F.col(label)).otherwise(0)}
    )
    for name, area in (("all", ()), ("state", STATE), ("msa", MSA), ("postal", POSTAL)):
        counts = _known_outcomes(outcomes, asked, area, name).withColumnsRenamed({c: f"_a_{c}" for c in (*area, "_month")})
        same = F.lit(True)
        for c in (*area, "_month"):
            same = same & placed[c].eqNullSafe(counts[f"_a_{c}"])
        placed = placed.join(counts, same, "left").drop(*[f"_a_{c}" for c in (*area, "_month")])

    def count(name: str, which: str):
        return F.col(f"_{name}_{which}") - F.col(f"_own_{which}")

    def rate(name: str, wider):
        return (count(name, "DEFAULTS") + weight * wider) / (count(name, "LOANS") + weight)

    overall = count("all", "DEFAULTS") / F.nullif(count("all", "LOANS"), F.lit(0))
    rated = placed.withColumn("STATE_RATE", rate("state", overall))
    return rated.select(KEY, "STATE_RATE", rate("msa", F.col("STATE_RATE")).alias("MSA_RATE"), rate("postal", F.col("STATE_RATE")).alias("POSTAL_RATE"))
