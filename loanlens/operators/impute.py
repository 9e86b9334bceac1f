"""Filling and encoding: constant fills, cross-fills, medians, modes, rare pooling.

Fitted values (medians, modes, counts) are aggregated with map-side partial
aggregation and attached by a join on the (small) result. Spark broadcasts that
result when its measured size is under the broadcast threshold and falls back to
a shuffle join otherwise; one-row results are scalar subqueries. Every
imputer takes an optional ``fit_on`` frame so values can be fitted on training
rows only and applied to all rows. Observed values are never changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import ORIGINATION_FLAGS
from loanlens.functions.text import clean_text, is_blank


def fill_flags(df: DataFrame, cols: Sequence[str] = ORIGINATION_FLAGS, value: str = "N") -> DataFrame:
    """Null or blank yes/no flags become ``value`` ('N'); present values pass."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.when(is_blank(c), F.lit(value)).otherwise(F.col(c)) for c in present})


def fill_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Null ``col`` becomes a constant (e.g. one borrower when the count is missing)."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def fill_borrower_count(df: DataFrame) -> DataFrame:
    """A missing number of borrowers is taken to be one."""
    return fill_constant(df, "NUMBER_OF_BORROWERS", 1)


def cross_fill_ltv(df: DataFrame, ltv: str = "LTV", ocltv: str = "OCLTV") -> DataFrame:
    """Null combined LTV takes LTV; then null LTV takes the (filled) combined LTV."""
    filled_ocltv = F.coalesce(F.col(ocltv), F.col(ltv))
    return df.withColumn(ocltv, filled_ocltv).withColumn(ltv, F.coalesce(F.col(ltv), F.col(ocltv)))


def add_missing_indicators(df: DataFrame, cols: Sequence[str] = ("CREDIT_SCORE", "DTI")) -> DataFrame:
    """``IS_MISSING_<col>`` is 1 where the value is null (run after sentinels, before imputation)."""
    return df.withColumns({f"IS_MISSING_{c}": F.col(c).isNull().cast("int") for c in cols})


def _join_fitted(df: DataFrame, fitted: DataFrame, by: Sequence[str]) -> DataFrame:
    renamed = fitted.select(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)], *[c for c in fitted.columns if c not in by])
    cond = [F.col(b).eqNullSafe(F.col(f"_by{i}")) for i, b in enumerate(by)]
    return df.join(renamed, on=cond, how="left").drop(*[f"_by{i}" for i in range(len(by))])


def impute_group_median(
    df: DataFrame,
    cols: Sequence[str] = ("CREDIT_SCORE", "DTI"),
    by: Sequence[str] = ("VINTAGE", "PROPERTY_TYPE"),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the exact median of the row's segment; columns become double.

    A null segment value forms its own segment. A segment without values (or
    absent from ``fit_on``) leaves nulls. The median is the middle value, or the
    mean of the two middle ones.
    """
    fit = df if fit_on is None else fit_on
    medians = fit.groupBy(*by).agg(*[F.median(F.col(c).cast("double")).alias(f"_median_{c}") for c in cols])
    joined = _join_fitted(df, medians, by)
    out = joined.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}")) for c in cols})
    return out.drop(*[f"_median_{c}" for c in cols])


def fill_rural_msa(df: DataFrame, col: str = "MSA", value: str = "RURAL") -> DataFrame:
    """Loans outside a metropolitan area (null or blank MSA) get ``RURAL``; other
    codes stay text with their leading zeros."""
    return df.withColumn(col, F.coalesce(clean_text(col), F.lit(value)))


def impute_mi_by_ltv(
    df: DataFrame,
    mi: str = "MI_PERCENTAGE",
    ltv: str = "LTV",
    threshold: float = 80,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Missing insurance: 0 at LTV <= 80; above 80, the median insurance of all
    fitted loans above 80, zeros included. A null LTV leaves it null."""
    fit = df if fit_on is None else fit_on
    median = fit.agg(F.median(F.when(F.col(ltv) > threshold, F.col(mi).cast("double")))).scalar()
    value = F.col(mi).cast("double")
    filled = (
        F.when(value.isNotNull(), value)
        .when(F.col(ltv) <= threshold, F.lit(0.0))
        .when(F.col(ltv) > threshold, median)
    )
    return df.withColumn(mi, filled)


def impute_median_mode(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Fill numeric nulls with the column median and text nulls with the most
    frequent value (ties go to the smallest value in binary order).

    Modes are counted with a distributed ``groupBy`` over (column, value), so a
    key-like text column never builds one in-memory frequency map.

    A median between two whole numbers is rounded down in an integer column.
    """
    fit = df if fit_on is None else fit_on
    # All medians come from one aggregation and all modes from another, each a
    # single struct-valued scalar subquery: computed once, read field by field,
    # with no join against the data.
    fills = {}
    if numeric:
        medians = fit.agg(
            F.struct(*[F.median(F.col(c).cast("double")).alias(c) for c in numeric])
        ).scalar()
        fills.update({c: medians.getField(c) for c in numeric})
    if categorical:
        stacked = fit.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in categorical])
            ).alias("kv")
        ).select("kv.name", "kv.value")
        counts = stacked.where(F.col("value").isNotNull()).groupBy("name", "value").count()
        best = counts.groupBy("name").agg(F.min(F.struct((-F.col("count")).alias("rank"), F.col("value"))).alias("top"))
        modes = best.agg(
            F.struct(*[F.max(F.when(F.col("name") == c, F.col("top.value"))).alias(c) for c in categorical])
        ).scalar()
        fills.update({c: modes.getField(c) for c in categorical})
    if not fills:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), value.cast(df.schema[c].dataType)) for c, value in fills.items()})


def group_rare_categories(
    df: DataFrame,
    cols: Sequence[str] = ("SELLER_NAME", "SERVICER_NAME"),
    min_count: int = 100,
    other: str = "OTHER",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Values with fewer than ``min_count`` rows become ``other``; null stays null.

    Values are compared exactly (case and white space matter). Counts are taken
    with partial aggregation, so a value held by a third of the rows costs one
    row per map task.
    """
    fit = df if fit_on is None else fit_on
    out = df
    for c in cols:
        counts = fit.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        counts = counts.select(F.col(c).alias("_value"), "_n")
        out = out.join(counts, F.col(c) == F.col("_value"), "left")
        out = out.withColumn(
            c, F.when(F.col(c).isNull(), F.col(c)).when(F.coalesce(F.col("_n"), F.lit(0)) < min_count, F.lit(other)).otherwise(F.col(c))
        ).drop("_value", "_n")
    return out


def encode_categories(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """One 0/1 column ``<COLUMN>_<LEVEL>`` per listed level; null gives 0."""
    return df.withColumns(
        {f"{c}_{lv}": F.when(F.col(c) == lv, 1).otherwise(0) for c, lvls in levels.items() for lv in lvls}
    )


# Levels one-hot encoded for the loan table's categorical fields.
LOAN_CATEGORY_LEVELS = {
    "OCCUPANCY_STATUS": ("P", "S", "I"),
    "CHANNEL": ("R", "B", "C", "T"),
    "LOAN_PURPOSE": ("P", "C", "N"),
    "PROPERTY_TYPE": ("SF", "PU", "CO", "MH", "CP"),
    "PRODUCT_TYPE": ("ARM",),
}
