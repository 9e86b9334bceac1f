"""Profiling: null counts and rates, descriptive statistics, value sets, schema
information and per-vintage summaries.

Per-column statistics are computed in one aggregation pass over all columns (a
single wide row per group, partially aggregated on the map side) and then turned
into one row per column by exploding an array of structs. No profile collects
data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _long_form(wide: DataFrame, ids: Sequence[str], cols: Sequence[str], stats: dict[str, T.DataType], name_col: str = "COLUMN_NAME") -> DataFrame:
    """Turn ``<col>__<stat>`` columns of ``wide`` into one row per (ids, column)."""
    records = F.array(
        *[
            F.struct(
                F.lit(c).alias(name_col),
                *[F.col(f"`{c}__{s}`").cast(t).alias(s) for s, t in stats.items()],
            )
            for c in cols
        ]
    )
    return wide.select(*ids, F.explode(records).alias("_r")).select(*ids, "_r.*")


def null_profile(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows, null count and null rate of every column; only null counts as missing."""
    cols = list(cols or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__NULLS") for c in cols],
    )
    longf = _long_form(wide, ["_rows"], cols, {"NULLS": T.LongType()})
    return longf.select(
        F.lit(table_name).alias("TABLE_NAME"),
        "COLUMN_NAME",
        F.col("_rows").cast("bigint").alias("ROWS"),
        "NULLS",
        F.try_divide(F.col("NULLS"), F.col("_rows")).alias("NULL_RATE"),
    )


def null_rates_by(
    df: DataFrame,
    by: Column,
    by_name: str,
    cols: Sequence[str],
    digits: int = 3,
    missing: dict[str, Column] | None = None,
) -> DataFrame:
    """Null rate of each column per group, rounded half-to-even to ``digits``.

    ``missing`` optionally gives a column's own "is missing" test (e.g. a
    sentinel that counts as missing).
    """
    missing = missing or {}
    grouped = df.groupBy(by.alias(by_name)).agg(
        *[F.avg(missing.get(c, F.col(c).isNull()).cast("int")).alias(f"{c}__NULL_RATE") for c in cols]
    )
    longf = _long_form(grouped, [by_name], cols, {"NULL_RATE": T.DoubleType()})
    return longf.withColumn("NULL_RATE", F.bround("NULL_RATE", digits))


DESCRIBE_STATS = {
    "COUNT": T.LongType(),
    "MEAN": T.DoubleType(),
    "STDDEV": T.DoubleType(),
    "MIN": T.DoubleType(),
    "P25": T.DoubleType(),
    "P50": T.DoubleType(),
    "P75": T.DoubleType(),
    "MAX": T.DoubleType(),
}


def _describe_aggs(c: str) -> list[Column]:
    v = F.col(c).cast("double")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.count(v).alias(f"{c}__COUNT"),
        F.avg(v).alias(f"{c}__MEAN"),
        F.stddev_samp(v).alias(f"{c}__STDDEV"),
        F.min(v).alias(f"{c}__MIN"),
        q.alias(f"{c}__Q"),
        F.max(v).alias(f"{c}__MAX"),
    ]


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max
    of each column; statistics over no values are null."""
    wide = df.agg(*[a for c in cols for a in _describe_aggs(c)])
    wide = wide.withColumns(
        {f"{c}__P{p}": F.col(f"{c}__Q")[i] for c in cols for i, p in enumerate((25, 50, 75))}
    )
    return _long_form(wide, [], cols, DESCRIBE_STATS)


def distinct_values(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Every distinct value (null included) of each column with its row count."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("VALUE")) for c in cols])).alias("kv")
    ).select("kv.*")
    counted = pairs.groupBy("COLUMN_NAME", "VALUE").agg(F.count(F.lit(1)).alias("ROWS"))
    return counted.select(F.lit(table_name).alias("TABLE_NAME"), "COLUMN_NAME", "VALUE", "ROWS")


def table_info(df: DataFrame, table_name: str) -> DataFrame:
    """Position, name, stored type and non-null count of each column, and row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"{f.name}__NON_NULL") for f in fields])
    records = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("POSITION"),
                F.lit(f.name).alias("COLUMN_NAME"),
                F.lit(f.dataType.simpleString()).alias("DATA_TYPE"),
                F.col(f"`{f.name}__NON_NULL`").cast("bigint").alias("NON_NULL"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.col("_rows"), F.explode(records).alias("r")).select(
        F.lit(table_name).alias("TABLE_NAME"),
        "r.POSITION",
        "r.COLUMN_NAME",
        "r.DATA_TYPE",
        "r.NON_NULL",
        F.col("_rows").cast("bigint").alias("ROWS"),
    )


def vintage_summary(df: DataFrame, table_name: str, vintage: Column, key: str, month: Column) -> DataFrame:
    """Rows, distinct keys and first and last month per vintage."""
    return df.groupBy(vintage.alias("VINTAGE")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ROWS"),
        F.count_distinct(key).cast("bigint").alias("LOANS"),
        F.min(month).alias("FIRST_MONTH"),
        F.max(month).alias("LAST_MONTH"),
    ).select(F.lit(table_name).alias("TABLE_NAME"), "*")


def screen_features(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Per group: coverage, distinct values, mean and sample deviation (numeric
    columns only) of each column.

    Distinct values are counted from narrow (group, column, value) rows, which
    combine before the shuffle; the other figures are one plain aggregation.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        v = F.col(c)
        aggs.append(F.count(v).alias(f"{c}__N"))
        if c in numeric:
            aggs += [F.avg(v.cast("double")).alias(f"{c}__MEAN"), F.stddev_samp(v.cast("double")).alias(f"{c}__STDDEV")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"{c}__MEAN"), F.lit(None).cast("double").alias(f"{c}__STDDEV")]
    wide = df.groupBy(by).agg(*aggs)
    longf = _long_form(
        wide, [by, "_rows"], cols, {"N": T.LongType(), "MEAN": T.DoubleType(), "STDDEV": T.DoubleType()}
    )
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_value")) for c in cols]))
    distinct = (
        df.select(F.col(by).alias("_by"), values.alias("v")).select("_by", "v.*").distinct()
        .groupBy("_by", "_column").agg(F.count("_value").alias("DISTINCT"))
    )
    same = F.col(by).eqNullSafe(F.col("_by")) & (F.col("COLUMN_NAME") == F.col("_column"))
    return longf.join(distinct, same).select(
        by, "COLUMN_NAME", (F.col("N") / F.col("_rows")).alias("COVERAGE"), "DISTINCT", "MEAN", "STDDEV"
    )


def approx_quantiles(df: DataFrame, by: str, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error about 1/accuracy) per group."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__COUNT"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__Q"),
        ]
    wide = df.groupBy(by).agg(*aggs).withColumns(
        {f"{c}__P{p}": F.col(f"{c}__Q")[i] for c in cols for i, p in enumerate((25, 50, 75))}
    )
    return _long_form(
        wide, [by], cols, {"COUNT": T.LongType(), "P25": T.DoubleType(), "P50": T.DoubleType(), "P75": T.DoubleType()}
    )
