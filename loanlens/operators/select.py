"""Projections, row filters and small table utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import (
    CLEAN_LOAN_COLUMNS,
    CLEAN_PANEL_COLUMNS,
    KEY,
    SOURCE_FILE,
    VINTAGE,
)
from loanlens.functions.months import month_index, parse_month
from loanlens.functions.text import vintage_from_source
from loanlens.operators.windows import M, to_date


def keep_columns(df: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """Keep the allowed columns that are present, in the frame's own order; a
    name listed twice is kept once."""
    allowed_set = set(allowed)
    return df.select(*[c for c in df.columns if c in allowed_set])


def keep_origination_columns(df: DataFrame) -> DataFrame:
    """The published loan table: file fields without the two dates, plus indicators."""
    return keep_columns(df, CLEAN_LOAN_COLUMNS)


def keep_performance_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The published panel columns (deferral flag included), plus ``extra``."""
    return keep_columns(df, [*CLEAN_PANEL_COLUMNS, *extra])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (duplicate names cannot be written to Parquet)."""
    seen, keep = set(), []
    for i, name in enumerate(df.columns):
        if name not in seen:
            seen.add(name)
            keep.append(i)
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return renamed.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def rows_missing(df: DataFrame, col: str, show: Sequence[str]) -> DataFrame:
    """Rows where ``col`` is null, projected on ``show``."""
    return df.where(F.col(col).isNull()).select(*show)


def cast_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mark codes as text so they are never treated as numbers."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def tag_vintage(df: DataFrame, label: str | None = None) -> DataFrame:
    """Add ``VINTAGE``: a given label, or the one in each row's source file name."""
    value = F.lit(label) if label is not None else vintage_from_source(SOURCE_FILE)
    return df.withColumn(VINTAGE, value)


def union_vintages(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack delivered files by column name; repeats are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def as_of(panel: DataFrame, month: str, period: str = "MONTHLY_REPORTING_PERIOD") -> DataFrame:
    """Only what is known at ``month`` (``YYYYMM``): rows dated on or before it."""
    return panel.where(month_index(period) <= month_index(parse_month(F.lit(month))))


def with_min_history(featured: DataFrame, months: int = 1) -> DataFrame:
    """Rows of loans with at least ``months`` rows up to and including the row
    (counted up to the row, never over the loan's whole life). Needs the month
    index of :func:`loanlens.operators.windows.with_time_columns`; apply after
    the window features so the filter never cuts a look-back frame."""
    if M not in featured.columns:
        raise ValueError("with_min_history needs the month index column; run with_time_columns first")
    history = featured.withColumn("_history", F.count(F.lit(1)).over(to_date()))
    return history.where(F.col("_history") >= months).drop("_history")


def drop_empty_columns(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Drop the candidate columns that hold no value at all (one aggregation row)."""
    present = [c for c in candidates if c in df.columns]
    if not present:
        return df
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in present]).first()
    return df.drop(*[c for c in present if counts[c] == 0])


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows matching ``predicate``, as a one-row frame."""
    return df.agg(F.count_if(predicate).cast("bigint").alias("ROWS"))


def count_loans(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Exact distinct loan keys (nulls excluded), optionally of matching rows."""
    rows = df if where is None else df.where(where)
    return rows.agg(F.count_distinct(KEY).cast("bigint").alias("LOANS"))


def columns_with_nulls(null_counts: DataFrame) -> DataFrame:
    """Restrict a null profile to the columns that have nulls."""
    return null_counts.where(F.col("NULLS") > 0)


def round_metrics(df: DataFrame, cols: Sequence[str], digits: int = 3) -> DataFrame:
    """Round report metrics half to even (0.0625 to 3 digits gives 0.062)."""
    return df.withColumns({c: F.bround(F.col(c), digits) for c in cols})


def order_panel(panel: DataFrame, period: str = "MONTHLY_REPORTING_PERIOD") -> DataFrame:
    """Loan, then month ascending, for export: range partitions (sampled
    boundaries split a very large loan across tasks) sorted within each
    partition, with no single global sort task."""
    return panel.repartitionByRange(KEY, period).sortWithinPartitions(KEY, period)
