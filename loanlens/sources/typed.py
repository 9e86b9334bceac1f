"""Typed loading of delivered loan and performance records.

Delivered records arrive either as headerless pipe files (every field text) or
as Parquet tables with the raw encodings. Both go through one ``select`` that
trims text, turns empty text into null, reads ``YYYYMM`` months as dates, casts
numbers and tags each row with its vintage. Sentinel codes are kept: cleaning
decides what they mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.catalog import (
    DELIVERED_AT,
    ORIGINATION_FIELDS,
    PERFORMANCE_FIELDS,
    SOURCE_FILE,
    VINTAGE,
)
from loanlens.functions.months import parse_month
from loanlens.functions.text import clean_text, vintage_from_source


def _typed(df: DataFrame, name: str, target: T.DataType) -> Column:
    source = df.schema[name].dataType
    c = F.col(name)
    if isinstance(target, T.DateType):
        return parse_month(c.cast("string")).alias(name)
    if isinstance(target, T.StringType):
        return clean_text(c.cast("string")).alias(name)
    if isinstance(source, T.StringType):
        text = clean_text(c)
        if isinstance(target, T.IntegerType):
            # Whole numbers written as "2.0" still load as 2.
            return F.coalesce(text.try_cast(target), text.try_cast("double").try_cast(target)).alias(name)
        return text.try_cast(target).alias(name)
    return c.cast(target).alias(name)


def _load(df: DataFrame, fields, keep: Sequence[str]) -> DataFrame:
    cols = [_typed(df, name, dtype) for name, dtype in fields if name in df.columns]
    if SOURCE_FILE in df.columns:
        cols.append(vintage_from_source(SOURCE_FILE).alias(VINTAGE))
    cols.append(F.col(DELIVERED_AT).cast("timestamp").alias(DELIVERED_AT))
    return df.select(*cols, *keep)


def load_origination(delivered: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed loan records: the 32 fields, ``VINTAGE`` and ``DELIVERED_AT``.

    One row per delivered row; repeats are kept and sentinels stay as they are.
    Further columns named in ``keep`` are passed on.
    """
    return _load(delivered, ORIGINATION_FIELDS, keep)


def load_performance(delivered: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed loan-month records: the 32 fields, ``VINTAGE`` and ``DELIVERED_AT``.

    Status, exit code, sale proceeds and flags stay text so that tokens such as
    ``RA`` and ``U`` survive; estimated LTV keeps its 999 code.
    """
    return _load(delivered, PERFORMANCE_FIELDS, keep)


def cast_fields(df: DataFrame, fields) -> DataFrame:
    """Cast numeric fields to their typed Spark type and leave text as delivered.

    Months stay ``YYYYMM`` text. Used by cleaning steps that keep text values
    exactly as delivered (trimming only where a rule compares them).
    """
    out = {}
    for name, target in fields:
        if name not in df.columns or isinstance(target, (T.StringType, T.DateType)):
            continue
        if isinstance(df.schema[name].dataType, T.StringType):
            out[name] = _typed(df, name, target)
        else:
            out[name] = F.col(name).cast(target)
    return df.withColumns(out)
