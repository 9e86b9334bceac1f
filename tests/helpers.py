"""Builders of small delivered tables for tests: every field of the delivered
layout is present, unspecified fields are null. All values are made up for the
tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from loanlens.catalog import ORIGINATION_FIELDS, PERFORMANCE_FIELDS

# Raw (delivered) types: months and codes are text, money and rates double.
_RAW = {T.DateType: T.StringType()}


def raw_schema(fields) -> T.StructType:
    out = []
    for name, dtype in fields:
        raw = _RAW.get(type(dtype), dtype)
        if name == "ORIGINAL_UPB":
            raw = T.LongType()
        out.append(T.StructField(name, raw, True))
    out.append(T.StructField("SOURCE_FILE", T.StringType(), True))
    out.append(T.StructField("DELIVERED_AT", T.TimestampType(), True))
    return T.StructType(out)


PANEL_SCHEMA = raw_schema(PERFORMANCE_FIELDS)
LOAN_SCHEMA = raw_schema(ORIGINATION_FIELDS)
DELIVERED = dt.datetime(2021, 1, 1, 12, 0, 0)


def rows_of(schema: T.StructType, records: list[dict]) -> list[tuple]:
    return [tuple(r.get(f.name) for f in schema.fields) for r in records]


def panel(spark, records: list[dict]):
    """Delivered panel rows; defaults: vintage file 2019Q1, one delivery time."""
    filled = []
    for r in records:
        r = {"SOURCE_FILE": "historical_data_time_2019Q1.txt", "DELIVERED_AT": DELIVERED, **r}
        filled.append(r)
    return spark.createDataFrame(rows_of(PANEL_SCHEMA, filled), PANEL_SCHEMA)


def loans(spark, records: list[dict]):
    """Delivered loan rows; defaults: vintage file 2019Q1, one delivery time."""
    filled = []
    for r in records:
        r = {"SOURCE_FILE": "historical_data_2019Q1.txt", "DELIVERED_AT": DELIVERED, **r}
        filled.append(r)
    return spark.createDataFrame(rows_of(LOAN_SCHEMA, filled), LOAN_SCHEMA)


def months(start: str, count: int) -> list[str]:
    y, m = int(start[:4]), int(start[4:])
    out = []
    for _ in range(count):
        out.append(f"{y:04d}{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out
