"""Every delivered version of each loan-month, and the panel as known at any moment.

Restatements replace a loan-month in the current panel. Models and reports that must not
know the future need what was known at the time, so here each version keeps the span of
time in which it was the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.catalog import DELIVERED_AT, KEY, PERIOD, SOURCE_FILE
from loanlens.operators.dedupe import latest_per_key

VERSION, VALID_FROM, VALID_TO = "VERSION", "VALID_FROM", "VALID_TO"


def row_history(deliveries: DataFrame) -> DataFrame:
    """One row per loan, month text and version, with ``VALID_FROM`` and ``VALID_TO``.

    Of a loan-month's rows in one delivery the one that the panel cut would choose counts.
    A delivery that repeats the values before it starts no version. Rows are first reduced
    to one per loan-month and delivery, so a window holds as many rows as there were
    deliveries of that month, however often a key is repeated in them.
    """
    delivered = latest_per_key(deliveries, [KEY, PERIOD, DELIVERED_AT], ["CURRENT_ACTUAL_UPB"])
    values = [c for c in deliveries.columns if c not in (KEY, PERIOD, SOURCE_FILE, DELIVERED_AT)]
    versions = Window.partitionBy(KEY, PERIOD).orderBy(DELIVERED_AT)
    content = F.struct(*values)
    restated = F.lag(F.lit(True)).over(versions).isNull() | ~content.eqNullSafe(F.lag(content).over(versions))
    return delivered.withColumn("_new", restated).where("_new").select(
        KEY,
        PERIOD,
        F.row_number().over(versions).alias(VERSION),
        F.col(DELIVERED_AT).alias(VALID_FROM),
        F.lead(DELIVERED_AT).over(versions).alias(VALID_TO),
        *values,
    )


def as_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The panel as it was known at ``moment``: one version per loan-month delivered by then."""
    valid = (F.col(VALID_FROM) <= moment) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > moment))
    return history.where(valid)
