"""A stored panel holding one current row per loan and reporting month.

Two Parquet tables lie under one folder. ``panel`` has a partition per reporting month with
the current rows. ``deliveries`` has a partition per applied batch with the rows as they
came; it is the record of what was applied, and a month can always be rebuilt from it.

A load first rewrites the months that its new batches touch, then adds these batches to
``deliveries``. Both steps overwrite whole partitions and give the same result when
repeated, so a load that was stopped at any point is simply started again. The current row
is the greatest by delivery time and then by the columns in table order, which depends
neither on how deliveries are split into batches nor on their order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.catalog import DELIVERED_AT, KEY, PERIOD
from loanlens.operators.dedupe import latest_per_key

BATCH = "BATCH"
BATCH_FORMATS = {"year": "yyyy", "month": "yyyy-MM"}


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per (loan, month text): the greatest delivery time, then the
    greater columns in table order."""
    return latest_per_key(rows, [KEY, PERIOD], [DELIVERED_AT])


def write_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of ``column`` that ``rows`` holds; others stay. Each task writes
    few partitions, and adaptive execution splits a very large one over several."""
    out = rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy(column).parquet(path)


class StoredPanel:
    """Current rows and applied batches under ``root``; ``schema`` is that of delivered rows."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.panel_path, self.deliveries_path = f"{root}/panel", f"{root}/deliveries"
        self.schema = schema

    def _stored(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path).select(*schema.names)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The current rows (none before the first load), columns in table order."""
        return self._stored(self.panel_path, self.schema)

    def deliveries(self) -> DataFrame:
        """Rows of all applied batches, with their ``BATCH``."""
        return self._stored(self.deliveries_path, T.StructType([*self.schema.fields, T.StructField(BATCH, T.StringType())]))

    def update_months(self, rows: DataFrame) -> list[str]:
        """Rewrite the months that ``rows`` touch; returns them. Their list is as long as the calendar."""
        months = [r[0] for r in rows.select(PERIOD).distinct().collect()]
        known = self.deliveries().where(F.col(PERIOD).isin(months)).select(*self.schema.names)
        write_partitions(latest_rows(known.unionByName(rows.select(*self.schema.names))), self.panel_path, PERIOD)
        return months

    def record(self, batches: DataFrame) -> None:
        """Store delivered rows under their ``BATCH``, which marks the batches as applied."""
        write_partitions(batches.select(*self.schema.names, BATCH), self.deliveries_path, BATCH)

    def apply(self, batches: DataFrame) -> None:
        """Merge delivered rows with a ``BATCH`` column, all batches in one pass."""
        self.update_months(batches)
        self.record(batches)


def with_batch(deliveries: DataFrame, unit: str = "year") -> DataFrame:
    """Add the ``BATCH`` of each row: the ``year`` or ``month`` of its delivery."""
    return deliveries.withColumn(BATCH, F.date_format(DELIVERED_AT, BATCH_FORMATS[unit]))


def load_new_batches(store: StoredPanel, deliveries: DataFrame, unit: str = "year") -> StoredPanel:
    """Apply the batches of ``deliveries`` that ``store`` does not hold yet."""
    applied = [r[0] for r in store.deliveries().select(BATCH).distinct().collect()]
    batches = with_batch(deliveries, unit)
    new = batches.where(~F.col(BATCH).isin(applied)) if applied else batches
    if not new.isEmpty():
        store.apply(new)
    return store
