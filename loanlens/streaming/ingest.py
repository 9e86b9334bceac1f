"""Streaming ingestion of performance deliveries.

Delivered Parquet files landing in a folder are read as a stream. Each micro-batch is
applied to a :class:`StoredPanel` (one current row per loan and month, latest delivery
winning), and optionally the loan counts by month and status are recomputed for the months
that it touched.

Late rows are applied like any others: there is no watermark, because a restatement can
arrive at any time and must never be dropped. The state is the stored panel, so it grows in
files rather than in executor memory. The stream's checkpoint records which files were
processed; a micro-batch that is repeated after a stop gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlens.catalog import PERIOD
from loanlens.functions.months import parse_month
from loanlens.plans.upsert import BATCH, StoredPanel, write_partitions

STREAM_COLUMNS = (
    "LOAN_SEQUENCE_NUMBER",
    "MONTHLY_REPORTING_PERIOD",
    "CURRENT_ACTUAL_UPB",
    "CURRENT_LOAN_DELINQUENCY_STATUS",
    "ZERO_BALANCE_CODE",
    "DELIVERED_AT",
)


def status_counts(current: DataFrame) -> DataFrame:
    """Loans and balance per delivered month text and trimmed status."""
    return current.groupBy(PERIOD, F.trim(F.col("CURRENT_LOAN_DELINQUENCY_STATUS")).alias("STATUS")).agg(
        F.count(F.lit(1)).cast("bigint").alias("LOANS"),
        F.coalesce(F.sum("CURRENT_ACTUAL_UPB"), F.lit(0.0)).cast("double").alias("UPB"),
    )


def read_status_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Final counts by reporting month (as a date) and status."""
    schema = "STATUS string, LOANS bigint, UPB double, MONTHLY_REPORTING_PERIOD string"
    counts = spark.read.schema(schema).parquet(counts_path)
    return counts.groupBy(parse_month(PERIOD).alias(PERIOD), "STATUS").agg(
        F.sum("LOANS").cast("bigint").alias("LOANS"), F.sum("UPB").cast("double").alias("UPB")
    )


def panel_ingest(store: StoredPanel, counts_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: apply the batch, and refresh the counts of the months it touched."""

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        months = store.update_months(batch)
        if counts_path is not None:
            write_partitions(status_counts(store.read().where(F.col(PERIOD).isin(months))), counts_path, PERIOD)
        store.record(batch.withColumn(BATCH, F.lit(f"stream-{epoch_id}")))

    return ingest


def start_panel_ingest(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    store_root: str,
    checkpoint_dir: str,
    counts_path: str | None = None,
    columns=STREAM_COLUMNS,
    files_per_batch: int = 1,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; with ``available_now`` it processes
    every file present and stops.

    A micro-batch takes ``files_per_batch`` files, or, when ``bytes_per_batch``
    is given (a byte count), files up to about that size, which keeps the
    batch size steady when deliveries arrive as many files of varying size.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir).select(*columns)
    stored = T.StructType([schema[c] for c in columns])
    handler = panel_ingest(StoredPanel(spark, store_root, stored), counts_path)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_panel(spark: SparkSession, store_root: str, schema: T.StructType, columns=STREAM_COLUMNS) -> DataFrame:
    """The current rows held by a stream's store."""
    return StoredPanel(spark, store_root, T.StructType([schema[c] for c in columns])).read()
