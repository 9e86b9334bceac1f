"""File sources and sinks: delivered tables, raw pipe files, CSV stages, Parquet.

Every writer returns the table read back from what it wrote, so a job that
writes a stage continues from the files rather than recomputing its lineage,
and survives the loss of executors that held intermediate results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.catalog import (
    DELIVERED_AT,
    KEY,
    ORIGINATION_COLUMNS,
    PERFORMANCE_COLUMNS,
    SOURCE_FILE,
)
from loanlens.functions.text import is_blank
from loanlens.session import table_path

CSV_ROWS_PER_FILE = 500_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


LINE = "LINE"
LOADABLE = "LOADABLE"


def _delivered_file() -> Column:
    """Name of the delivered file a line comes from. A file split into parts is a folder
    (or a partition folder ``<column>=<name>``) with the file's name."""
    path = F.col("_metadata.file_path")
    folder, file = F.substring_index(F.substring_index(path, "/", -2), "/", 1), F.substring_index(path, "/", -1)
    names = [F.substring_index(F.url_decode(part), "=", -1) for part in (folder, file)]
    # Taking the path's ends costs a tenth of a search in the whole path, which every line repeats.
    return F.coalesce(*[F.when(name.like("_%.txt"), name) for name in names], "_metadata.file_name")


def read_pipe_lines(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every line of headerless pipe-delimited files: its fields as text, ``SOURCE_FILE``,
    ``DELIVERED_AT`` (the file's modification time), its whole text (``LINE``) and whether it
    can be loaded (``LOADABLE``): it has one value per column and a loan key.

    Quotes have no meaning in these files, and a line ends at a line feed."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    # In a step of its own, a line is split once and not anew for every field.
    split = lines.select(
        F.split("value", r"\|", -1).alias("_fields"),
        _delivered_file().alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(DELIVERED_AT),
        F.col("value").alias(LINE),
    )
    parsed = split.select(
        *[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(columns)],
        SOURCE_FILE,
        DELIVERED_AT,
        LINE,
        (F.size("_fields") == len(columns)).alias(LOADABLE),
    )
    return parsed.withColumn(LOADABLE, F.col(LOADABLE) & ~is_blank(KEY))


def read_origination_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Loadable lines of raw loan files as text fields plus ingestion columns.

    Feed the result to :func:`loanlens.sources.typed.load_origination`.
    """
    return read_pipe_lines(spark, paths, ORIGINATION_COLUMNS).where(LOADABLE).drop(LINE, LOADABLE)


def read_performance_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Loadable lines of raw performance files, as :func:`read_origination_files`."""
    return read_pipe_lines(spark, paths, PERFORMANCE_COLUMNS).where(LOADABLE).drop(LINE, LOADABLE)


def _plain_text(df: DataFrame, name: str) -> Column:
    """The value as text, numbers without an exponent, null as nothing."""
    text = F.col(name).cast("string")
    if isinstance(df.schema[name].dataType, T.DoubleType):
        text = F.when(text.contains("E"), F.col(name).try_cast("decimal(38,12)").cast("string")).otherwise(text)
    return F.coalesce(text, F.lit(""))


def write_pipe_files(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write records in the delivered layout, without header or quotes: one folder under
    ``path`` for each ``SOURCE_FILE``."""
    line = F.concat_ws("|", *[_plain_text(df, c) for c in columns])
    rows = df.select(line.alias("value"), SOURCE_FILE).hint("rebalance", SOURCE_FILE)
    rows.write.mode("overwrite").partitionBy(SOURCE_FILE).text(path)


def write_stage_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a comma CSV stage with a header and no row index; read it back with the
    written schema so codes keep their leading zeros and nulls stay null.

    Text may hold line breaks, so a file is read by one task; files stay small."""
    schema = df.schema
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .option("header", "true")
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return read_stage_csv(df.sparkSession, path, schema)


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a comma CSV stage file with a header against a declared schema.

    A leading row-index column (``Unnamed: 0`` or an empty name) written by other
    tools is dropped.
    """
    header = spark.read.option("header", "true").option("multiLine", "true").csv(path).columns
    index_cols = [c for c in header if c in ("", "_c0", "Unnamed: 0")]
    fields = [T.StructField(c, T.StringType(), True) for c in index_cols] + list(schema.fields)
    # An unquoted empty field is null; a quoted "" is the empty string. The
    # reader reports unquoted empties as its null marker, so the marker must
    # differ from the empty string for the two to stay apart.
    df = (
        spark.read.schema(T.StructType(fields))
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false" if not index_cols else "true")
        .option("multiLine", "true")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return df.drop(*index_cols) if index_cols else df


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
) -> DataFrame:
    """Write a Parquet table, optionally partitioned and sorted within files.

    A partitioned write is first rebalanced on the partition columns: rows of a
    folder go to the same tasks, so each task writes one or two folders' files
    instead of one file per folder, and adaptive execution splits a very large
    folder into several tasks of the advisory size. Unlike range partitioning,
    this needs no sampling pass, so the plan feeding the write runs once. With
    ``sort_within`` every file also comes out sorted. The table is read back with
    the written schema and column order.
    """
    schema = df.schema
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_parquet(df.sparkSession, path, schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, columns come back in that order and
    partition values keep their declared (text) type."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
