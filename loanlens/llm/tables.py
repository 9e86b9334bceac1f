"""Written stages and distributed row numbers shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import output_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and return it read back.

    The written table cuts the lineage: what follows survives lost executors
    without repeating the work above it, and repeated reads see the same rows.
    """
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_slice(slices: int) -> Column:
    """A number from 0 to ``slices - 1`` that deals equal rows apart.

    Store it with :func:`written` before use, so that it stays with its row.
    """
    return F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int")


def number_rows(df: DataFrame, groups: Sequence[str], slice_by: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: each row's number in its group, from 0 without gaps.

    A group is numbered slice by slice (``slice_by``, then ``order``), so that a
    group holding much of the table is sorted by as many tasks as it has slices.
    ``df`` must be a written table, and its group and slice columns without nulls.
    """
    keys = [*groups, slice_by]
    earlier = Window.partitionBy(*groups).orderBy(slice_by).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_nth", F.row_number().over(inside) - 1)
        .join(starts, keys)
        .withColumn(name, F.col("_start") + F.col("_nth"))
        .drop("_start", "_nth")
    )
