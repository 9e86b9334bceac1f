"""Readers of the delivered tables used by every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.files import read_table


def origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_origination")


def performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_performance")


def field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "field_catalog")


def exit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zero_balance_codes")
