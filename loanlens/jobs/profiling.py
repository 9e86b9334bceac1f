"""Profiling jobs: summaries, null profiles, statistics, value sets and schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.catalog import (
    CLEAN_LOAN_COLUMNS,
    DELIVERED_AT,
    KEY,
    ORIGINATION_CODES,
    ORIGINATION_FIELDS,
    ORIGINATION_NUMERIC,
    PERFORMANCE_CODES,
    PERFORMANCE_COLUMNS,
    PERIOD,
    SOURCE_FILE,
    VINTAGE,
)
from loanlens.functions.months import parse_month
from loanlens.functions.text import id_year, vintage_from_source
from loanlens.jobs import tables
from loanlens.operators import profile
from loanlens.operators.sentinels import null_numeric_sentinels
from loanlens.plans import origination as loan_plan
from loanlens.sources.typed import cast_fields


def _loans_nulled(spark: SparkSession, tables_dir: str) -> DataFrame:
    loans = cast_fields(tables.origination(spark, tables_dir), ORIGINATION_FIELDS)
    return null_numeric_sentinels(loans).withColumn(VINTAGE, vintage_from_source(SOURCE_FILE))


def vintage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct loans and first and last month per vintage of each table."""
    loans = tables.origination(spark, tables_dir)
    panel = tables.performance(spark, tables_dir)
    return profile.vintage_summary(
        loans, "origination", vintage_from_source(SOURCE_FILE), KEY, parse_month("FIRST_PAYMENT_DATE")
    ).unionByName(
        profile.vintage_summary(panel, "performance", vintage_from_source(SOURCE_FILE), KEY, parse_month(PERIOD))
    )


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and rate of every column of both delivered tables."""
    return profile.null_profile(tables.origination(spark, tables_dir), "origination").unionByName(
        profile.null_profile(tables.performance(spark, tables_dir), "performance")
    )


def null_rates_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rate of each panel field per vintage; estimated LTV 999 counts as missing."""
    panel = tables.performance(spark, tables_dir)
    ltv = F.col("ESTIMATED_LTV")
    return profile.null_rates_by(
        panel,
        vintage_from_source(SOURCE_FILE),
        VINTAGE,
        PERFORMANCE_COLUMNS,
        missing={"ESTIMATED_LTV": ltv.isNull() | (ltv == 999)},
    )


def null_rates_by_id_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rate of each panel field by the origination year in the loan key."""
    panel = tables.performance(spark, tables_dir)
    return profile.null_rates_by(panel, id_year(KEY), "ID_YEAR", PERFORMANCE_COLUMNS)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric loan fields after sentinels are nulled."""
    return profile.describe_numeric(_loans_nulled(spark, tables_dir), ORIGINATION_NUMERIC)


def describe_ltv_without_mi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTV distribution of loans whose insurance percentage is missing."""
    loans = cast_fields(tables.origination(spark, tables_dir), ORIGINATION_FIELDS)
    no_mi = loans.where(F.col("MI_PERCENTAGE").isNull() | (F.col("MI_PERCENTAGE") == 999))
    stats = profile.describe_numeric(null_numeric_sentinels(no_mi, {"LTV": 999}), ["LTV"])
    return stats.drop("COLUMN_NAME")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values, null included, of every code column with their counts."""
    return profile.distinct_values(tables.origination(spark, tables_dir), ORIGINATION_CODES, "origination").unionByName(
        profile.distinct_values(tables.performance(spark, tables_dir), PERFORMANCE_CODES, "performance")
    )


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema, non-null counts and row count of each delivered table."""
    out = None
    for name, reader in (
        ("loan_origination", tables.origination),
        ("loan_performance", tables.performance),
        ("field_catalog", tables.field_catalog),
        ("zero_balance_codes", tables.exit_codes),
    ):
        info = profile.table_info(reader(spark, tables_dir), name)
        out = info if out is None else out.unionByName(info)
    return out


def incoherent_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose combined LTV is below their LTV."""
    loans = _loans_nulled(spark, tables_dir)
    return loans.where(F.col("OCLTV") < F.col("LTV")).select(KEY, "LTV", "OCLTV", VINTAGE)


def screen_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage: coverage, distinct values, mean and spread of each loan feature."""
    clean = loan_plan.clean_origination(tables.origination(spark, tables_dir))
    cols = [c for c in CLEAN_LOAN_COLUMNS if c != KEY]
    return profile.screen_features(clean, VINTAGE, cols)


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-decision and outcome panel columns, their non-null counts, and whether
    they are entirely empty (and so dropped).

    The candidate list comes from the field catalogue, which has one row per file
    field, so collecting it is bounded by the width of the schema.
    """
    catalog = tables.field_catalog(spark, tables_dir)
    names = [
        r.FIELD_NAME
        for r in catalog.where((F.col("FILE_KIND") == "performance") & F.col("ROLE").isin("outcome", "post_decision"))
        .select("FIELD_NAME", "POSITION")
        .distinct()
        .orderBy("POSITION")
        .collect()
    ]
    panel = tables.performance(spark, tables_dir)
    names = [n for n in names if n in panel.columns]
    counts = panel.agg(*[F.count(F.col(n)).alias(n) for n in names])
    records = F.array(*[F.struct(F.lit(n).alias("COLUMN_NAME"), F.col(n).cast("bigint").alias("NON_NULL")) for n in names])
    return counts.select(F.explode(records).alias("r")).select("r.*", (F.col("r.NON_NULL") == 0).alias("DROPPED"))


def approx_quantiles_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of balance, score and DTI per vintage."""
    loans = _loans_nulled(spark, tables_dir)
    return profile.approx_quantiles(loans, VINTAGE, ["ORIGINAL_UPB", "CREDIT_SCORE", "DTI"])


def approx_active_loans_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct loans reported per month (HyperLogLog, 1% target error)."""
    panel = tables.performance(spark, tables_dir)
    return panel.groupBy(parse_month(PERIOD).alias(PERIOD)).agg(
        F.approx_count_distinct(KEY, 0.01).cast("bigint").alias("LOANS")
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` panel rows in a stable order (a distributed top-n, no full sort)."""
    panel = tables.performance(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in (KEY, PERIOD, DELIVERED_AT, "CURRENT_ACTUAL_UPB")]
    return panel.orderBy(*order).limit(n).select(
        KEY, PERIOD, DELIVERED_AT, "CURRENT_ACTUAL_UPB", "CURRENT_LOAN_DELINQUENCY_STATUS"
    )
