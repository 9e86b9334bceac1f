"""Data-quality check jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.catalog import KEY, ORIGINATION_FIELDS, PERIOD, SOURCE_FILE, VINTAGE
from loanlens.functions.months import parse_month
from loanlens.functions.text import vintage_from_source
from loanlens.jobs import tables
from loanlens.operators import quality
from loanlens.operators.sentinels import null_numeric_sentinels
from loanlens.sources.typed import cast_fields


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_fields(tables.origination(spark, tables_dir), ORIGINATION_FIELDS).withColumn(
        VINTAGE, vintage_from_source(SOURCE_FILE)
    )


def domain_rules(catalog: DataFrame, file_kind: str) -> list[tuple]:
    """Rules of one file kind from the field catalogue (one row per field, so the
    collected list is bounded by the schema's width)."""
    rows = (
        catalog.where(F.col("FILE_KIND") == file_kind)
        .select("FIELD_NAME", "POSITION", "MISSING_CODE", "ALLOWED_CODES", "MIN_VALUE", "MAX_VALUE")
        .distinct()
        .orderBy("POSITION")
        .collect()
    )
    rules = {}
    for r in rows:
        whole_or_reo = file_kind == "performance" and r.FIELD_NAME == "CURRENT_LOAN_DELINQUENCY_STATUS"
        rules[r.FIELD_NAME] = (r.FIELD_NAME, r.MISSING_CODE, r.ALLOWED_CODES, r.MIN_VALUE, r.MAX_VALUE, whole_or_reo)
    return list(rules.values())


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside each catalogued field's allowed codes or range."""
    catalog = tables.field_catalog(spark, tables_dir)
    loans = quality.check_domains(tables.origination(spark, tables_dir), domain_rules(catalog, "origination"), "origination")
    panel = quality.check_domains(tables.performance(spark, tables_dir), domain_rules(catalog, "performance"), "performance")
    return loans.unionByName(panel)


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan keys repeated in the loan table and loan-months repeated in the panel."""
    loans = quality.check_keys(tables.origination(spark, tables_dir), [KEY], "origination")
    panel = quality.check_keys(tables.performance(spark, tables_dir), [KEY, PERIOD], "performance", F.col(PERIOD))
    return loans.unionByName(panel)


def check_maturity(spark: SparkSession, tables_dir: str, offset: int = -1) -> DataFrame:
    """Loans whose maturity disagrees with first payment plus term."""
    loans = _loans(spark, tables_dir).withColumns(
        {"FIRST_PAYMENT_DATE": parse_month("FIRST_PAYMENT_DATE"), "MATURITY_DATE": parse_month("MATURITY_DATE")}
    )
    return quality.check_maturity(loans, offset)


def check_mi_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans breaking the insurance rule."""
    loans = null_numeric_sentinels(_loans(spark, tables_dir), {"LTV": 999, "MI_PERCENTAGE": 999})
    return quality.check_mi_ltv(loans)


def flag_second_lien(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose combined LTV exceeds LTV."""
    loans = null_numeric_sentinels(_loans(spark, tables_dir), {"LTV": 999, "OCLTV": 999})
    return quality.flag_second_lien(loans)


def check_zero_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows whose exit code and exit date disagree."""
    return quality.check_zero_balance(tables.performance(spark, tables_dir))


def flag_underwriting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and DTI bands against usual underwriting limits."""
    loans = null_numeric_sentinels(_loans(spark, tables_dir), {"CREDIT_SCORE": 9999, "DTI": 999})
    return quality.flag_underwriting(loans)
