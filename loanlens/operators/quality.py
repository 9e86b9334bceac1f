"""Data-quality rules. They report or flag rows and never change values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import KEY, REO_STATUS
from loanlens.functions.months import month_index


def check_keys(df: DataFrame, keys: Sequence[str], table_name: str, month: Column | None = None) -> DataFrame:
    """Keys held by more than one row, with the row count and the number of
    distinct full rows among them (identical repeats count once).

    Keys are counted first, on narrow rows; only rows of repeated keys are then
    compared in full. Both counts aggregate partially, so a very frequent key never
    gathers its rows in one task.
    """
    repeated = df.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
    same_key = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    per_row = df.join(repeated, same_key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS"))
    month_col = month if month is not None else F.lit(None).cast("string")
    return per_key.where(F.col("ROWS") > 1).select(
        F.lit(table_name).alias("TABLE_NAME"),
        F.col(KEY),
        month_col.alias("MONTH"),
        F.col("ROWS").cast("bigint"),
        F.col("DISTINCT_ROWS").cast("bigint"),
    )


def check_maturity(loans: DataFrame, offset: int = -1) -> DataFrame:
    """Loans whose maturity month differs from first payment plus ``term + offset``
    months. ``offset=-1`` reads maturity as the last payment month."""
    first = F.col("FIRST_PAYMENT_DATE")
    term = F.col("ORIGINAL_LOAN_TERM")
    maturity = F.col("MATURITY_DATE")
    expected = F.add_months(first, term + F.lit(offset))
    checked = loans.where(first.isNotNull() & term.isNotNull() & maturity.isNotNull()).withColumn("EXPECTED_MATURITY", expected)
    return checked.where(F.col("EXPECTED_MATURITY") != maturity).select(
        KEY,
        "FIRST_PAYMENT_DATE",
        "ORIGINAL_LOAN_TERM",
        "MATURITY_DATE",
        "EXPECTED_MATURITY",
        (month_index(maturity) - month_index("EXPECTED_MATURITY")).cast("int").alias("GAP_MONTHS"),
    )


def check_mi_ltv(loans: DataFrame, threshold: int = 80) -> DataFrame:
    """Insurance rule: LTV above 80 needs insurance; 80 or below expects none."""
    ltv, mi = F.col("LTV"), F.col("MI_PERCENTAGE")
    rule = (
        F.when((ltv > threshold) & (mi.isNull() | (mi == 0)), "HIGH_LTV_NO_MI")
        .when((ltv <= threshold) & (mi > 0), "LOW_LTV_WITH_MI")
    )
    return loans.withColumn("RULE", rule).where(F.col("RULE").isNotNull()).select(KEY, "LTV", "MI_PERCENTAGE", "RULE")


def flag_second_lien(loans: DataFrame) -> DataFrame:
    """``SECOND_LIEN`` 1 when combined LTV exceeds LTV, 0 when not, null when unknown."""
    return loans.select(KEY, "LTV", "OCLTV", (F.col("OCLTV") > F.col("LTV")).cast("int").alias("SECOND_LIEN"))


def incoherent_ltv(loans: DataFrame) -> DataFrame:
    """Rows whose combined LTV is below their LTV (nulls never match)."""
    return loans.where(F.col("OCLTV") < F.col("LTV"))


def check_zero_balance(panel: DataFrame) -> DataFrame:
    """Rows where the exit code and the exit date disagree."""
    code = F.trim(F.col("ZERO_BALANCE_CODE"))
    has_code = code.isNotNull() & (code != "00")
    has_date = F.col("ZERO_BALANCE_EFFECTIVE_DATE").isNotNull()
    problem = F.when(has_code & ~has_date, "CODE_WITHOUT_DATE").when(~has_code & has_date, "DATE_WITHOUT_CODE")
    return panel.withColumn("PROBLEM", problem).where(F.col("PROBLEM").isNotNull()).select(
        KEY,
        F.col("MONTHLY_REPORTING_PERIOD").cast("string"),
        F.col("ZERO_BALANCE_CODE").cast("string"),
        F.col("ZERO_BALANCE_EFFECTIVE_DATE").cast("string"),
        "PROBLEM",
    )


def flag_underwriting(loans: DataFrame, min_score: int = 620, dti_limit: int = 45, dti_exception: int = 50) -> DataFrame:
    """Bands against usual limits: score below 620; DTI above 45 (exception up to 50)."""
    score, dti = F.col("CREDIT_SCORE"), F.col("DTI")
    score_band = F.when(score < min_score, "BELOW_620").when(score >= min_score, "OK")
    dti_band = F.when(dti <= dti_limit, "OK").when(dti <= dti_exception, "EXCEPTION").when(dti > dti_exception, "ABOVE_50")
    return loans.select(KEY, "CREDIT_SCORE", "DTI", score_band.alias("SCORE_BAND"), dti_band.alias("DTI_BAND"))


def domain_rule(value: Column, missing_code, allowed, low, high, whole_or_reo: bool = False) -> Column | None:
    """True when a present value breaks its field's rule; None when nothing is checked.

    Sentinels are allowed; text compares after trimming; the range applies to
    numeric values only.
    """
    text = F.trim(value.cast("string"))
    ok_missing = F.lit(False)
    if missing_code is not None:
        ok_missing = text == missing_code
        try:
            ok_missing = ok_missing | F.coalesce(text.try_cast("double") == float(missing_code), F.lit(False))
        except ValueError:
            pass
    bad = None
    if allowed is not None:
        bad = ~(text.isin(*allowed) | ok_missing)
    if low is not None or high is not None:
        num = text.try_cast("double")
        out = F.lit(False)
        if low is not None:
            out = out | (num < low)
        if high is not None:
            out = out | (num > high)
        out = F.coalesce(out & ~ok_missing, F.lit(False))
        bad = out if bad is None else (bad | out)
    if whole_or_reo:
        reo = ~(text.rlike(r"^[0-9]+$") | (text == REO_STATUS))
        bad = reo if bad is None else (bad | reo)
    return bad


def check_domains(df: DataFrame, rules: Sequence[tuple], file_kind: str) -> DataFrame:
    """Checked and breaking value counts, with the smallest breaking value, for
    each field with a rule. ``rules`` holds ``(field, missing_code, allowed, low,
    high, whole_or_reo)`` tuples, one per catalogued field (schema-sized)."""
    aggs, fields = [], []
    for field, missing_code, allowed, low, high, whole_or_reo in rules:
        if field not in df.columns:
            continue
        bad = domain_rule(F.col(field), missing_code, allowed, low, high, whole_or_reo)
        if bad is None:
            continue
        v = F.col(field)
        is_num = dict(df.dtypes)[field] not in ("string",)
        breaking = F.when(v.isNotNull() & bad, v)
        example = F.min(breaking).cast("string")
        aggs += [
            F.count(v).alias(f"{field}__CHECKED"),
            F.count_if(v.isNotNull() & bad).alias(f"{field}__VIOLATIONS"),
            (example if is_num else F.min(breaking.cast("string"))).alias(f"{field}__EXAMPLE"),
        ]
        fields.append(field)
    wide = df.agg(*aggs)
    records = F.array(
        *[
            F.struct(
                F.lit(file_kind).alias("FILE_KIND"),
                F.lit(f).alias("FIELD_NAME"),
                F.col(f"{f}__CHECKED").cast("bigint").alias("CHECKED"),
                F.col(f"{f}__VIOLATIONS").cast("bigint").alias("VIOLATIONS"),
                F.col(f"{f}__EXAMPLE").alias("EXAMPLE"),
            )
            for f in fields
        ]
    )
    return wide.select(F.explode(records).alias("r")).select("r.*")


def same_rows(expected: DataFrame, got: DataFrame) -> bool:
    """Whether two tables hold the same rows as multisets (repeats count, nulls
    equal nulls). ``got`` is cast to ``expected``'s column types first.

    Each row gives a 128-bit fingerprint, and the tables' row counts and sums of
    fingerprints are compared, so no row is moved. Different rows give equal sums
    with a chance of about 1 in 2**128.
    """
    got = got.select(*[F.col(f.name).cast(f.dataType) for f in expected.schema.fields])
    # The hash passes over nulls, so where they lie is hashed as well.
    parts = [*expected.columns, *[F.col(c).isNull() for c in expected.columns]]
    halves = [F.xxhash64(F.lit(half), *parts).cast("decimal(20,0)") for half in (1, 2)]
    totals = [F.count("*"), *[F.sum(half) for half in halves]]
    return expected.agg(*totals).first() == got.agg(*totals).first()
