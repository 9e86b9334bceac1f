"""Loan-table pipelines: stage-one cleaning, finalisation and the model dataset.

Each pipeline is a chain of ``DataFrame.transform`` steps. Outputs keep two
lineage columns at the end, ``VINTAGE`` and ``DELIVERED_AT``, which later steps
use (segment medians, choosing one record per loan); :data:`CLEAN_LOAN_COLUMNS`
selects the published table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.catalog import (
    CLEAN_LOAN_COLUMNS,
    DELIVERED_AT,
    ORIGINATION_DATASET_COLUMNS,
    ORIGINATION_FIELDS,
    ORIGINATION_FLAGS,
    SOURCE_FILE,
    VINTAGE,
)
from loanlens.functions.text import vintage_from_source
from loanlens.operators.dedupe import one_row_per_loan
from loanlens.operators.impute import (
    add_missing_indicators,
    cross_fill_ltv,
    fill_borrower_count,
    fill_flags,
    fill_rural_msa,
    impute_group_median,
    impute_mi_by_ltv,
)
from loanlens.operators.sentinels import null_categorical_sentinels, null_numeric_sentinels
from loanlens.sources.typed import cast_fields

LINEAGE = (VINTAGE, DELIVERED_AT)


def prepare_loans(delivered: DataFrame) -> DataFrame:
    """Delivered loan rows with numbers cast, sentinels nulled and the vintage tagged.

    Text keeps its delivered form; only the comparisons trim it.
    """
    return (
        cast_fields(delivered, ORIGINATION_FIELDS)
        .withColumn(VINTAGE, vintage_from_source(SOURCE_FILE))
        .transform(null_numeric_sentinels)
        .transform(null_categorical_sentinels)
    )


def clean_origination(delivered: DataFrame, fit_filter: Column | None = None) -> DataFrame:
    """Stage-one loan table: sentinels nulled, flags filled, LTVs cross-filled,
    one borrower assumed when missing, missing indicators set, and score and DTI
    filled with the median of their vintage and property-type segment.

    One row per delivered row; repeats count in the medians. ``fit_filter``
    restricts the rows the medians are fitted on (e.g. training vintages).
    """
    df = (
        prepare_loans(delivered)
        .transform(fill_flags, ORIGINATION_FLAGS)
        .transform(cross_fill_ltv)
        .transform(fill_borrower_count)
        .transform(add_missing_indicators)
    )
    fit_on = df.where(fit_filter) if fit_filter is not None else None
    df = impute_group_median(df, ("CREDIT_SCORE", "DTI"), (VINTAGE, "PROPERTY_TYPE"), fit_on=fit_on)
    df = df.withColumn("MI_PERCENTAGE", F.col("MI_PERCENTAGE").cast("double"))
    return df.select(*CLEAN_LOAN_COLUMNS, *LINEAGE)


def harmonize_types(df: DataFrame) -> DataFrame:
    """Text fields never hold the text ``'nan'``: missing text is null."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) != "nan", F.col(c)) for c in strings})


def finalize_origination(repaired: DataFrame, fit_filter: Column | None = None) -> DataFrame:
    """Final loan table from the repaired one: rural MSA filled and insurance
    imputed (0 at LTV <= 80, the median above 80 taken over the rows that remain).
    """
    df = repaired.transform(fill_rural_msa)
    fit_on = df.where(fit_filter) if fit_filter is not None else None
    df = impute_mi_by_ltv(df, fit_on=fit_on)
    return harmonize_types(df).select(*repaired.columns)


def origination_dataset(final_loans: DataFrame) -> DataFrame:
    """One row per loan with the features known when the loan was granted.

    Identical repeated records count once; a key with differing records keeps its
    latest delivery. The prior-loan id and insurance cancellation are left out,
    since they are only known after the decision.
    """
    return one_row_per_loan(final_loans).select(*ORIGINATION_DATASET_COLUMNS)
