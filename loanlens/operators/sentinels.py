"""Missing-value codes: turn the release's sentinel codes into SQL null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import (
    ESTIMATED_LTV_SENTINEL,
    ORIGINATION_CATEGORICAL_SENTINELS,
    ORIGINATION_NUMERIC_SENTINELS,
)


def null_numeric_sentinels(df: DataFrame, codes: Mapping[str, int] = ORIGINATION_NUMERIC_SENTINELS) -> DataFrame:
    """Replace numeric missing-value codes with null; other values, including
    out-of-range ones, are unchanged. Columns absent from ``df`` are skipped."""
    present = {c: code for c, code in codes.items() if c in df.columns}
    return df.withColumns({c: F.when(F.col(c) != code, F.col(c)) for c, code in present.items()})


def null_estimated_ltv_sentinel(df: DataFrame, column: str = "ESTIMATED_LTV") -> DataFrame:
    """The panel's estimated LTV uses 999 for "not available"."""
    return null_numeric_sentinels(df, {column: ESTIMATED_LTV_SENTINEL})


def null_categorical_sentinels(
    df: DataFrame, codes: Mapping[str, str] = ORIGINATION_CATEGORICAL_SENTINELS
) -> DataFrame:
    """Replace text missing-value codes with null, comparing after trimming.

    Letter-coded fields load as text, so the codes are matched as text ('9',
    '99'); other values pass unchanged, case and content included.
    """
    present = {c: code for c, code in codes.items() if c in df.columns}
    return df.withColumns(
        {c: F.when(F.trim(F.col(c)) == code, F.lit(None).cast("string")).otherwise(F.col(c)) for c, code in present.items()}
    )
