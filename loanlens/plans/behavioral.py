"""The behavioural modelling table: one row per loan-month with trailing
delinquency features, amortisation measures, interactions and the forward
12-month default label.

Plan shape: the delivered panel is cut to one row per loan and month (a partial
aggregation that pre-combines even a very large loan before its shuffle), the
loan record is attached by one equi-join on the key, and every window feature is
computed in one ``select`` over the join's key partitioning, so the windows add
no further exchange. Row filters (as-of month, minimum history) come after the
windows so they never cut look-back frames or the label's future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import KEY, ORIGINATION_FIELDS, PERIOD, VINTAGE
from loanlens.functions.amortization import scheduled_upb, upb_ratio
from loanlens.functions.codes import is_reo
from loanlens.functions.months import month_index, months_between_dates, parse_month
from loanlens.operators.dedupe import cut_panel, one_row_per_loan
from loanlens.operators.sentinels import null_estimated_ltv_sentinel
from loanlens.operators.windows import (
    EVENT,
    LEVEL,
    M,
    behavioral_columns,
    label_columns,
    whole_history,
    with_time_columns,
)
from loanlens.sources.typed import cast_fields, load_performance

AMORTIZATION_LOAN_FIELDS = ("ORIGINAL_UPB", "ORIGINAL_INTEREST_RATE", "ORIGINAL_LOAN_TERM")

# Loan attributes carried into the behavioural table as features.
STATIC_FEATURES = (
    "CREDIT_SCORE",
    "DTI",
    "LTV",
    "OCLTV",
    "MI_PERCENTAGE",
    "ORIGINAL_UPB",
    "ORIGINAL_INTEREST_RATE",
    "ORIGINAL_LOAN_TERM",
    "NUMBER_OF_UNITS",
    "NUMBER_OF_BORROWERS",
    "FIRST_TIME_HOMEBUYER_FLAG",
    "OCCUPANCY_STATUS",
    "CHANNEL",
    "PRODUCT_TYPE",
    "PROPERTY_TYPE",
    "LOAN_PURPOSE",
    "STATE",
    "IS_MISSING_CREDIT_SCORE",
    "IS_MISSING_DTI",
)
PANEL_FEATURES = (
    "CURRENT_ACTUAL_UPB",
    "LOAN_AGE",
    "REMAINING_MONTHS_TO_LEGAL_MATURITY",
    "CURRENT_INTEREST_RATE",
    "CURRENT_NON_INTEREST_BEARING_UPB",
    "ESTIMATED_LTV",
    "INTEREST_BEARING_UPB",
)
# Further panel fields known in the month: a date, which models read as months, and codes.
PAID_UNTIL = "DUE_DATE_OF_LAST_PAID_INSTALLMENT"
PANEL_CODES = (
    "MODIFICATION_FLAG",
    "INTEREST_RATE_STEP_INDICATOR",
    "PAYMENT_DEFERRAL_FLAG",
    "BORROWER_ASSISTANCE_STATUS_CODE",
    "DELINQUENCY_DUE_TO_DISASTER",
)
INTERACTIONS = (
    "IS_ARM",
    "IS_INVESTOR",
    "DTI_x_RATE_DPD1",
    "LTV_x_RATIO_UPB",
    "LTV_x_ECART_AMORT",
    "CREDIT_SCORE_x_MAX_DPD",
    "IS_ARM_x_TREND_DPD",
    "IS_INVESTOR_x_EVER_MODIFIED",
)


# Last panel column (in table order) that the level and default event need.
EVENT_COLUMNS_THROUGH = "ZERO_BALANCE_CODE"


def feature_panel(delivered_panel: DataFrame, through: str | None = None) -> DataFrame:
    """Panel cut to one row per loan and month, typed, with month index, level and
    default event. Text is trimmed and months read as dates.

    ``through`` limits the columns carried (see :func:`cut_panel`); the default
    carries every column, which the vintage (from the source file) needs.
    """
    typed = load_performance(cut_panel(delivered_panel, through=through))
    return with_time_columns(typed)


def loan_terms(delivered_loans: DataFrame, cols=AMORTIZATION_LOAN_FIELDS) -> DataFrame:
    """One delivered loan record per key (latest delivery wins), typed, with ``cols``."""
    return one_row_per_loan(cast_fields(delivered_loans, ORIGINATION_FIELDS)).select(KEY, *cols)


def amortization_columns() -> dict:
    """Balance ratio, scheduled balance and gap to schedule (needs the loan terms)."""
    scheduled = scheduled_upb("ORIGINAL_UPB", "ORIGINAL_INTEREST_RATE", "ORIGINAL_LOAN_TERM", "LOAN_AGE")
    return {
        "RATIO_UPB": upb_ratio("CURRENT_ACTUAL_UPB", "ORIGINAL_UPB"),
        "UPB_THEORIQUE": scheduled,
        "ECART_AMORTISSEMENT": scheduled - F.col("CURRENT_ACTUAL_UPB").cast("double"),
    }


def interaction_columns(n: int = 12) -> dict:
    """The six interaction features; a null operand gives null."""
    is_arm = F.when(F.col("PRODUCT_TYPE") == "ARM", 1).otherwise(0)
    is_investor = F.when(F.col("OCCUPANCY_STATUS") == "I", 1).otherwise(0)
    return {
        "IS_ARM": is_arm,
        "IS_INVESTOR": is_investor,
        "DTI_x_RATE_DPD1": F.col("DTI").cast("double") * F.col(f"RATE_DPD1_{n}"),
        "LTV_x_RATIO_UPB": F.col("LTV").cast("double") * F.col("RATIO_UPB"),
        "LTV_x_ECART_AMORT": F.col("LTV").cast("double") * F.col("ECART_AMORTISSEMENT"),
        "CREDIT_SCORE_x_MAX_DPD": F.col("CREDIT_SCORE").cast("double") * F.col(f"MAX_DPD_{n}"),
        "IS_ARM_x_TREND_DPD": (is_arm * F.col("TREND_DPD_3M")).cast("int"),
        "IS_INVESTOR_x_EVER_MODIFIED": (is_investor * F.col("EVER_MODIFIED")).cast("int"),
    }


def with_loan(panel: DataFrame, loans: DataFrame) -> DataFrame:
    """Attach one loan record per key to each panel row (left join on the key)."""
    return panel.join(loans, KEY, "left")


def behavioral_features(panel: DataFrame, n: int = 12, horizon: int = 12) -> DataFrame:
    """All window features and the label in one projection over a feature panel."""
    return panel.withColumns({**behavioral_columns(n), **label_columns(horizon)})


def behavioral_dataset(
    delivered_panel: DataFrame, clean_loans: DataFrame, n: int = 12, horizon: int = 12
) -> DataFrame:
    """One row per loan-month of the cut panel: key, month, vintage, panel and loan
    features, behavioural features, interactions and labels.

    ``clean_loans`` is the stage-one loan table with its lineage columns; the
    latest record per key supplies imputed score and DTI, LTV and loan terms.
    """
    loans = one_row_per_loan(clean_loans).select(KEY, *STATIC_FEATURES)
    panel = feature_panel(delivered_panel).transform(null_estimated_ltv_sentinel)
    joined = with_loan(panel, loans).withColumns(amortization_columns())
    featured = behavioral_features(joined, n, horizon).withColumns(interaction_columns(n))
    featured = featured.withColumns(
        {"IS_REO": is_reo("CURRENT_LOAN_DELINQUENCY_STATUS"), "MONTHS_SINCE_PAID": months_between_dates(PERIOD, PAID_UNTIL).cast("int")}
    )
    window_cols = [*behavioral_columns(n)]
    label_cols = [*label_columns(horizon)]
    return featured.select(
        KEY,
        PERIOD,
        VINTAGE,
        *PANEL_FEATURES,
        PAID_UNTIL,
        "MONTHS_SINCE_PAID",
        *PANEL_CODES,
        F.col(LEVEL),
        "IS_REO",
        *STATIC_FEATURES,
        *window_cols,
        "RATIO_UPB",
        "UPB_THEORIQUE",
        "ECART_AMORTISSEMENT",
        *INTERACTIONS,
        *label_cols,
    )


def feature_columns(n: int = 12) -> list[str]:
    """Numeric columns of :func:`behavioral_dataset` usable as model inputs: never the key,
    month, vintage, outcome or label columns. Codes are listed in ``MODEL_CATEGORIES``."""
    numeric_static = [
        c for c in STATIC_FEATURES if c not in (
            "FIRST_TIME_HOMEBUYER_FLAG", "OCCUPANCY_STATUS", "CHANNEL", "PRODUCT_TYPE",
            "PROPERTY_TYPE", "LOAN_PURPOSE", "STATE",
        )
    ]
    return [
        *PANEL_FEATURES,
        "MONTHS_SINCE_PAID",
        LEVEL,
        "IS_REO",
        *numeric_static,
        *behavioral_columns(n),
        "RATIO_UPB",
        "ECART_AMORTISSEMENT",
        *INTERACTIONS,
    ]


SNAPSHOT_COLUMNS = (
    "MAX_DPD_12",
    "RATE_DPD1_12",
    "RATE_DPD2_12",
    "MOIS_DEPUIS_DPD1",
    "TREND_DPD_3M",
    "TREND_DPD_6M",
    "RATIO_UPB",
    "ECART_AMORTISSEMENT",
    "EVER_MODIFIED",
    "EVER_DEFERRED",
    "NB_MODIFICATIONS",
    "EVER_ASSISTANCE",
)


def as_of_snapshot(
    delivered_panel: DataFrame, delivered_loans: DataFrame, as_of: str = "202412", min_history: int = 1
) -> DataFrame:
    """Each loan's behavioural features as known at month ``as_of`` (``YYYYMM``).

    Only rows dated on or before ``as_of`` are used, so later rows can never
    change the result. One row per loan with at least ``min_history`` such rows,
    at its latest such month.
    """
    limit = month_index(parse_month(F.lit(as_of)))
    panel = feature_panel(delivered_panel, through="BORROWER_ASSISTANCE_STATUS_CODE").where(F.col(M) <= limit)
    joined = with_loan(panel, loan_terms(delivered_loans)).withColumns(amortization_columns())
    featured = joined.withColumns(
        {
            **behavioral_columns(12),
            "_last_m": F.max(F.col(M)).over(whole_history()),
            "_history": F.count(F.lit(1)).over(whole_history()),
        }
    )
    latest = featured.where((F.col(M) == F.col("_last_m")) & (F.col("_history") >= min_history))
    return latest.select(KEY, PERIOD, *SNAPSHOT_COLUMNS)


def early_default(featured: DataFrame, horizon: int = 24) -> DataFrame:
    """Per loan, ``DEFAULT_<horizon>M``: 1 if a default event falls in its first ``horizon``
    reported calendar months, 0 if it is reported that long without one, else null; and the
    index of its first reported month, ``_first``."""
    first, last, event = F.min(M), F.max(M), F.min(F.when(F.col(EVENT) == 1, F.col(M)))
    label = F.when(event < first + horizon, 1).when(last >= first + horizon - 1, 0)
    return featured.groupBy(KEY).agg(label.alias(f"DEFAULT_{horizon}M"), first.alias("_first"))
