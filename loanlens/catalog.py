"""Column catalogue for the loan-level mortgage files.

The origination file holds one static record per loan and the performance file
one record per loan and reporting month. Both keep the field names and raw
encodings of the public single-family loan-level release: months are ``YYYYMM``
text, codes are text and many missing values are sentinel codes. Two ingestion
columns record the delivered file and the delivery time.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "LOAN_SEQUENCE_NUMBER"
PERIOD = "MONTHLY_REPORTING_PERIOD"
SOURCE_FILE = "SOURCE_FILE"
DELIVERED_AT = "DELIVERED_AT"
VINTAGE = "VINTAGE"
INGESTION_COLUMNS = (SOURCE_FILE, DELIVERED_AT)

# Origination fields in file order, with their typed Spark type after loading.
ORIGINATION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("CREDIT_SCORE", T.IntegerType()),
    ("FIRST_PAYMENT_DATE", T.DateType()),
    ("FIRST_TIME_HOMEBUYER_FLAG", T.StringType()),
    ("MATURITY_DATE", T.DateType()),
    ("MSA", T.StringType()),
    ("MI_PERCENTAGE", T.IntegerType()),
    ("NUMBER_OF_UNITS", T.IntegerType()),
    ("OCCUPANCY_STATUS", T.StringType()),
    ("OCLTV", T.IntegerType()),
    ("DTI", T.IntegerType()),
    ("ORIGINAL_UPB", T.DoubleType()),
    ("LTV", T.IntegerType()),
    ("ORIGINAL_INTEREST_RATE", T.DoubleType()),
    ("CHANNEL", T.StringType()),
    ("PPM_FLAG", T.StringType()),
    ("PRODUCT_TYPE", T.StringType()),
    ("STATE", T.StringType()),
    ("PROPERTY_TYPE", T.StringType()),
    ("POSTAL_CODE", T.StringType()),
    ("LOAN_SEQUENCE_NUMBER", T.StringType()),
    ("LOAN_PURPOSE", T.StringType()),
    ("ORIGINAL_LOAN_TERM", T.IntegerType()),
    ("NUMBER_OF_BORROWERS", T.IntegerType()),
    ("SELLER_NAME", T.StringType()),
    ("SERVICER_NAME", T.StringType()),
    ("SUPER_CONFORMING_FLAG", T.StringType()),
    ("PRE_RELIEF_REFI_LOAN_SEQ", T.StringType()),
    ("PROGRAM_INDICATOR", T.StringType()),
    ("RELIEF_REFINANCE_INDICATOR", T.StringType()),
    ("PROPERTY_VALUATION_METHOD", T.StringType()),
    ("IO_FLAG", T.StringType()),
    ("MORTGAGE_INSURANCE_CANCELLATION", T.StringType()),
)

# Performance fields in file order, with their typed Spark type after loading.
PERFORMANCE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("LOAN_SEQUENCE_NUMBER", T.StringType()),
    ("MONTHLY_REPORTING_PERIOD", T.DateType()),
    ("CURRENT_ACTUAL_UPB", T.DoubleType()),
    ("CURRENT_LOAN_DELINQUENCY_STATUS", T.StringType()),
    ("LOAN_AGE", T.IntegerType()),
    ("REMAINING_MONTHS_TO_LEGAL_MATURITY", T.IntegerType()),
    ("DEFECT_SETTLEMENT_DATE", T.DateType()),
    ("MODIFICATION_FLAG", T.StringType()),
    ("ZERO_BALANCE_CODE", T.StringType()),
    ("ZERO_BALANCE_EFFECTIVE_DATE", T.DateType()),
    ("CURRENT_INTEREST_RATE", T.DoubleType()),
    ("CURRENT_NON_INTEREST_BEARING_UPB", T.DoubleType()),
    ("DUE_DATE_OF_LAST_PAID_INSTALLMENT", T.DateType()),
    ("MI_RECOVERIES", T.DoubleType()),
    ("NET_SALE_PROCEEDS", T.StringType()),
    ("NON_MI_RECOVERIES", T.DoubleType()),
    ("TOTAL_EXPENSES", T.DoubleType()),
    ("LEGAL_COSTS", T.DoubleType()),
    ("MAINTENANCE_AND_PRESERVATION_COSTS", T.DoubleType()),
    ("TAXES_AND_INSURANCE", T.DoubleType()),
    ("MISCELLANEOUS_EXPENSES", T.DoubleType()),
    ("ACTUAL_LOSS_CALCULATION", T.DoubleType()),
    ("CUMULATIVE_MODIFICATION_COST", T.DoubleType()),
    ("INTEREST_RATE_STEP_INDICATOR", T.StringType()),
    ("PAYMENT_DEFERRAL_FLAG", T.StringType()),
    ("ESTIMATED_LTV", T.DoubleType()),
    ("ZERO_BALANCE_REMOVAL_UPB", T.DoubleType()),
    ("DELINQUENT_ACCRUED_INTEREST", T.DoubleType()),
    ("DELINQUENCY_DUE_TO_DISASTER", T.StringType()),
    ("BORROWER_ASSISTANCE_STATUS_CODE", T.StringType()),
    ("CURRENT_MONTH_MODIFICATION_COST", T.DoubleType()),
    ("INTEREST_BEARING_UPB", T.DoubleType()),
)

ORIGINATION_COLUMNS = tuple(name for name, _ in ORIGINATION_FIELDS)
PERFORMANCE_COLUMNS = tuple(name for name, _ in PERFORMANCE_FIELDS)

ORIGINATION_MONTHS = ("FIRST_PAYMENT_DATE", "MATURITY_DATE")
PERFORMANCE_MONTHS = (
    "MONTHLY_REPORTING_PERIOD",
    "DEFECT_SETTLEMENT_DATE",
    "ZERO_BALANCE_EFFECTIVE_DATE",
    "DUE_DATE_OF_LAST_PAID_INSTALLMENT",
)

# Numeric missing-value codes of the loan file, and the panel's estimated LTV.
ORIGINATION_NUMERIC_SENTINELS = {
    "CREDIT_SCORE": 9999,
    "MI_PERCENTAGE": 999,
    "OCLTV": 999,
    "DTI": 999,
    "LTV": 999,
    "NUMBER_OF_UNITS": 99,
    "NUMBER_OF_BORROWERS": 99,
}
ESTIMATED_LTV_SENTINEL = 999

# Text missing-value codes of the loan file's categorical fields.
ORIGINATION_CATEGORICAL_SENTINELS = {
    "FIRST_TIME_HOMEBUYER_FLAG": "9",
    "OCCUPANCY_STATUS": "9",
    "CHANNEL": "9",
    "LOAN_PURPOSE": "9",
    "PROPERTY_TYPE": "99",
}

# Yes/no flags whose absence means "no".
ORIGINATION_FLAGS = ("SUPER_CONFORMING_FLAG", "RELIEF_REFINANCE_INDICATOR")
PERFORMANCE_FLAGS = (
    "MODIFICATION_FLAG",
    "INTEREST_RATE_STEP_INDICATOR",
    "DELINQUENCY_DUE_TO_DISASTER",
    "BORROWER_ASSISTANCE_STATUS_CODE",
)

# Clean loan table: the file fields without the two dates, then two indicators.
MISSING_INDICATORS = ("IS_MISSING_CREDIT_SCORE", "IS_MISSING_DTI")
CLEAN_LOAN_COLUMNS = tuple(
    c for c in ORIGINATION_COLUMNS if c not in ORIGINATION_MONTHS
) + MISSING_INDICATORS

# Clean panel: the kept performance fields plus PAYMENT_DEFERRAL_FLAG (needed by
# the deferral feature) and the vintage. Loss, cost and settlement fields go.
CLEAN_PANEL_COLUMNS = (
    "LOAN_SEQUENCE_NUMBER",
    "MONTHLY_REPORTING_PERIOD",
    "CURRENT_ACTUAL_UPB",
    "CURRENT_LOAN_DELINQUENCY_STATUS",
    "LOAN_AGE",
    "REMAINING_MONTHS_TO_LEGAL_MATURITY",
    "MODIFICATION_FLAG",
    "ZERO_BALANCE_CODE",
    "ZERO_BALANCE_EFFECTIVE_DATE",
    "CURRENT_INTEREST_RATE",
    "CURRENT_NON_INTEREST_BEARING_UPB",
    "DUE_DATE_OF_LAST_PAID_INSTALLMENT",
    "INTEREST_RATE_STEP_INDICATOR",
    "PAYMENT_DEFERRAL_FLAG",
    "ESTIMATED_LTV",
    "DELINQUENCY_DUE_TO_DISASTER",
    "BORROWER_ASSISTANCE_STATUS_CODE",
    "INTEREST_BEARING_UPB",
    "VINTAGE",
)

# Loan columns that are not known when the credit decision is taken.
NOT_AT_DECISION = ("PRE_RELIEF_REFI_LOAN_SEQ", "MORTGAGE_INSURANCE_CANCELLATION")
ORIGINATION_DATASET_COLUMNS = (KEY,) + tuple(
    c for c in CLEAN_LOAN_COLUMNS if c != KEY and c not in NOT_AT_DECISION
)

# Numeric loan columns profiled by the descriptive statistics.
ORIGINATION_NUMERIC = (
    "CREDIT_SCORE",
    "MI_PERCENTAGE",
    "NUMBER_OF_UNITS",
    "OCLTV",
    "DTI",
    "ORIGINAL_UPB",
    "LTV",
    "ORIGINAL_INTEREST_RATE",
    "ORIGINAL_LOAN_TERM",
    "NUMBER_OF_BORROWERS",
)

# Code columns whose value sets are profiled.
ORIGINATION_CODES = (
    "FIRST_TIME_HOMEBUYER_FLAG",
    "OCCUPANCY_STATUS",
    "CHANNEL",
    "PPM_FLAG",
    "PRODUCT_TYPE",
    "PROPERTY_TYPE",
    "LOAN_PURPOSE",
    "SUPER_CONFORMING_FLAG",
    "PROGRAM_INDICATOR",
    "RELIEF_REFINANCE_INDICATOR",
    "PROPERTY_VALUATION_METHOD",
    "IO_FLAG",
    "MORTGAGE_INSURANCE_CANCELLATION",
)
PERFORMANCE_CODES = (
    "CURRENT_LOAN_DELINQUENCY_STATUS",
    "MODIFICATION_FLAG",
    "ZERO_BALANCE_CODE",
    "INTEREST_RATE_STEP_INDICATOR",
    "PAYMENT_DEFERRAL_FLAG",
    "DELINQUENCY_DUE_TO_DISASTER",
    "BORROWER_ASSISTANCE_STATUS_CODE",
)

# Codes that models tell apart; any other value, or none, counts as one further group.
MODEL_CATEGORIES = {
    "FIRST_TIME_HOMEBUYER_FLAG": ("Y", "N"),
    "OCCUPANCY_STATUS": ("P", "S", "I"),
    "CHANNEL": ("R", "B", "C", "T"),
    "PROPERTY_TYPE": ("SF", "PU", "CO", "MH", "CP"),
    "LOAN_PURPOSE": ("P", "C", "N", "U"),
    "MODIFICATION_FLAG": ("P", "Y"),
    "INTEREST_RATE_STEP_INDICATOR": ("N", "Y"),
    "PAYMENT_DEFERRAL_FLAG": ("Y",),
    "BORROWER_ASSISTANCE_STATUS_CODE": ("F", "R", "T"),
    "DELINQUENCY_DUE_TO_DISASTER": ("Y",),
}

# Valid zero-balance (exit) codes.
EXIT_CODES = ("01", "02", "03", "09", "15", "16", "96")
# Exit codes that count as a credit default.
DEFAULT_EXIT_CODES = ("02", "03", "09")
PREPAID_EXIT_CODE = "01"

# Delinquency status of a repossessed property, and the level it maps to.
REO_STATUS = "RA"
REO_LEVEL = 99
DEFAULT_LEVEL = 3

# Loan key shape: F, two-digit year, Q, quarter 1-4, eight-digit sequence.
KEY_PATTERN = r"^F[0-9]{2}Q[1-4][0-9]{8}$"


def typed_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])
