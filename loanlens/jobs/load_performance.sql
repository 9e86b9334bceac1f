-- Typed loan-month records: one row per delivered row, text trimmed with empty text as
-- null, YYYYMM months as dates, sentinel codes kept, tagged with the vintage.
SELECT
    CASE WHEN trim(LOAN_SEQUENCE_NUMBER) = '' THEN NULL ELSE trim(LOAN_SEQUENCE_NUMBER) END AS LOAN_SEQUENCE_NUMBER,
    CASE WHEN regexp_full_match(trim(MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 1, 4) AS INTEGER), CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 5, 2) AS INTEGER), 1) END AS MONTHLY_REPORTING_PERIOD,
    CURRENT_ACTUAL_UPB AS CURRENT_ACTUAL_UPB,
    CASE WHEN trim(CURRENT_LOAN_DELINQUENCY_STATUS) = '' THEN NULL ELSE trim(CURRENT_LOAN_DELINQUENCY_STATUS) END AS CURRENT_LOAN_DELINQUENCY_STATUS,
    LOAN_AGE AS LOAN_AGE,
    REMAINING_MONTHS_TO_LEGAL_MATURITY AS REMAINING_MONTHS_TO_LEGAL_MATURITY,
    CASE WHEN regexp_full_match(trim(DEFECT_SETTLEMENT_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(DEFECT_SETTLEMENT_DATE), 1, 4) AS INTEGER), CAST(substr(trim(DEFECT_SETTLEMENT_DATE), 5, 2) AS INTEGER), 1) END AS DEFECT_SETTLEMENT_DATE,
    CASE WHEN trim(MODIFICATION_FLAG) = '' THEN NULL ELSE trim(MODIFICATION_FLAG) END AS MODIFICATION_FLAG,
    CASE WHEN trim(ZERO_BALANCE_CODE) = '' THEN NULL ELSE trim(ZERO_BALANCE_CODE) END AS ZERO_BALANCE_CODE,
    CASE WHEN regexp_full_match(trim(ZERO_BALANCE_EFFECTIVE_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(ZERO_BALANCE_EFFECTIVE_DATE), 1, 4) AS INTEGER), CAST(substr(trim(ZERO_BALANCE_EFFECTIVE_DATE), 5, 2) AS INTEGER), 1) END AS ZERO_BALANCE_EFFECTIVE_DATE,
    CURRENT_INTEREST_RATE AS CURRENT_INTEREST_RATE,
    CURRENT_NON_INTEREST_BEARING_UPB AS CURRENT_NON_INTEREST_BEARING_UPB,
    CASE WHEN regexp_full_match(trim(DUE_DATE_OF_LAST_PAID_INSTALLMENT), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(DUE_DATE_OF_LAST_PAID_INSTALLMENT), 1, 4) AS INTEGER), CAST(substr(trim(DUE_DATE_OF_LAST_PAID_INSTALLMENT), 5, 2) AS INTEGER), 1) END AS DUE_DATE_OF_LAST_PAID_INSTALLMENT,
    MI_RECOVERIES AS MI_RECOVERIES,
    CASE WHEN trim(NET_SALE_PROCEEDS) = '' THEN NULL ELSE trim(NET_SALE_PROCEEDS) END AS NET_SALE_PROCEEDS,
    NON_MI_RECOVERIES AS NON_MI_RECOVERIES,
    TOTAL_EXPENSES AS TOTAL_EXPENSES,
    LEGAL_COSTS AS LEGAL_COSTS,
    MAINTENANCE_AND_PRESERVATION_COSTS AS MAINTENANCE_AND_PRESERVATION_COSTS,
    TAXES_AND_INSURANCE AS TAXES_AND_INSURANCE,
    MISCELLANEOUS_EXPENSES AS MISCELLANEOUS_EXPENSES,
    ACTUAL_LOSS_CALCULATION AS ACTUAL_LOSS_CALCULATION,
    CUMULATIVE_MODIFICATION_COST AS CUMULATIVE_MODIFICATION_COST,
    CASE WHEN trim(INTEREST_RATE_STEP_INDICATOR) = '' THEN NULL ELSE trim(INTEREST_RATE_STEP_INDICATOR) END AS INTEREST_RATE_STEP_INDICATOR,
    CASE WHEN trim(PAYMENT_DEFERRAL_FLAG) = '' THEN NULL ELSE trim(PAYMENT_DEFERRAL_FLAG) END AS PAYMENT_DEFERRAL_FLAG,
    ESTIMATED_LTV AS ESTIMATED_LTV,
    ZERO_BALANCE_REMOVAL_UPB AS ZERO_BALANCE_REMOVAL_UPB,
    DELINQUENT_ACCRUED_INTEREST AS DELINQUENT_ACCRUED_INTEREST,
    CASE WHEN trim(DELINQUENCY_DUE_TO_DISASTER) = '' THEN NULL ELSE trim(DELINQUENCY_DUE_TO_DISASTER) END AS DELINQUENCY_DUE_TO_DISASTER,
    CASE WHEN trim(BORROWER_ASSISTANCE_STATUS_CODE) = '' THEN NULL ELSE trim(BORROWER_ASSISTANCE_STATUS_CODE) END AS BORROWER_ASSISTANCE_STATUS_CODE,
    CURRENT_MONTH_MODIFICATION_COST AS CURRENT_MONTH_MODIFICATION_COST,
    INTEREST_BEARING_UPB AS INTEREST_BEARING_UPB,
    CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS VINTAGE,
    DELIVERED_AT AS DELIVERED_AT
FROM loan_performance
