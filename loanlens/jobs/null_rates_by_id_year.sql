WITH g AS (
    SELECT substr(LOAN_SEQUENCE_NUMBER, 2, 2) AS grp, [
        struct_pack(c := 'LOAN_SEQUENCE_NUMBER', r := avg(CASE WHEN LOAN_SEQUENCE_NUMBER IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'MONTHLY_REPORTING_PERIOD', r := avg(CASE WHEN MONTHLY_REPORTING_PERIOD IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'CURRENT_ACTUAL_UPB', r := avg(CASE WHEN CURRENT_ACTUAL_UPB IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'CURRENT_LOAN_DELINQUENCY_STATUS', r := avg(CASE WHEN CURRENT_LOAN_DELINQUENCY_STATUS IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'LOAN_AGE', r := avg(CASE WHEN LOAN_AGE IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'REMAINING_MONTHS_TO_LEGAL_MATURITY', r := avg(CASE WHEN REMAINING_MONTHS_TO_LEGAL_MATURITY IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'DEFECT_SETTLEMENT_DATE', r := avg(CASE WHEN DEFECT_SETTLEMENT_DATE IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'MODIFICATION_FLAG', r := avg(CASE WHEN MODIFICATION_FLAG IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'ZERO_BALANCE_CODE', r := avg(CASE WHEN ZERO_BALANCE_CODE IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'ZERO_BALANCE_EFFECTIVE_DATE', r := avg(CASE WHEN ZERO_BALANCE_EFFECTIVE_DATE IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'CURRENT_INTEREST_RATE', r := avg(CASE WHEN CURRENT_INTEREST_RATE IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'CURRENT_NON_INTEREST_BEARING_UPB', r := avg(CASE WHEN CURRENT_NON_INTEREST_BEARING_UPB IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'DUE_DATE_OF_LAST_PAID_INSTALLMENT', r := avg(CASE WHEN DUE_DATE_OF_LAST_PAID_INSTALLMENT IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'MI_RECOVERIES', r := avg(CASE WHEN MI_RECOVERIES IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'NET_SALE_PROCEEDS', r := avg(CASE WHEN NET_SALE_PROCEEDS IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'NON_MI_RECOVERIES', r := avg(CASE WHEN NON_MI_RECOVERIES IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'TOTAL_EXPENSES', r := avg(CASE WHEN TOTAL_EXPENSES IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'LEGAL_COSTS', r := avg(CASE WHEN LEGAL_COSTS IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'MAINTENANCE_AND_PRESERVATION_COSTS', r := avg(CASE WHEN MAINTENANCE_AND_PRESERVATION_COSTS IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'TAXES_AND_INSURANCE', r := avg(CASE WHEN TAXES_AND_INSURANCE IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'MISCELLANEOUS_EXPENSES', r := avg(CASE WHEN MISCELLANEOUS_EXPENSES IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'ACTUAL_LOSS_CALCULATION', r := avg(CASE WHEN ACTUAL_LOSS_CALCULATION IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'CUMULATIVE_MODIFICATION_COST', r := avg(CASE WHEN CUMULATIVE_MODIFICATION_COST IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'INTEREST_RATE_STEP_INDICATOR', r := avg(CASE WHEN INTEREST_RATE_STEP_INDICATOR IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'PAYMENT_DEFERRAL_FLAG', r := avg(CASE WHEN PAYMENT_DEFERRAL_FLAG IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'ESTIMATED_LTV', r := avg(CASE WHEN ESTIMATED_LTV IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'ZERO_BALANCE_REMOVAL_UPB', r := avg(CASE WHEN ZERO_BALANCE_REMOVAL_UPB IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'DELINQUENT_ACCRUED_INTEREST', r := avg(CASE WHEN DELINQUENT_ACCRUED_INTEREST IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'DELINQUENCY_DUE_TO_DISASTER', r := avg(CASE WHEN DELINQUENCY_DUE_TO_DISASTER IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'BORROWER_ASSISTANCE_STATUS_CODE', r := avg(CASE WHEN BORROWER_ASSISTANCE_STATUS_CODE IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'CURRENT_MONTH_MODIFICATION_COST', r := avg(CASE WHEN CURRENT_MONTH_MODIFICATION_COST IS NULL THEN 1 ELSE 0 END)),
        struct_pack(c := 'INTEREST_BEARING_UPB', r := avg(CASE WHEN INTEREST_BEARING_UPB IS NULL THEN 1 ELSE 0 END))
    ] AS vals
    FROM loan_performance GROUP BY 1
),
u AS (SELECT grp, unnest(vals) AS v FROM g)
SELECT grp AS ID_YEAR, v.c AS COLUMN_NAME, CAST(round_even(v.r, 3) AS DOUBLE) AS NULL_RATE FROM u
