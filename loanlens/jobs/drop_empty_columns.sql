-- Post-decision and outcome panel columns (from the field catalogue), their
-- non-null counts, and whether they are entirely empty.
WITH counts AS (
    SELECT [
        struct_pack(c := 'LOAN_SEQUENCE_NUMBER', k := count(LOAN_SEQUENCE_NUMBER)),
        struct_pack(c := 'MONTHLY_REPORTING_PERIOD', k := count(MONTHLY_REPORTING_PERIOD)),
        struct_pack(c := 'CURRENT_ACTUAL_UPB', k := count(CURRENT_ACTUAL_UPB)),
        struct_pack(c := 'CURRENT_LOAN_DELINQUENCY_STATUS', k := count(CURRENT_LOAN_DELINQUENCY_STATUS)),
        struct_pack(c := 'LOAN_AGE', k := count(LOAN_AGE)),
        struct_pack(c := 'REMAINING_MONTHS_TO_LEGAL_MATURITY', k := count(REMAINING_MONTHS_TO_LEGAL_MATURITY)),
        struct_pack(c := 'DEFECT_SETTLEMENT_DATE', k := count(DEFECT_SETTLEMENT_DATE)),
        struct_pack(c := 'MODIFICATION_FLAG', k := count(MODIFICATION_FLAG)),
        struct_pack(c := 'ZERO_BALANCE_CODE', k := count(ZERO_BALANCE_CODE)),
        struct_pack(c := 'ZERO_BALANCE_EFFECTIVE_DATE', k := count(ZERO_BALANCE_EFFECTIVE_DATE)),
        struct_pack(c := 'CURRENT_INTEREST_RATE', k := count(CURRENT_INTEREST_RATE)),
        struct_pack(c := 'CURRENT_NON_INTEREST_BEARING_UPB', k := count(CURRENT_NON_INTEREST_BEARING_UPB)),
        struct_pack(c := 'DUE_DATE_OF_LAST_PAID_INSTALLMENT', k := count(DUE_DATE_OF_LAST_PAID_INSTALLMENT)),
        struct_pack(c := 'MI_RECOVERIES', k := count(MI_RECOVERIES)),
        struct_pack(c := 'NET_SALE_PROCEEDS', k := count(NET_SALE_PROCEEDS)),
        struct_pack(c := 'NON_MI_RECOVERIES', k := count(NON_MI_RECOVERIES)),
        struct_pack(c := 'TOTAL_EXPENSES', k := count(TOTAL_EXPENSES)),
        struct_pack(c := 'LEGAL_COSTS', k := count(LEGAL_COSTS)),
        struct_pack(c := 'MAINTENANCE_AND_PRESERVATION_COSTS', k := count(MAINTENANCE_AND_PRESERVATION_COSTS)),
        struct_pack(c := 'TAXES_AND_INSURANCE', k := count(TAXES_AND_INSURANCE)),
        struct_pack(c := 'MISCELLANEOUS_EXPENSES', k := count(MISCELLANEOUS_EXPENSES)),
        struct_pack(c := 'ACTUAL_LOSS_CALCULATION', k := count(ACTUAL_LOSS_CALCULATION)),
        struct_pack(c := 'CUMULATIVE_MODIFICATION_COST', k := count(CUMULATIVE_MODIFICATION_COST)),
        struct_pack(c := 'INTEREST_RATE_STEP_INDICATOR', k := count(INTEREST_RATE_STEP_INDICATOR)),
        struct_pack(c := 'PAYMENT_DEFERRAL_FLAG', k := count(PAYMENT_DEFERRAL_FLAG)),
        struct_pack(c := 'ESTIMATED_LTV', k := count(ESTIMATED_LTV)),
        struct_pack(c := 'ZERO_BALANCE_REMOVAL_UPB', k := count(ZERO_BALANCE_REMOVAL_UPB)),
        struct_pack(c := 'DELINQUENT_ACCRUED_INTEREST', k := count(DELINQUENT_ACCRUED_INTEREST)),
        struct_pack(c := 'DELINQUENCY_DUE_TO_DISASTER', k := count(DELINQUENCY_DUE_TO_DISASTER)),
        struct_pack(c := 'BORROWER_ASSISTANCE_STATUS_CODE', k := count(BORROWER_ASSISTANCE_STATUS_CODE)),
        struct_pack(c := 'CURRENT_MONTH_MODIFICATION_COST', k := count(CURRENT_MONTH_MODIFICATION_COST)),
        struct_pack(c := 'INTEREST_BEARING_UPB', k := count(INTEREST_BEARING_UPB)),
        struct_pack(c := 'SOURCE_FILE', k := count(SOURCE_FILE)),
        struct_pack(c := 'DELIVERED_AT', k := count(DELIVERED_AT))
    ] AS vals
    FROM loan_performance
),
per_column AS (SELECT unnest(vals) AS v FROM counts),
candidates AS (
    SELECT DISTINCT FIELD_NAME FROM field_catalog
    WHERE FILE_KIND = 'performance' AND ROLE IN ('outcome', 'post_decision')
)
SELECT v.c AS COLUMN_NAME, CAST(v.k AS BIGINT) AS NON_NULL, v.k = 0 AS DROPPED
FROM per_column JOIN candidates ON candidates.FIELD_NAME = per_column.v.c
