-- Rows, nulls and null rate of every column of the two delivered tables;
-- only null counts as missing.
WITH o AS (
    SELECT count(*) AS n, [
        struct_pack(c := 'CREDIT_SCORE', k := count(*) - count(CREDIT_SCORE)),
        struct_pack(c := 'FIRST_PAYMENT_DATE', k := count(*) - count(FIRST_PAYMENT_DATE)),
        struct_pack(c := 'FIRST_TIME_HOMEBUYER_FLAG', k := count(*) - count(FIRST_TIME_HOMEBUYER_FLAG)),
        struct_pack(c := 'MATURITY_DATE', k := count(*) - count(MATURITY_DATE)),
        struct_pack(c := 'MSA', k := count(*) - count(MSA)),
        struct_pack(c := 'MI_PERCENTAGE', k := count(*) - count(MI_PERCENTAGE)),
        struct_pack(c := 'NUMBER_OF_UNITS', k := count(*) - count(NUMBER_OF_UNITS)),
        struct_pack(c := 'OCCUPANCY_STATUS', k := count(*) - count(OCCUPANCY_STATUS)),
        struct_pack(c := 'OCLTV', k := count(*) - count(OCLTV)),
        struct_pack(c := 'DTI', k := count(*) - count(DTI)),
        struct_pack(c := 'ORIGINAL_UPB', k := count(*) - count(ORIGINAL_UPB)),
        struct_pack(c := 'LTV', k := count(*) - count(LTV)),
        struct_pack(c := 'ORIGINAL_INTEREST_RATE', k := count(*) - count(ORIGINAL_INTEREST_RATE)),
        struct_pack(c := 'CHANNEL', k := count(*) - count(CHANNEL)),
        struct_pack(c := 'PPM_FLAG', k := count(*) - count(PPM_FLAG)),
        struct_pack(c := 'PRODUCT_TYPE', k := count(*) - count(PRODUCT_TYPE)),
        struct_pack(c := 'STATE', k := count(*) - count(STATE)),
        struct_pack(c := 'PROPERTY_TYPE', k := count(*) - count(PROPERTY_TYPE)),
        struct_pack(c := 'POSTAL_CODE', k := count(*) - count(POSTAL_CODE)),
        struct_pack(c := 'LOAN_SEQUENCE_NUMBER', k := count(*) - count(LOAN_SEQUENCE_NUMBER)),
        struct_pack(c := 'LOAN_PURPOSE', k := count(*) - count(LOAN_PURPOSE)),
        struct_pack(c := 'ORIGINAL_LOAN_TERM', k := count(*) - count(ORIGINAL_LOAN_TERM)),
        struct_pack(c := 'NUMBER_OF_BORROWERS', k := count(*) - count(NUMBER_OF_BORROWERS)),
        struct_pack(c := 'SELLER_NAME', k := count(*) - count(SELLER_NAME)),
        struct_pack(c := 'SERVICER_NAME', k := count(*) - count(SERVICER_NAME)),
        struct_pack(c := 'SUPER_CONFORMING_FLAG', k := count(*) - count(SUPER_CONFORMING_FLAG)),
        struct_pack(c := 'PRE_RELIEF_REFI_LOAN_SEQ', k := count(*) - count(PRE_RELIEF_REFI_LOAN_SEQ)),
        struct_pack(c := 'PROGRAM_INDICATOR', k := count(*) - count(PROGRAM_INDICATOR)),
        struct_pack(c := 'RELIEF_REFINANCE_INDICATOR', k := count(*) - count(RELIEF_REFINANCE_INDICATOR)),
        struct_pack(c := 'PROPERTY_VALUATION_METHOD', k := count(*) - count(PROPERTY_VALUATION_METHOD)),
        struct_pack(c := 'IO_FLAG', k := count(*) - count(IO_FLAG)),
        struct_pack(c := 'MORTGAGE_INSURANCE_CANCELLATION', k := count(*) - count(MORTGAGE_INSURANCE_CANCELLATION)),
        struct_pack(c := 'SOURCE_FILE', k := count(*) - count(SOURCE_FILE)),
        struct_pack(c := 'DELIVERED_AT', k := count(*) - count(DELIVERED_AT))
    ] AS vals
    FROM loan_origination
),
p AS (
    SELECT count(*) AS n, [
        struct_pack(c := 'LOAN_SEQUENCE_NUMBER', k := count(*) - count(LOAN_SEQUENCE_NUMBER)),
        struct_pack(c := 'MONTHLY_REPORTING_PERIOD', k := count(*) - count(MONTHLY_REPORTING_PERIOD)),
        struct_pack(c := 'CURRENT_ACTUAL_UPB', k := count(*) - count(CURRENT_ACTUAL_UPB)),
        struct_pack(c := 'CURRENT_LOAN_DELINQUENCY_STATUS', k := count(*) - count(CURRENT_LOAN_DELINQUENCY_STATUS)),
        struct_pack(c := 'LOAN_AGE', k := count(*) - count(LOAN_AGE)),
        struct_pack(c := 'REMAINING_MONTHS_TO_LEGAL_MATURITY', k := count(*) - count(REMAINING_MONTHS_TO_LEGAL_MATURITY)),
        struct_pack(c := 'DEFECT_SETTLEMENT_DATE', k := count(*) - count(DEFECT_SETTLEMENT_DATE)),
        struct_pack(c := 'MODIFICATION_FLAG', k := count(*) - count(MODIFICATION_FLAG)),
        struct_pack(c := 'ZERO_BALANCE_CODE', k := count(*) - count(ZERO_BALANCE_CODE)),
        struct_pack(c := 'ZERO_BALANCE_EFFECTIVE_DATE', k := count(*) - count(ZERO_BALANCE_EFFECTIVE_DATE)),
        struct_pack(c := 'CURRENT_INTEREST_RATE', k := count(*) - count(CURRENT_INTEREST_RATE)),
        struct_pack(c := 'CURRENT_NON_INTEREST_BEARING_UPB', k := count(*) - count(CURRENT_NON_INTEREST_BEARING_UPB)),
        struct_pack(c := 'DUE_DATE_OF_LAST_PAID_INSTALLMENT', k := count(*) - count(DUE_DATE_OF_LAST_PAID_INSTALLMENT)),
        struct_pack(c := 'MI_RECOVERIES', k := count(*) - count(MI_RECOVERIES)),
        struct_pack(c := 'NET_SALE_PROCEEDS', k := count(*) - count(NET_SALE_PROCEEDS)),
        struct_pack(c := 'NON_MI_RECOVERIES', k := count(*) - count(NON_MI_RECOVERIES)),
        struct_pack(c := 'TOTAL_EXPENSES', k := count(*) - count(TOTAL_EXPENSES)),
        struct_pack(c := 'LEGAL_COSTS', k := count(*) - count(LEGAL_COSTS)),
        struct_pack(c := 'MAINTENANCE_AND_PRESERVATION_COSTS', k := count(*) - count(MAINTENANCE_AND_PRESERVATION_COSTS)),
        struct_pack(c := 'TAXES_AND_INSURANCE', k := count(*) - count(TAXES_AND_INSURANCE)),
        struct_pack(c := 'MISCELLANEOUS_EXPENSES', k := count(*) - count(MISCELLANEOUS_EXPENSES)),
        struct_pack(c := 'ACTUAL_LOSS_CALCULATION', k := count(*) - count(ACTUAL_LOSS_CALCULATION)),
        struct_pack(c := 'CUMULATIVE_MODIFICATION_COST', k := count(*) - count(CUMULATIVE_MODIFICATION_COST)),
        struct_pack(c := 'INTEREST_RATE_STEP_INDICATOR', k := count(*) - count(INTEREST_RATE_STEP_INDICATOR)),
        struct_pack(c := 'PAYMENT_DEFERRAL_FLAG', k := count(*) - count(PAYMENT_DEFERRAL_FLAG)),
        struct_pack(c := 'ESTIMATED_LTV', k := count(*) - count(ESTIMATED_LTV)),
        struct_pack(c := 'ZERO_BALANCE_REMOVAL_UPB', k := count(*) - count(ZERO_BALANCE_REMOVAL_UPB)),
        struct_pack(c := 'DELINQUENT_ACCRUED_INTEREST', k := count(*) - count(DELINQUENT_ACCRUED_INTEREST)),
        struct_pack(c := 'DELINQUENCY_DUE_TO_DISASTER', k := count(*) - count(DELINQUENCY_DUE_TO_DISASTER)),
        struct_pack(c := 'BORROWER_ASSISTANCE_STATUS_CODE', k := count(*) - count(BORROWER_ASSISTANCE_STATUS_CODE)),
        struct_pack(c := 'CURRENT_MONTH_MODIFICATION_COST', k := count(*) - count(CURRENT_MONTH_MODIFICATION_COST)),
        struct_pack(c := 'INTEREST_BEARING_UPB', k := count(*) - count(INTEREST_BEARING_UPB)),
        struct_pack(c := 'SOURCE_FILE', k := count(*) - count(SOURCE_FILE)),
        struct_pack(c := 'DELIVERED_AT', k := count(*) - count(DELIVERED_AT))
    ] AS vals
    FROM loan_performance
),
u AS (
    SELECT 'origination' AS t, n, unnest(vals) AS v FROM o
    UNION ALL
    SELECT 'performance' AS t, n, unnest(vals) AS v FROM p
)
SELECT t AS TABLE_NAME, v.c AS COLUMN_NAME, CAST(n AS BIGINT) AS ROWS, CAST(v.k AS BIGINT) AS NULLS,
       CAST(v.k AS DOUBLE) / n AS NULL_RATE
FROM u
