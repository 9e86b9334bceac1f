-- Position, stored type and non-null count of every column of each delivered
-- table, with the table's row count. Types are named as Spark names them.
WITH counts AS (
    SELECT 'loan_origination' AS t, count(*) AS n, [
        struct_pack(c := 'CREDIT_SCORE', k := count(CREDIT_SCORE)),
        struct_pack(c := 'FIRST_PAYMENT_DATE', k := count(FIRST_PAYMENT_DATE)),
        struct_pack(c := 'FIRST_TIME_HOMEBUYER_FLAG', k := count(FIRST_TIME_HOMEBUYER_FLAG)),
        struct_pack(c := 'MATURITY_DATE', k := count(MATURITY_DATE)),
        struct_pack(c := 'MSA', k := count(MSA)),
        struct_pack(c := 'MI_PERCENTAGE', k := count(MI_PERCENTAGE)),
        struct_pack(c := 'NUMBER_OF_UNITS', k := count(NUMBER_OF_UNITS)),
        struct_pack(c := 'OCCUPANCY_STATUS', k := count(OCCUPANCY_STATUS)),
        struct_pack(c := 'OCLTV', k := count(OCLTV)),
        struct_pack(c := 'DTI', k := count(DTI)),
        struct_pack(c := 'ORIGINAL_UPB', k := count(ORIGINAL_UPB)),
        struct_pack(c := 'LTV', k := count(LTV)),
        struct_pack(c := 'ORIGINAL_INTEREST_RATE', k := count(ORIGINAL_INTEREST_RATE)),
        struct_pack(c := 'CHANNEL', k := count(CHANNEL)),
        struct_pack(c := 'PPM_FLAG', k := count(PPM_FLAG)),
        struct_pack(c := 'PRODUCT_TYPE', k := count(PRODUCT_TYPE)),
        struct_pack(c := 'STATE', k := count(STATE)),
        struct_pack(c := 'PROPERTY_TYPE', k := count(PROPERTY_TYPE)),
        struct_pack(c := 'POSTAL_CODE', k := count(POSTAL_CODE)),
        struct_pack(c := 'LOAN_SEQUENCE_NUMBER', k := count(LOAN_SEQUENCE_NUMBER)),
        struct_pack(c := 'LOAN_PURPOSE', k := count(LOAN_PURPOSE)),
        struct_pack(c := 'ORIGINAL_LOAN_TERM', k := count(ORIGINAL_LOAN_TERM)),
        struct_pack(c := 'NUMBER_OF_BORROWERS', k := count(NUMBER_OF_BORROWERS)),
        struct_pack(c := 'SELLER_NAME', k := count(SELLER_NAME)),
        struct_pack(c := 'SERVICER_NAME', k := count(SERVICER_NAME)),
        struct_pack(c := 'SUPER_CONFORMING_FLAG', k := count(SUPER_CONFORMING_FLAG)),
        struct_pack(c := 'PRE_RELIEF_REFI_LOAN_SEQ', k := count(PRE_RELIEF_REFI_LOAN_SEQ)),
        struct_pack(c := 'PROGRAM_INDICATOR', k := count(PROGRAM_INDICATOR)),
        struct_pack(c := 'RELIEF_REFINANCE_INDICATOR', k := count(RELIEF_REFINANCE_INDICATOR)),
        struct_pack(c := 'PROPERTY_VALUATION_METHOD', k := count(PROPERTY_VALUATION_METHOD)),
        struct_pack(c := 'IO_FLAG', k := count(IO_FLAG)),
        struct_pack(c := 'MORTGAGE_INSURANCE_CANCELLATION', k := count(MORTGAGE_INSURANCE_CANCELLATION)),
        struct_pack(c := 'SOURCE_FILE', k := count(SOURCE_FILE)),
        struct_pack(c := 'DELIVERED_AT', k := count(DELIVERED_AT))
    ] AS vals
    FROM loan_origination
    UNION ALL
    SELECT 'loan_performance' AS t, count(*) AS n, [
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
    UNION ALL
    SELECT 'field_catalog' AS t, count(*) AS n, [
        struct_pack(c := 'FILE_KIND', k := count(FILE_KIND)),
        struct_pack(c := 'POSITION', k := count(POSITION)),
        struct_pack(c := 'FIELD_NAME', k := count(FIELD_NAME)),
        struct_pack(c := 'FIELD_TYPE', k := count(FIELD_TYPE)),
        struct_pack(c := 'MISSING_CODE', k := count(MISSING_CODE)),
        struct_pack(c := 'MIN_VALUE', k := count(MIN_VALUE)),
        struct_pack(c := 'MAX_VALUE', k := count(MAX_VALUE)),
        struct_pack(c := 'ALLOWED_CODES', k := count(ALLOWED_CODES)),
        struct_pack(c := 'ROLE', k := count(ROLE))
    ] AS vals
    FROM field_catalog
    UNION ALL
    SELECT 'zero_balance_codes' AS t, count(*) AS n, [
        struct_pack(c := 'ZERO_BALANCE_CODE', k := count(ZERO_BALANCE_CODE)),
        struct_pack(c := 'DESCRIPTION', k := count(DESCRIPTION))
    ] AS vals
    FROM zero_balance_codes
),
per_column AS (SELECT t, n, unnest(vals) AS v FROM counts),
types AS (
    SELECT table_name AS t, column_name AS c, ordinal_position AS pos,
           CASE data_type
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'INTEGER' THEN 'int'
               WHEN 'BIGINT' THEN 'bigint'
               WHEN 'DOUBLE' THEN 'double'
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
               WHEN 'VARCHAR[]' THEN 'array<string>'
           END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('loan_origination', 'loan_performance', 'field_catalog', 'zero_balance_codes')
)
SELECT p.t AS TABLE_NAME, CAST(ty.pos AS INTEGER) AS POSITION, p.v.c AS COLUMN_NAME, ty.data_type AS DATA_TYPE,
       CAST(p.v.k AS BIGINT) AS NON_NULL, CAST(p.n AS BIGINT) AS ROWS
FROM per_column p JOIN types ty ON ty.t = p.t AND ty.c = p.v.c
