SELECT 'origination' AS TABLE_NAME, 'FIRST_TIME_HOMEBUYER_FLAG' AS COLUMN_NAME, CAST(FIRST_TIME_HOMEBUYER_FLAG AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'OCCUPANCY_STATUS' AS COLUMN_NAME, CAST(OCCUPANCY_STATUS AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'CHANNEL' AS COLUMN_NAME, CAST(CHANNEL AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'PPM_FLAG' AS COLUMN_NAME, CAST(PPM_FLAG AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'PRODUCT_TYPE' AS COLUMN_NAME, CAST(PRODUCT_TYPE AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'PROPERTY_TYPE' AS COLUMN_NAME, CAST(PROPERTY_TYPE AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'LOAN_PURPOSE' AS COLUMN_NAME, CAST(LOAN_PURPOSE AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'SUPER_CONFORMING_FLAG' AS COLUMN_NAME, CAST(SUPER_CONFORMING_FLAG AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'PROGRAM_INDICATOR' AS COLUMN_NAME, CAST(PROGRAM_INDICATOR AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'RELIEF_REFINANCE_INDICATOR' AS COLUMN_NAME, CAST(RELIEF_REFINANCE_INDICATOR AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'PROPERTY_VALUATION_METHOD' AS COLUMN_NAME, CAST(PROPERTY_VALUATION_METHOD AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'IO_FLAG' AS COLUMN_NAME, CAST(IO_FLAG AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'origination' AS TABLE_NAME, 'MORTGAGE_INSURANCE_CANCELLATION' AS COLUMN_NAME, CAST(MORTGAGE_INSURANCE_CANCELLATION AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_origination GROUP BY 3
UNION ALL
SELECT 'performance' AS TABLE_NAME, 'CURRENT_LOAN_DELINQUENCY_STATUS' AS COLUMN_NAME, CAST(CURRENT_LOAN_DELINQUENCY_STATUS AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_performance GROUP BY 3
UNION ALL
SELECT 'performance' AS TABLE_NAME, 'MODIFICATION_FLAG' AS COLUMN_NAME, CAST(MODIFICATION_FLAG AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_performance GROUP BY 3
UNION ALL
SELECT 'performance' AS TABLE_NAME, 'ZERO_BALANCE_CODE' AS COLUMN_NAME, CAST(ZERO_BALANCE_CODE AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_performance GROUP BY 3
UNION ALL
SELECT 'performance' AS TABLE_NAME, 'INTEREST_RATE_STEP_INDICATOR' AS COLUMN_NAME, CAST(INTEREST_RATE_STEP_INDICATOR AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_performance GROUP BY 3
UNION ALL
SELECT 'performance' AS TABLE_NAME, 'PAYMENT_DEFERRAL_FLAG' AS COLUMN_NAME, CAST(PAYMENT_DEFERRAL_FLAG AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_performance GROUP BY 3
UNION ALL
SELECT 'performance' AS TABLE_NAME, 'DELINQUENCY_DUE_TO_DISASTER' AS COLUMN_NAME, CAST(DELINQUENCY_DUE_TO_DISASTER AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_performance GROUP BY 3
UNION ALL
SELECT 'performance' AS TABLE_NAME, 'BORROWER_ASSISTANCE_STATUS_CODE' AS COLUMN_NAME, CAST(BORROWER_ASSISTANCE_STATUS_CODE AS VARCHAR) AS VALUE, CAST(count(*) AS BIGINT) AS ROWS FROM loan_performance GROUP BY 3
