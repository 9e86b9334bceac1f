SELECT 'origination' AS TABLE_NAME, LOAN_SEQUENCE_NUMBER, CAST(NULL AS VARCHAR) AS MONTHLY_REPORTING_PERIOD,
    CASE WHEN SUPER_CONFORMING_FLAG IS NULL OR trim(SUPER_CONFORMING_FLAG) = '' THEN 'N' ELSE SUPER_CONFORMING_FLAG END AS SUPER_CONFORMING_FLAG,
    CASE WHEN RELIEF_REFINANCE_INDICATOR IS NULL OR trim(RELIEF_REFINANCE_INDICATOR) = '' THEN 'N' ELSE RELIEF_REFINANCE_INDICATOR END AS RELIEF_REFINANCE_INDICATOR,
    CAST(NULL AS VARCHAR) AS MODIFICATION_FLAG, CAST(NULL AS VARCHAR) AS INTEREST_RATE_STEP_INDICATOR,
    CAST(NULL AS VARCHAR) AS DELINQUENCY_DUE_TO_DISASTER, CAST(NULL AS VARCHAR) AS BORROWER_ASSISTANCE_STATUS_CODE
FROM loan_origination
UNION ALL
SELECT 'performance', LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD,
    CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
    CASE WHEN MODIFICATION_FLAG IS NULL OR trim(MODIFICATION_FLAG) = '' THEN 'N' ELSE MODIFICATION_FLAG END,
    CASE WHEN INTEREST_RATE_STEP_INDICATOR IS NULL OR trim(INTEREST_RATE_STEP_INDICATOR) = '' THEN 'N' ELSE INTEREST_RATE_STEP_INDICATOR END,
    CASE WHEN DELINQUENCY_DUE_TO_DISASTER IS NULL OR trim(DELINQUENCY_DUE_TO_DISASTER) = '' THEN 'N' ELSE DELINQUENCY_DUE_TO_DISASTER END,
    CASE WHEN BORROWER_ASSISTANCE_STATUS_CODE IS NULL OR trim(BORROWER_ASSISTANCE_STATUS_CODE) = '' THEN 'N' ELSE BORROWER_ASSISTANCE_STATUS_CODE END
FROM loan_performance
