SELECT 'origination' AS TABLE_NAME, LOAN_SEQUENCE_NUMBER, CAST(NULL AS VARCHAR) AS MONTHLY_REPORTING_PERIOD,
    CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS INTEGER) AS CREDIT_SCORE,
    CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS INTEGER) AS MI_PERCENTAGE,
    CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS INTEGER) AS OCLTV,
    CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS INTEGER) AS DTI,
    CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS INTEGER) AS LTV,
    CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS INTEGER) AS NUMBER_OF_UNITS,
    CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS INTEGER) AS NUMBER_OF_BORROWERS,
    CAST(NULL AS DOUBLE) AS ESTIMATED_LTV
FROM loan_origination
UNION ALL
SELECT 'performance', LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    CAST(CASE WHEN ESTIMATED_LTV = 999 THEN NULL ELSE ESTIMATED_LTV END AS DOUBLE)
FROM loan_performance
