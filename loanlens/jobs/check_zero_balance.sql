WITH s AS (
    SELECT *,
        (ZERO_BALANCE_CODE IS NOT NULL AND trim(ZERO_BALANCE_CODE) <> '00') AS has_code,
        ZERO_BALANCE_EFFECTIVE_DATE IS NOT NULL AS has_date
    FROM loan_performance
)
SELECT LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD, ZERO_BALANCE_CODE, ZERO_BALANCE_EFFECTIVE_DATE,
    CASE WHEN has_code THEN 'CODE_WITHOUT_DATE' ELSE 'DATE_WITHOUT_CODE' END AS PROBLEM
FROM s WHERE has_code <> has_date
