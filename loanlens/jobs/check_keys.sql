WITH o AS (
    SELECT LOAN_SEQUENCE_NUMBER, count(*) AS n, count(DISTINCT loan_origination) AS d
    FROM loan_origination GROUP BY 1
),
p AS (
    SELECT LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD, count(*) AS n, count(DISTINCT loan_performance) AS d
    FROM loan_performance GROUP BY 1, 2
)
SELECT 'origination' AS TABLE_NAME, LOAN_SEQUENCE_NUMBER, CAST(NULL AS VARCHAR) AS MONTH, CAST(n AS BIGINT) AS ROWS, CAST(d AS BIGINT) AS DISTINCT_ROWS
FROM o WHERE n > 1
UNION ALL
SELECT 'performance', LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD, CAST(n AS BIGINT), CAST(d AS BIGINT)
FROM p WHERE n > 1
