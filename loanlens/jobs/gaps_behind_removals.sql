WITH records AS (
    SELECT * FROM {clean_origination} WHERE LOAN_SEQUENCE_NUMBER IN (SELECT LOAN_SEQUENCE_NUMBER FROM {drop_unrepairable_loans})
),
missing AS (SELECT CAST(COLUMNS(*) IS NULL AS INTEGER) FROM records),
long AS (SELECT * FROM missing UNPIVOT (is_null FOR field IN (COLUMNS(*))))
SELECT 'origination' AS TABLE_NAME, field AS COLUMN_NAME, count(*) AS ROWS, CAST(sum(is_null) AS BIGINT) AS NULLS, avg(is_null) AS NULL_RATE
FROM long GROUP BY field HAVING sum(is_null) > 0
