SELECT 'origination' AS TABLE_NAME, CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS VINTAGE, CAST(count(*) AS BIGINT) AS ROWS,
    CAST(count(DISTINCT LOAN_SEQUENCE_NUMBER) AS BIGINT) AS LOANS,
    min(CASE WHEN regexp_full_match(trim(FIRST_PAYMENT_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(FIRST_PAYMENT_DATE), 1, 4) AS INTEGER), CAST(substr(trim(FIRST_PAYMENT_DATE), 5, 2) AS INTEGER), 1) END) AS FIRST_MONTH, max(CASE WHEN regexp_full_match(trim(FIRST_PAYMENT_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(FIRST_PAYMENT_DATE), 1, 4) AS INTEGER), CAST(substr(trim(FIRST_PAYMENT_DATE), 5, 2) AS INTEGER), 1) END) AS LAST_MONTH
FROM loan_origination GROUP BY 2
UNION ALL
SELECT 'performance', CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END, CAST(count(*) AS BIGINT), CAST(count(DISTINCT LOAN_SEQUENCE_NUMBER) AS BIGINT),
    min(CASE WHEN regexp_full_match(trim(MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 1, 4) AS INTEGER), CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 5, 2) AS INTEGER), 1) END), max(CASE WHEN regexp_full_match(trim(MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 1, 4) AS INTEGER), CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 5, 2) AS INTEGER), 1) END)
FROM loan_performance GROUP BY 2
