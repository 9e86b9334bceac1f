WITH s AS (
    SELECT *, CASE WHEN regexp_full_match(trim(ZERO_BALANCE_CODE), '[0-9]') THEN '0' || trim(ZERO_BALANCE_CODE) ELSE trim(ZERO_BALANCE_CODE) END AS code
    FROM loan_performance WHERE ZERO_BALANCE_CODE IS NOT NULL
)
SELECT s.LOAN_SEQUENCE_NUMBER, s.MONTHLY_REPORTING_PERIOD, s.code AS CODE, coalesce(z.DESCRIPTION, 'unknown') AS REASON,
    CASE WHEN regexp_full_match(trim(s.ZERO_BALANCE_EFFECTIVE_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(s.ZERO_BALANCE_EFFECTIVE_DATE), 1, 4) AS INTEGER), CAST(substr(trim(s.ZERO_BALANCE_EFFECTIVE_DATE), 5, 2) AS INTEGER), 1) END AS EXIT_MONTH
FROM s LEFT JOIN zero_balance_codes z ON z.ZERO_BALANCE_CODE = s.code
