WITH s AS (
    SELECT LOAN_SEQUENCE_NUMBER, CASE WHEN regexp_full_match(trim(FIRST_PAYMENT_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(FIRST_PAYMENT_DATE), 1, 4) AS INTEGER), CAST(substr(trim(FIRST_PAYMENT_DATE), 5, 2) AS INTEGER), 1) END AS fp, ORIGINAL_LOAN_TERM AS term, CASE WHEN regexp_full_match(trim(MATURITY_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MATURITY_DATE), 1, 4) AS INTEGER), CAST(substr(trim(MATURITY_DATE), 5, 2) AS INTEGER), 1) END AS mat
    FROM loan_origination
),
e AS (
    SELECT *, CAST(fp + to_months(term - 1) AS DATE) AS expected FROM s
    WHERE fp IS NOT NULL AND term IS NOT NULL AND mat IS NOT NULL
)
SELECT LOAN_SEQUENCE_NUMBER, fp AS FIRST_PAYMENT_DATE, CAST(term AS INTEGER) AS ORIGINAL_LOAN_TERM, mat AS MATURITY_DATE,
    expected AS EXPECTED_MATURITY,
    CAST((year(mat) * 12 + month(mat)) - (year(expected) * 12 + month(expected)) AS INTEGER) AS GAP_MONTHS
FROM e WHERE expected <> mat
