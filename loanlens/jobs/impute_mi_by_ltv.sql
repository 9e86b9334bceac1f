WITH s AS (
    SELECT LOAN_SEQUENCE_NUMBER, CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS ltv, CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE) AS mi
    FROM loan_origination
),
med AS (SELECT median(mi) FILTER (WHERE ltv > 80) AS m FROM s)
SELECT LOAN_SEQUENCE_NUMBER, CAST(ltv AS INTEGER) AS LTV,
    CAST(CASE WHEN mi IS NOT NULL THEN mi WHEN ltv <= 80 THEN 0 WHEN ltv > 80 THEN (SELECT m FROM med) END AS DOUBLE) AS MI_PERCENTAGE
FROM s
