WITH s AS (
    SELECT LOAN_SEQUENCE_NUMBER, CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS LTV, CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS MI FROM loan_origination
),
r AS (
    SELECT *, CASE WHEN LTV > 80 AND (MI IS NULL OR MI = 0) THEN 'HIGH_LTV_NO_MI'
                   WHEN LTV <= 80 AND MI > 0 THEN 'LOW_LTV_WITH_MI' END AS RULE
    FROM s
)
SELECT LOAN_SEQUENCE_NUMBER, CAST(LTV AS INTEGER) AS LTV, CAST(MI AS INTEGER) AS MI_PERCENTAGE, RULE
FROM r WHERE RULE IS NOT NULL
