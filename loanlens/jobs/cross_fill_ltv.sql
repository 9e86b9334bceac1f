WITH s AS (
    SELECT LOAN_SEQUENCE_NUMBER, CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS LTV, CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS OCLTV FROM loan_origination
)
SELECT LOAN_SEQUENCE_NUMBER, CAST(LTV AS INTEGER) AS LTV, CAST(OCLTV AS INTEGER) AS OCLTV,
    CAST(coalesce(LTV, OCLTV) AS INTEGER) AS LTV_FILLED,
    CAST(coalesce(OCLTV, LTV) AS INTEGER) AS OCLTV_FILLED
FROM s
