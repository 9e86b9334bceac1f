WITH s AS (
    SELECT LOAN_SEQUENCE_NUMBER, CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS LTV, CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS OCLTV FROM loan_origination
)
SELECT LOAN_SEQUENCE_NUMBER, CAST(LTV AS INTEGER) AS LTV, CAST(OCLTV AS INTEGER) AS OCLTV,
    CAST(CASE WHEN OCLTV IS NULL OR LTV IS NULL THEN NULL WHEN OCLTV > LTV THEN 1 ELSE 0 END AS INTEGER) AS SECOND_LIEN
FROM s
