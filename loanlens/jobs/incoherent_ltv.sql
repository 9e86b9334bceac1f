WITH s AS (
    SELECT LOAN_SEQUENCE_NUMBER, CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS LTV, CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS OCLTV, CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS VINTAGE
    FROM loan_origination
)
SELECT LOAN_SEQUENCE_NUMBER, CAST(LTV AS INTEGER) AS LTV, CAST(OCLTV AS INTEGER) AS OCLTV, VINTAGE
FROM s WHERE OCLTV < LTV
