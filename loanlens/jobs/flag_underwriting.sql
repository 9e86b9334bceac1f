WITH s AS (
    SELECT LOAN_SEQUENCE_NUMBER, CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS score, CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS dti FROM loan_origination
)
SELECT LOAN_SEQUENCE_NUMBER, CAST(score AS INTEGER) AS CREDIT_SCORE, CAST(dti AS INTEGER) AS DTI,
    CASE WHEN score < 620 THEN 'BELOW_620' WHEN score >= 620 THEN 'OK' END AS SCORE_BAND,
    CASE WHEN dti <= 45 THEN 'OK' WHEN dti <= 50 THEN 'EXCEPTION' WHEN dti > 50 THEN 'ABOVE_50' END AS DTI_BAND
FROM s
