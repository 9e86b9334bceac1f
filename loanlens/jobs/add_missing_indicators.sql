SELECT LOAN_SEQUENCE_NUMBER,
    CAST(CASE WHEN CREDIT_SCORE IS NULL OR CREDIT_SCORE = 9999 THEN 1 ELSE 0 END AS INTEGER) AS IS_MISSING_CREDIT_SCORE,
    CAST(CASE WHEN DTI IS NULL OR DTI = 999 THEN 1 ELSE 0 END AS INTEGER) AS IS_MISSING_DTI
FROM loan_origination
