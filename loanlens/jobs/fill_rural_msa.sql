SELECT LOAN_SEQUENCE_NUMBER,
    CASE WHEN MSA IS NULL OR trim(MSA) = '' THEN 'RURAL' ELSE trim(MSA) END AS MSA
FROM loan_origination
