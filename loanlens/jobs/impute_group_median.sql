WITH s AS (
    SELECT *, CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS vintage,
        CASE WHEN trim(PROPERTY_TYPE) = '99' THEN NULL ELSE PROPERTY_TYPE END AS ptype,
        CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE) AS score,
        CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE) AS dti_v
    FROM loan_origination
),
imp AS (
    SELECT *,
        coalesce(score, median(score) OVER (PARTITION BY vintage, ptype)) AS score_i,
        coalesce(dti_v, median(dti_v) OVER (PARTITION BY vintage, ptype)) AS dti_i
    FROM s
)
SELECT LOAN_SEQUENCE_NUMBER, vintage AS VINTAGE, ptype AS PROPERTY_TYPE,
    CAST(score_i AS DOUBLE) AS CREDIT_SCORE, CAST(dti_i AS DOUBLE) AS DTI
FROM imp
