WITH sc AS (SELECT SELLER_NAME AS v, count(*) AS n FROM loan_origination WHERE SELLER_NAME IS NOT NULL GROUP BY 1),
sv AS (SELECT SERVICER_NAME AS v, count(*) AS n FROM loan_origination WHERE SERVICER_NAME IS NOT NULL GROUP BY 1)
SELECT o.LOAN_SEQUENCE_NUMBER,
    CASE WHEN o.SELLER_NAME IS NULL THEN NULL WHEN sc.n < 100 THEN 'OTHER' ELSE o.SELLER_NAME END AS SELLER_NAME,
    CASE WHEN o.SERVICER_NAME IS NULL THEN NULL WHEN sv.n < 100 THEN 'OTHER' ELSE o.SERVICER_NAME END AS SERVICER_NAME
FROM loan_origination o
LEFT JOIN sc ON o.SELLER_NAME = sc.v
LEFT JOIN sv ON o.SERVICER_NAME = sv.v
