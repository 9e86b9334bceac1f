WITH months AS (
    SELECT LOAN_SEQUENCE_NUMBER AS k, year(MONTHLY_REPORTING_PERIOD) * 12 + month(MONTHLY_REPORTING_PERIOD) - 1 AS m, IN_DEFAULT AS ev
    FROM {default_label} WHERE MONTHLY_REPORTING_PERIOD IS NOT NULL
),
firsts AS (SELECT k, min(m) AS first, max(m) AS last, min(m) FILTER (ev = 1) AS event FROM months GROUP BY k),
vintages AS (
    SELECT LOAN_SEQUENCE_NUMBER AS k, arg_max(regexp_extract(SOURCE_FILE, '_([0-9]{4}Q[1-4])\.txt$', 1), DELIVERED_AT) AS vintage
    FROM loan_origination GROUP BY ALL
),
loans AS (
    SELECT LOAN_SEQUENCE_NUMBER AS k, STATE AS state, MSA AS msa, POSTAL_CODE AS postal,
        CAST(vintage[1:4] AS INTEGER) * 12 + (CAST(vintage[6:6] AS INTEGER) - 1) * 3 AS start, first + 24 AS known,
        CASE WHEN event < first + 24 THEN 1 WHEN last >= first + 23 THEN 0 END AS label
    FROM {origination_dataset} LEFT JOIN firsts ON firsts.k = LOAN_SEQUENCE_NUMBER JOIN vintages ON vintages.k = LOAN_SEQUENCE_NUMBER
),
pairs AS (
    SELECT l.k, p.label, p.state IS NOT DISTINCT FROM l.state AS in_state,
        in_state AND p.msa IS NOT DISTINCT FROM l.msa AS in_msa, in_state AND p.postal IS NOT DISTINCT FROM l.postal AS in_postal
    FROM loans l LEFT JOIN loans p ON p.known <= l.start AND p.label IS NOT NULL AND p.k <> l.k
),
states AS (
    SELECT *, avg(label) OVER (PARTITION BY k) AS overall FROM pairs
),
rates AS (
    SELECT k, (coalesce(sum(label) FILTER (in_state), 0) + 100 * any_value(overall)) / (count(label) FILTER (in_state) + 100) AS state_rate,
        coalesce(sum(label) FILTER (in_msa), 0) AS msa_d, count(label) FILTER (in_msa) AS msa_n,
        coalesce(sum(label) FILTER (in_postal), 0) AS postal_d, count(label) FILTER (in_postal) AS postal_n
    FROM states GROUP BY k
)
SELECT k AS LOAN_SEQUENCE_NUMBER, state_rate AS STATE_RATE, (msa_d + 100 * state_rate) / (msa_n + 100) AS MSA_RATE,
    (postal_d + 100 * state_rate) / (postal_n + 100) AS POSTAL_RATE
FROM rates
