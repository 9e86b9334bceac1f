WITH cut AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD
            ORDER BY DELIVERED_AT DESC, CURRENT_ACTUAL_UPB DESC NULLS LAST, CURRENT_LOAN_DELINQUENCY_STATUS DESC NULLS LAST, LOAN_AGE DESC NULLS LAST, REMAINING_MONTHS_TO_LEGAL_MATURITY DESC NULLS LAST, DEFECT_SETTLEMENT_DATE DESC NULLS LAST, MODIFICATION_FLAG DESC NULLS LAST, ZERO_BALANCE_CODE DESC NULLS LAST, ZERO_BALANCE_EFFECTIVE_DATE DESC NULLS LAST, CURRENT_INTEREST_RATE DESC NULLS LAST, CURRENT_NON_INTEREST_BEARING_UPB DESC NULLS LAST, DUE_DATE_OF_LAST_PAID_INSTALLMENT DESC NULLS LAST, MI_RECOVERIES DESC NULLS LAST, NET_SALE_PROCEEDS DESC NULLS LAST, NON_MI_RECOVERIES DESC NULLS LAST, TOTAL_EXPENSES DESC NULLS LAST, LEGAL_COSTS DESC NULLS LAST, MAINTENANCE_AND_PRESERVATION_COSTS DESC NULLS LAST, TAXES_AND_INSURANCE DESC NULLS LAST, MISCELLANEOUS_EXPENSES DESC NULLS LAST, ACTUAL_LOSS_CALCULATION DESC NULLS LAST, CUMULATIVE_MODIFICATION_COST DESC NULLS LAST, INTEREST_RATE_STEP_INDICATOR DESC NULLS LAST, PAYMENT_DEFERRAL_FLAG DESC NULLS LAST, ESTIMATED_LTV DESC NULLS LAST, ZERO_BALANCE_REMOVAL_UPB DESC NULLS LAST, DELINQUENT_ACCRUED_INTEREST DESC NULLS LAST, DELINQUENCY_DUE_TO_DISASTER DESC NULLS LAST, BORROWER_ASSISTANCE_STATUS_CODE DESC NULLS LAST, CURRENT_MONTH_MODIFICATION_COST DESC NULLS LAST, INTEREST_BEARING_UPB DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST
        ) AS _rn
        FROM loan_performance
    ) WHERE _rn = 1
),
lv AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 1, 4) AS INTEGER), CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 5, 2) AS INTEGER), 1) END AS period_date,
        CASE WHEN trim(CURRENT_LOAN_DELINQUENCY_STATUS) = 'RA' THEN 99 WHEN regexp_full_match(trim(CURRENT_LOAN_DELINQUENCY_STATUS), '[0-9]+') THEN TRY_CAST(trim(CURRENT_LOAN_DELINQUENCY_STATUS) AS INTEGER) END AS lvl,
        CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS vintage,
        trim(CURRENT_LOAN_DELINQUENCY_STATUS) AS status_t,
        CASE WHEN trim(ZERO_BALANCE_CODE) = '' THEN NULL WHEN length(trim(ZERO_BALANCE_CODE)) = 1 THEN lpad(trim(ZERO_BALANCE_CODE), 2, '0') ELSE trim(ZERO_BALANCE_CODE) END AS code2
    FROM cut
),
feat AS (
    SELECT *,
        year(period_date) * 12 + month(period_date) - 1 AS m,
        CASE WHEN lvl >= 3 OR status_t = 'RA' OR code2 IN ('02', '03', '09') THEN 1 ELSE 0 END AS ev
    FROM lv
),
firsts AS (SELECT LOAN_SEQUENCE_NUMBER AS loan, min(m) AS first FROM feat WHERE ev = 1 AND m IS NOT NULL GROUP BY ALL),
before AS (
    SELECT f.loan, p.m, [
        CASE WHEN lvl = 1 THEN 'DPD1' END, CASE WHEN lvl = 2 THEN 'DPD2' END,
        CASE WHEN trim(MODIFICATION_FLAG) = 'Y' THEN 'MODIFIED' END, CASE WHEN trim(PAYMENT_DEFERRAL_FLAG) = 'Y' THEN 'DEFERRED' END,
        CASE WHEN trim(BORROWER_ASSISTANCE_STATUS_CODE) NOT IN ('', 'N') THEN 'ASSISTED' END] AS signs
    FROM feat p JOIN firsts f ON f.loan = p.LOAN_SEQUENCE_NUMBER AND p.m BETWEEN f.first - 12 AND f.first - 1
),
seen AS (SELECT * FROM (SELECT DISTINCT loan, m, unnest(signs) AS sign FROM before) WHERE sign IS NOT NULL),
one AS (SELECT loan, [sign] AS path, min(m) AS m FROM seen GROUP BY ALL),
two AS (SELECT o.loan, list_append(o.path, s.sign) AS path, min(s.m) AS m FROM one o JOIN seen s ON s.loan = o.loan AND s.m > o.m GROUP BY ALL),
three AS (SELECT o.loan, list_append(o.path, s.sign) AS path, min(s.m) AS m FROM two o JOIN seen s ON s.loan = o.loan AND s.m > o.m GROUP BY ALL),
four AS (SELECT o.loan, list_append(o.path, s.sign) AS path, min(s.m) AS m FROM three o JOIN seen s ON s.loan = o.loan AND s.m > o.m GROUP BY ALL),
followed AS (SELECT * FROM one UNION ALL SELECT * FROM two UNION ALL SELECT * FROM three UNION ALL SELECT * FROM four),
total AS (SELECT count(DISTINCT loan) AS loans FROM before)
SELECT path AS PATH, count(*) AS LOANS, count(*) / any_value(total.loans) AS SHARE
FROM followed CROSS JOIN total GROUP BY path HAVING count(*) >= 0.05 * any_value(total.loans)
