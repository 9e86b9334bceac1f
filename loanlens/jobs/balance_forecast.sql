WITH RECURSIVE cut AS (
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
rows AS (
    SELECT LOAN_SEQUENCE_NUMBER AS loan, m, CURRENT_ACTUAL_UPB AS balance, code2,
        CASE WHEN lvl >= 4 THEN '4+' ELSE CAST(lvl AS VARCHAR) END AS bucket,
        (SELECT max(m) FROM feat) AS latest
    FROM feat WHERE m IS NOT NULL
),
moves AS (
    SELECT a.bucket, a.balance, b.balance AS kept, b.code2 AS code, b.bucket AS bucket_after
    FROM rows a JOIN rows b ON b.loan = a.loan AND b.m = a.m + 1
    WHERE a.bucket IS NOT NULL AND a.code2 IS NULL AND a.balance > 0 AND a.m BETWEEN a.latest - 12 AND a.latest - 1
        AND (b.code2 IS NOT NULL OR (b.bucket IS NOT NULL AND b.balance IS NOT NULL))
),
flows AS (
    SELECT bucket, CASE WHEN code = '01' THEN 'PREPAID' WHEN code IN ('02', '03', '09') THEN 'DEFAULTED' ELSE 'OTHER_EXITS' END AS state, balance AS amount
    FROM moves WHERE code IS NOT NULL
    UNION ALL SELECT bucket, bucket_after, kept FROM moves WHERE code IS NULL
    UNION ALL SELECT bucket, 'AMORTISED', balance - kept FROM moves WHERE code IS NULL
),
states AS (SELECT unnest(['0', '1', '2', '3', '4+', 'PREPAID', 'DEFAULTED', 'OTHER_EXITS', 'AMORTISED']) AS state),
held AS (SELECT bucket, sum(balance) AS total FROM moves GROUP BY bucket),
shares AS (
    SELECT f.bucket, f.state, sum(f.amount) / any_value(h.total) AS share FROM flows f JOIN held h ON h.bucket = f.bucket GROUP BY ALL
    UNION ALL SELECT state, state, 1 FROM states WHERE state NOT IN (SELECT bucket FROM held)
),
forecast AS (
    SELECT 0 AS ahead, s.state, coalesce(sum(r.balance), 0) AS balance
    FROM states s LEFT JOIN rows r ON r.bucket = s.state AND r.m = r.latest AND r.code2 IS NULL AND r.balance > 0
    GROUP BY s.state
    UNION ALL
    SELECT f.ahead + 1, x.state, sum(f.balance * x.share)
    FROM forecast f JOIN shares x ON x.bucket = f.state WHERE f.ahead < 24 GROUP BY f.ahead, x.state
)
SELECT CAST(a.ahead AS INTEGER) AS MONTHS_AHEAD, s.state AS STATE, CAST(coalesce(f.balance, 0) AS DOUBLE) AS BALANCE
FROM (SELECT unnest(range(25)) AS ahead) a CROSS JOIN states s LEFT JOIN forecast f ON f.ahead = a.ahead AND f.state = s.state
