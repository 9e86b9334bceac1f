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
s AS (
    SELECT LOAN_SEQUENCE_NUMBER, m,
        m - lag(m) OVER (PARTITION BY LOAN_SEQUENCE_NUMBER ORDER BY m ) AS step,
        min(CASE WHEN ZERO_BALANCE_CODE IS NOT NULL THEN m END) OVER (PARTITION BY LOAN_SEQUENCE_NUMBER ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS exit_m
    FROM feat WHERE m IS NOT NULL
)
SELECT LOAN_SEQUENCE_NUMBER, 'GAP' AS PROBLEM,
    make_date(CAST(floor((m - step + 1) / 12) AS INTEGER), CAST((m - step + 1) % 12 + 1 AS INTEGER), 1) AS MONTH,
    CAST(step - 1 AS INTEGER) AS MONTHS
FROM s WHERE step > 1
UNION ALL
SELECT LOAN_SEQUENCE_NUMBER, 'AFTER_EXIT' AS PROBLEM,
    make_date(CAST(floor(m / 12) AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1) AS MONTH,
    CAST(1 AS INTEGER) AS MONTHS
FROM s WHERE m > exit_m
