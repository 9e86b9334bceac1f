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
ends AS (
    SELECT vintage, LOAN_SEQUENCE_NUMBER,
        coalesce(min(CASE WHEN ev = 1 OR code2 = '01' THEN LOAN_AGE END), max(LOAN_AGE)) AS age
    FROM feat WHERE LOAN_AGE IS NOT NULL GROUP BY ALL
),
outcomes AS (
    SELECT e.vintage, e.LOAN_SEQUENCE_NUMBER, e.age,
        max(CASE WHEN f.ev = 1 THEN 1 ELSE 0 END) AS defaulted,
        max(CASE WHEN f.code2 = '01' THEN 1 ELSE 0 END) AS prepaid
    FROM ends e JOIN feat f
        ON f.LOAN_SEQUENCE_NUMBER = e.LOAN_SEQUENCE_NUMBER AND f.vintage IS NOT DISTINCT FROM e.vintage AND f.LOAN_AGE = e.age
    GROUP BY ALL
),
ages AS (
    SELECT vintage, age, sum(defaulted) AS defaults, sum(CASE WHEN defaulted = 0 THEN prepaid ELSE 0 END) AS prepayments,
        (SELECT count(*) FROM outcomes o WHERE o.vintage IS NOT DISTINCT FROM outcomes.vintage AND o.age >= outcomes.age) AS at_risk
    FROM outcomes GROUP BY vintage, age
),
curve AS (
    SELECT *, product(1 - (defaults + prepayments) / at_risk) OVER (PARTITION BY vintage ORDER BY age) AS remaining FROM ages
),
steps AS (
    SELECT *, coalesce(lag(remaining) OVER (PARTITION BY vintage ORDER BY age), 1) AS before FROM curve
)
SELECT vintage AS VINTAGE, CAST(age AS INTEGER) AS AGE, CAST(at_risk AS BIGINT) AS AT_RISK,
    CAST(defaults AS BIGINT) AS DEFAULTS, CAST(prepayments AS BIGINT) AS PREPAYMENTS, remaining AS REMAINING,
    sum(defaults / at_risk * before) OVER (PARTITION BY vintage ORDER BY age) AS CUM_DEFAULT,
    sum(prepayments / at_risk * before) OVER (PARTITION BY vintage ORDER BY age) AS CUM_PREPAID
FROM steps
