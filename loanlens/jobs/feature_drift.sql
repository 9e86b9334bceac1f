WITH cut AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD
            ORDER BY DELIVERED_AT DESC, CURRENT_ACTUAL_UPB DESC NULLS LAST, CURRENT_LOAN_DELINQUENCY_STATUS DESC NULLS LAST, LOAN_AGE DESC NULLS LAST, REMAINING_MONTHS_TO_LEGAL_MATURITY DESC NULLS LAST, DEFECT_SETTLEMENT_DATE DESC NULLS LAST, MODIFICATION_FLAG DESC NULLS LAST, ZERO_BALANCE_CODE DESC NULLS LAST, ZERO_BALANCE_EFFECTIVE_DATE DESC NULLS LAST, CURRENT_INTEREST_RATE DESC NULLS LAST, CURRENT_NON_INTEREST_BEARING_UPB DESC NULLS LAST, DUE_DATE_OF_LAST_PAID_INSTALLMENT DESC NULLS LAST, MI_RECOVERIES DESC NULLS LAST, NET_SALE_PROCEEDS DESC NULLS LAST, NON_MI_RECOVERIES DESC NULLS LAST, TOTAL_EXPENSES DESC NULLS LAST, LEGAL_COSTS DESC NULLS LAST, MAINTENANCE_AND_PRESERVATION_COSTS DESC NULLS LAST, TAXES_AND_INSURANCE DESC NULLS LAST, MISCELLANEOUS_EXPENSES DESC NULLS LAST, ACTUAL_LOSS_CALCULATION DESC NULLS LAST, CUMULATIVE_MODIFICATION_COST DESC NULLS LAST, INTEREST_RATE_STEP_INDICATOR DESC NULLS LAST, PAYMENT_DEFERRAL_FLAG DESC NULLS LAST, ESTIMATED_LTV DESC NULLS LAST, ZERO_BALANCE_REMOVAL_UPB DESC NULLS LAST, DELINQUENT_ACCRUED_INTEREST DESC NULLS LAST, DELINQUENCY_DUE_TO_DISASTER DESC NULLS LAST, BORROWER_ASSISTANCE_STATUS_CODE DESC NULLS LAST, CURRENT_MONTH_MODIFICATION_COST DESC NULLS LAST, INTEREST_BEARING_UPB DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST
        ) AS _rn
        FROM loan_performance
    ) WHERE _rn = 1
),
loan AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY LOAN_SEQUENCE_NUMBER
            ORDER BY DELIVERED_AT DESC, CREDIT_SCORE DESC NULLS LAST, FIRST_PAYMENT_DATE DESC NULLS LAST, FIRST_TIME_HOMEBUYER_FLAG DESC NULLS LAST, MATURITY_DATE DESC NULLS LAST, MSA DESC NULLS LAST, MI_PERCENTAGE DESC NULLS LAST, NUMBER_OF_UNITS DESC NULLS LAST, OCCUPANCY_STATUS DESC NULLS LAST, OCLTV DESC NULLS LAST, DTI DESC NULLS LAST, ORIGINAL_UPB DESC NULLS LAST, LTV DESC NULLS LAST, ORIGINAL_INTEREST_RATE DESC NULLS LAST, CHANNEL DESC NULLS LAST, PPM_FLAG DESC NULLS LAST, PRODUCT_TYPE DESC NULLS LAST, STATE DESC NULLS LAST, PROPERTY_TYPE DESC NULLS LAST, POSTAL_CODE DESC NULLS LAST, LOAN_SEQUENCE_NUMBER DESC NULLS LAST, LOAN_PURPOSE DESC NULLS LAST, ORIGINAL_LOAN_TERM DESC NULLS LAST, NUMBER_OF_BORROWERS DESC NULLS LAST, SELLER_NAME DESC NULLS LAST, SERVICER_NAME DESC NULLS LAST, SUPER_CONFORMING_FLAG DESC NULLS LAST, PRE_RELIEF_REFI_LOAN_SEQ DESC NULLS LAST, PROGRAM_INDICATOR DESC NULLS LAST, RELIEF_REFINANCE_INDICATOR DESC NULLS LAST, PROPERTY_VALUATION_METHOD DESC NULLS LAST, IO_FLAG DESC NULLS LAST, MORTGAGE_INSURANCE_CANCELLATION DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST
        ) AS _rn
        FROM loan_origination
    ) WHERE _rn = 1
),
dated AS (
    SELECT c.* EXCLUDE (SOURCE_FILE, DELIVERED_AT, MONTHLY_REPORTING_PERIOD), l.* EXCLUDE (LOAN_SEQUENCE_NUMBER, SOURCE_FILE, DELIVERED_AT),
        trim(MONTHLY_REPORTING_PERIOD) <= '202212' AS is_train
    FROM cut c LEFT JOIN loan l USING (LOAN_SEQUENCE_NUMBER)
    WHERE regexp_full_match(trim(MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])')
),
texts AS (SELECT is_train, CAST(COLUMNS(* EXCLUDE (is_train)) AS VARCHAR) FROM dated),
long AS (SELECT * FROM texts UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (is_train))))),
typed AS (
    SELECT FIELD_NAME AS feature, is_train, FIELD_TYPE IN ('int', 'money', 'rate') AS numeric,
        CASE WHEN numeric THEN CASE WHEN CAST(v AS DOUBLE) = CAST(MISSING_CODE AS DOUBLE) THEN NULL ELSE CAST(v AS DOUBLE) END END AS x,
        CASE WHEN NOT numeric AND v IS DISTINCT FROM MISSING_CODE THEN v END AS t
    FROM long JOIN field_catalog ON FIELD_NAME = field
    WHERE ROLE = 'feature' AND FIELD_TYPE <> 'month'
),
sides AS (
    SELECT feature, count(*) FILTER (is_train) AS train, count(*) FILTER (NOT is_train) AS later,
        count(coalesce(CAST(x AS VARCHAR), t)) FILTER (is_train) AS train_known, count(coalesce(CAST(x AS VARCHAR), t)) FILTER (NOT is_train) AS later_known
    FROM typed GROUP BY feature
),
value_shares AS (
    SELECT feature, numeric, x, t, count(*) FILTER (is_train) / nullif(any_value(train_known), 0) AS a, count(*) FILTER (NOT is_train) / nullif(any_value(later_known), 0) AS b
    FROM typed JOIN sides USING (feature) WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL
),
summed AS (SELECT *, sum(a - b) OVER (PARTITION BY feature ORDER BY x) AS gap FROM value_shares)
SELECT s.feature AS FEATURE, 1 - any_value(train_known) / any_value(train) AS TRAIN_MISSING, 1 - any_value(later_known) / any_value(later) AS LATER_MISSING,
    CASE WHEN any_value(numeric) THEN max(abs(gap)) ELSE sum(abs(a - b)) / 2 END AS DRIFT
FROM sides s LEFT JOIN summed v ON v.feature = s.feature GROUP BY s.feature
