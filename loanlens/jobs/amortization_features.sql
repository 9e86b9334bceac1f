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
p AS (
    SELECT
        CASE WHEN trim(LOAN_SEQUENCE_NUMBER) = '' THEN NULL ELSE trim(LOAN_SEQUENCE_NUMBER) END AS k,
        CASE WHEN regexp_full_match(trim(MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 1, 4) AS INTEGER), CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 5, 2) AS INTEGER), 1) END AS period_date,
        CAST(CURRENT_ACTUAL_UPB AS DOUBLE) AS upb,
        CAST(LOAN_AGE AS DOUBLE) AS age
    FROM cut
),
j AS (
    SELECT p.*,
        CAST(loan.ORIGINAL_UPB AS DOUBLE) AS oupb,
        CAST(loan.ORIGINAL_INTEREST_RATE AS DOUBLE) / 1200.0 AS r,
        CAST(loan.ORIGINAL_LOAN_TERM AS DOUBLE) AS n
    FROM p LEFT JOIN loan ON loan.LOAN_SEQUENCE_NUMBER = p.k
),
a AS (
    SELECT *, CASE WHEN age IS NOT NULL AND n IS NOT NULL THEN least(greatest(age, 0.0), n) END AS a FROM j
),
s AS (
    SELECT *,
        CASE
            WHEN n = 0 THEN NULL
            WHEN r = 0 THEN oupb * (1.0 - CASE WHEN n <> 0 THEN a / n END)
            ELSE CASE WHEN pow(1.0 + r, n) - 1.0 <> 0
                      THEN oupb * (pow(1.0 + r, n) - pow(1.0 + r, a)) / (pow(1.0 + r, n) - 1.0) END
        END AS scheduled
    FROM a
)
SELECT k AS LOAN_SEQUENCE_NUMBER, period_date AS MONTHLY_REPORTING_PERIOD,
    CASE WHEN oupb <> 0 THEN upb / oupb END AS RATIO_UPB,
    scheduled AS UPB_THEORIQUE,
    scheduled - upb AS ECART_AMORTISSEMENT
FROM s
