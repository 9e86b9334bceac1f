-- The behavioural modelling table: one row per cut loan-month with panel fields,
-- the stage-one loan record (latest per key), trailing delinquency features,
-- amortisation, interactions and the forward twelve-month default label.
WITH s AS (
    SELECT *, CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS vintage,
        CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE) AS score,
        CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE) AS dti_v,
        CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS ltv_v,
        CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS ocltv_v,
        CASE WHEN trim(PROPERTY_TYPE) = '99' THEN NULL ELSE PROPERTY_TYPE END AS ptype
    FROM loan_origination
),
clean AS (
    SELECT
        CAST(coalesce(score, median(score) OVER (PARTITION BY vintage, ptype)) AS DOUBLE) AS CREDIT_SCORE,
        CASE WHEN trim(FIRST_TIME_HOMEBUYER_FLAG) = '9' THEN NULL ELSE FIRST_TIME_HOMEBUYER_FLAG END AS FIRST_TIME_HOMEBUYER_FLAG,
        MSA,
        CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE) AS MI_PERCENTAGE,
        CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS INTEGER) AS NUMBER_OF_UNITS,
        CASE WHEN trim(OCCUPANCY_STATUS) = '9' THEN NULL ELSE OCCUPANCY_STATUS END AS OCCUPANCY_STATUS,
        CAST(coalesce(ocltv_v, ltv_v) AS INTEGER) AS OCLTV,
        CAST(coalesce(dti_v, median(dti_v) OVER (PARTITION BY vintage, ptype)) AS DOUBLE) AS DTI,
        CAST(ORIGINAL_UPB AS DOUBLE) AS ORIGINAL_UPB,
        CAST(coalesce(ltv_v, ocltv_v) AS INTEGER) AS LTV,
        ORIGINAL_INTEREST_RATE,
        CASE WHEN trim(CHANNEL) = '9' THEN NULL ELSE CHANNEL END AS CHANNEL,
        PPM_FLAG, PRODUCT_TYPE, STATE,
        ptype AS PROPERTY_TYPE,
        POSTAL_CODE, LOAN_SEQUENCE_NUMBER,
        CASE WHEN trim(LOAN_PURPOSE) = '9' THEN NULL ELSE LOAN_PURPOSE END AS LOAN_PURPOSE,
        ORIGINAL_LOAN_TERM,
        CAST(coalesce(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END, 1) AS INTEGER) AS NUMBER_OF_BORROWERS,
        SELLER_NAME, SERVICER_NAME,
        CASE WHEN SUPER_CONFORMING_FLAG IS NULL OR trim(SUPER_CONFORMING_FLAG) = '' THEN 'N' ELSE SUPER_CONFORMING_FLAG END AS SUPER_CONFORMING_FLAG,
        PRE_RELIEF_REFI_LOAN_SEQ, PROGRAM_INDICATOR,
        CASE WHEN RELIEF_REFINANCE_INDICATOR IS NULL OR trim(RELIEF_REFINANCE_INDICATOR) = '' THEN 'N' ELSE RELIEF_REFINANCE_INDICATOR END AS RELIEF_REFINANCE_INDICATOR,
        PROPERTY_VALUATION_METHOD, IO_FLAG, MORTGAGE_INSURANCE_CANCELLATION,
        CAST(CASE WHEN score IS NULL THEN 1 ELSE 0 END AS INTEGER) AS IS_MISSING_CREDIT_SCORE,
        CAST(CASE WHEN dti_v IS NULL THEN 1 ELSE 0 END AS INTEGER) AS IS_MISSING_DTI,
        vintage AS VINTAGE,
        DELIVERED_AT
    FROM s
),
loan AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LOAN_SEQUENCE_NUMBER ORDER BY DELIVERED_AT DESC, CREDIT_SCORE DESC NULLS LAST, FIRST_TIME_HOMEBUYER_FLAG DESC NULLS LAST, MSA DESC NULLS LAST, MI_PERCENTAGE DESC NULLS LAST, NUMBER_OF_UNITS DESC NULLS LAST, OCCUPANCY_STATUS DESC NULLS LAST, OCLTV DESC NULLS LAST, DTI DESC NULLS LAST, ORIGINAL_UPB DESC NULLS LAST, LTV DESC NULLS LAST, ORIGINAL_INTEREST_RATE DESC NULLS LAST, CHANNEL DESC NULLS LAST, PPM_FLAG DESC NULLS LAST, PRODUCT_TYPE DESC NULLS LAST, STATE DESC NULLS LAST, PROPERTY_TYPE DESC NULLS LAST, POSTAL_CODE DESC NULLS LAST, LOAN_SEQUENCE_NUMBER DESC NULLS LAST, LOAN_PURPOSE DESC NULLS LAST, ORIGINAL_LOAN_TERM DESC NULLS LAST, NUMBER_OF_BORROWERS DESC NULLS LAST, SELLER_NAME DESC NULLS LAST, SERVICER_NAME DESC NULLS LAST, SUPER_CONFORMING_FLAG DESC NULLS LAST, PRE_RELIEF_REFI_LOAN_SEQ DESC NULLS LAST, PROGRAM_INDICATOR DESC NULLS LAST, RELIEF_REFINANCE_INDICATOR DESC NULLS LAST, PROPERTY_VALUATION_METHOD DESC NULLS LAST, IO_FLAG DESC NULLS LAST, MORTGAGE_INSURANCE_CANCELLATION DESC NULLS LAST, IS_MISSING_CREDIT_SCORE DESC NULLS LAST, IS_MISSING_DTI DESC NULLS LAST, VINTAGE DESC NULLS LAST) AS _rn
        FROM clean
    ) WHERE _rn = 1
),
cut AS (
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
        CASE WHEN trim(LOAN_SEQUENCE_NUMBER) = '' THEN NULL ELSE trim(LOAN_SEQUENCE_NUMBER) END AS k,
        CASE WHEN regexp_full_match(trim(MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 1, 4) AS INTEGER), CAST(substr(trim(MONTHLY_REPORTING_PERIOD), 5, 2) AS INTEGER), 1) END AS period_date,
        CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS vint,
        CASE WHEN trim(CURRENT_LOAN_DELINQUENCY_STATUS) = 'RA' THEN 99 WHEN regexp_full_match(trim(CURRENT_LOAN_DELINQUENCY_STATUS), '[0-9]+') THEN TRY_CAST(trim(CURRENT_LOAN_DELINQUENCY_STATUS) AS INTEGER) END AS lvl,
        CASE WHEN trim(CURRENT_LOAN_DELINQUENCY_STATUS) = 'RA' THEN 1 ELSE 0 END AS reo,
        CASE WHEN trim(ZERO_BALANCE_CODE) = '' THEN NULL WHEN length(trim(ZERO_BALANCE_CODE)) = 1 THEN lpad(trim(ZERO_BALANCE_CODE), 2, '0') ELSE trim(ZERO_BALANCE_CODE) END AS code2
    FROM cut
),
w AS (
    SELECT *,
        year(period_date) * 12 + month(period_date) - 1 AS m,
        CASE WHEN lvl >= 3 OR reo = 1 OR code2 IN ('02', '03', '09') THEN 1 ELSE 0 END AS ev
    FROM lv
),
feat AS (
    SELECT k, period_date, vint, m, lvl, reo, ev, code2,
        CAST(CURRENT_ACTUAL_UPB AS DOUBLE) AS upb,
        CAST(LOAN_AGE AS INTEGER) AS age_i,
        CAST(REMAINING_MONTHS_TO_LEGAL_MATURITY AS INTEGER) AS rem,
        CAST(CURRENT_INTEREST_RATE AS DOUBLE) AS cur_rate,
        CAST(CURRENT_NON_INTEREST_BEARING_UPB AS DOUBLE) AS nib,
        CASE WHEN ESTIMATED_LTV = 999 THEN NULL ELSE CAST(ESTIMATED_LTV AS DOUBLE) END AS eltv,
        CAST(INTEREST_BEARING_UPB AS DOUBLE) AS ib,
        CASE WHEN regexp_full_match(trim(DUE_DATE_OF_LAST_PAID_INSTALLMENT), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN strptime(trim(DUE_DATE_OF_LAST_PAID_INSTALLMENT), '%Y%m')::DATE END AS paid_until,
        nullif(trim(MODIFICATION_FLAG), '') AS MODIFICATION_FLAG_T, nullif(trim(INTEREST_RATE_STEP_INDICATOR), '') AS INTEREST_RATE_STEP_INDICATOR_T, nullif(trim(PAYMENT_DEFERRAL_FLAG), '') AS PAYMENT_DEFERRAL_FLAG_T, nullif(trim(BORROWER_ASSISTANCE_STATUS_CODE), '') AS BORROWER_ASSISTANCE_STATUS_CODE_T, nullif(trim(DELINQUENCY_DUE_TO_DISASTER), '') AS DELINQUENCY_DUE_TO_DISASTER_T,
        max(lvl) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS max_dpd,
        CAST(avg(CASE WHEN lvl >= 1 THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rate1,
        CAST(avg(CASE WHEN lvl >= 2 THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rate2,
        coalesce(m - max(CASE WHEN lvl >= 1 THEN m END) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN 12 PRECEDING AND CURRENT ROW), 12) AS since1,
        lvl - lag(lvl, 3) OVER (PARTITION BY k ORDER BY m) AS trend3,
        lvl - lag(lvl, 6) OVER (PARTITION BY k ORDER BY m) AS trend6,
        max(CASE WHEN trim(MODIFICATION_FLAG) = 'Y' THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ever_mod,
        max(CASE WHEN trim(PAYMENT_DEFERRAL_FLAG) = 'Y' THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ever_def,
        sum(CASE WHEN trim(MODIFICATION_FLAG) = 'Y' THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nb_mod,
        max(CASE WHEN trim(BORROWER_ASSISTANCE_STATUS_CODE) IS NOT NULL AND trim(BORROWER_ASSISTANCE_STATUS_CODE) NOT IN ('', 'N') THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ever_assist,
        coalesce(max(ev) OVER (PARTITION BY k ORDER BY m RANGE BETWEEN 1 FOLLOWING AND 12 FOLLOWING), 0) AS label,
        max(m) OVER (PARTITION BY k) >= m + 12 AS reaches,
        coalesce(max(CASE WHEN code2 = '01' THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY m RANGE BETWEEN 1 FOLLOWING AND 12 FOLLOWING), 0) AS prepaid
    FROM w
),
j AS (
    SELECT feat.*, loan.*,
        CASE WHEN loan.PRODUCT_TYPE = 'ARM' THEN 1 ELSE 0 END AS is_arm,
        CASE WHEN loan.OCCUPANCY_STATUS = 'I' THEN 1 ELSE 0 END AS is_investor,
        CAST(loan.ORIGINAL_UPB AS DOUBLE) AS oupb,
        CAST(loan.ORIGINAL_INTEREST_RATE AS DOUBLE) / 1200.0 AS r,
        CAST(loan.ORIGINAL_LOAN_TERM AS DOUBLE) AS n,
        CAST(feat.age_i AS DOUBLE) AS age
    FROM feat LEFT JOIN loan ON loan.LOAN_SEQUENCE_NUMBER = feat.k
),
aged AS (
    SELECT *, CASE WHEN age IS NOT NULL AND n IS NOT NULL THEN least(greatest(age, 0.0), n) END AS a FROM j
),
amort AS (
    SELECT *,
        CASE WHEN oupb <> 0 THEN upb / oupb END AS ratio,
        CASE
            WHEN n = 0 THEN NULL
            WHEN r = 0 THEN oupb * (1.0 - CASE WHEN n <> 0 THEN a / n END)
            ELSE CASE WHEN pow(1.0 + r, n) - 1.0 <> 0
                      THEN oupb * (pow(1.0 + r, n) - pow(1.0 + r, a)) / (pow(1.0 + r, n) - 1.0) END
        END AS scheduled
    FROM aged
)
SELECT k AS LOAN_SEQUENCE_NUMBER, period_date AS MONTHLY_REPORTING_PERIOD, vint AS VINTAGE,
    upb AS CURRENT_ACTUAL_UPB, age_i AS LOAN_AGE, rem AS REMAINING_MONTHS_TO_LEGAL_MATURITY,
    cur_rate AS CURRENT_INTEREST_RATE, nib AS CURRENT_NON_INTEREST_BEARING_UPB, eltv AS ESTIMATED_LTV,
    ib AS INTEREST_BEARING_UPB, paid_until AS DUE_DATE_OF_LAST_PAID_INSTALLMENT,
    CAST(m - (year(paid_until) * 12 + month(paid_until) - 1) AS INTEGER) AS MONTHS_SINCE_PAID,
    MODIFICATION_FLAG_T AS MODIFICATION_FLAG, INTEREST_RATE_STEP_INDICATOR_T AS INTEREST_RATE_STEP_INDICATOR, PAYMENT_DEFERRAL_FLAG_T AS PAYMENT_DEFERRAL_FLAG, BORROWER_ASSISTANCE_STATUS_CODE_T AS BORROWER_ASSISTANCE_STATUS_CODE, DELINQUENCY_DUE_TO_DISASTER_T AS DELINQUENCY_DUE_TO_DISASTER,
    CAST(lvl AS INTEGER) AS DPD_LEVEL, CAST(reo AS INTEGER) AS IS_REO,
    CREDIT_SCORE, DTI, LTV, OCLTV, MI_PERCENTAGE, ORIGINAL_UPB, ORIGINAL_INTEREST_RATE, ORIGINAL_LOAN_TERM,
    NUMBER_OF_UNITS, NUMBER_OF_BORROWERS, FIRST_TIME_HOMEBUYER_FLAG, OCCUPANCY_STATUS, CHANNEL, PRODUCT_TYPE,
    PROPERTY_TYPE, LOAN_PURPOSE, STATE, IS_MISSING_CREDIT_SCORE, IS_MISSING_DTI,
    CAST(max_dpd AS INTEGER) AS MAX_DPD_12, rate1 AS RATE_DPD1_12, rate2 AS RATE_DPD2_12,
    CAST(since1 AS INTEGER) AS MOIS_DEPUIS_DPD1, CAST(trend3 AS INTEGER) AS TREND_DPD_3M, CAST(trend6 AS INTEGER) AS TREND_DPD_6M,
    CAST(ever_mod AS INTEGER) AS EVER_MODIFIED, CAST(ever_def AS INTEGER) AS EVER_DEFERRED,
    CAST(nb_mod AS INTEGER) AS NB_MODIFICATIONS, CAST(ever_assist AS INTEGER) AS EVER_ASSISTANCE,
    ratio AS RATIO_UPB, scheduled AS UPB_THEORIQUE, scheduled - upb AS ECART_AMORTISSEMENT,
    CAST(is_arm AS INTEGER) AS IS_ARM, CAST(is_investor AS INTEGER) AS IS_INVESTOR,
    CAST(DTI AS DOUBLE) * rate1 AS DTI_x_RATE_DPD1,
    CAST(LTV AS DOUBLE) * ratio AS LTV_x_RATIO_UPB,
    CAST(LTV AS DOUBLE) * (scheduled - upb) AS LTV_x_ECART_AMORT,
    CAST(CREDIT_SCORE AS DOUBLE) * max_dpd AS CREDIT_SCORE_x_MAX_DPD,
    CAST(is_arm * trend3 AS INTEGER) AS IS_ARM_x_TREND_DPD,
    CAST(is_investor * ever_mod AS INTEGER) AS IS_INVESTOR_x_EVER_MODIFIED,
    CAST(label AS INTEGER) AS BEHAVIORAL_DEFAULT_12M,
    CAST(ev AS INTEGER) AS IN_DEFAULT,
    CAST(CASE WHEN label = 1 OR reaches OR prepaid = 1 THEN 1 ELSE 0 END AS INTEGER) AS LABEL_COMPLETE
FROM amort
