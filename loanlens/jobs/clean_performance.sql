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
        DELIVERED_AT AS delivered
    FROM s
),
lk AS (
    SELECT LOAN_SEQUENCE_NUMBER AS k, ORIGINAL_LOAN_TERM AS term, ORIGINAL_UPB AS upb, LTV AS ltv FROM (
        SELECT *, row_number() OVER (PARTITION BY LOAN_SEQUENCE_NUMBER ORDER BY delivered DESC, CREDIT_SCORE DESC NULLS LAST, FIRST_TIME_HOMEBUYER_FLAG DESC NULLS LAST, MSA DESC NULLS LAST, MI_PERCENTAGE DESC NULLS LAST, NUMBER_OF_UNITS DESC NULLS LAST, OCCUPANCY_STATUS DESC NULLS LAST, OCLTV DESC NULLS LAST, DTI DESC NULLS LAST, ORIGINAL_UPB DESC NULLS LAST, LTV DESC NULLS LAST, ORIGINAL_INTEREST_RATE DESC NULLS LAST, CHANNEL DESC NULLS LAST, PPM_FLAG DESC NULLS LAST, PRODUCT_TYPE DESC NULLS LAST, STATE DESC NULLS LAST, PROPERTY_TYPE DESC NULLS LAST, POSTAL_CODE DESC NULLS LAST, LOAN_SEQUENCE_NUMBER DESC NULLS LAST, LOAN_PURPOSE DESC NULLS LAST, ORIGINAL_LOAN_TERM DESC NULLS LAST, NUMBER_OF_BORROWERS DESC NULLS LAST, SELLER_NAME DESC NULLS LAST, SERVICER_NAME DESC NULLS LAST, SUPER_CONFORMING_FLAG DESC NULLS LAST, PRE_RELIEF_REFI_LOAN_SEQ DESC NULLS LAST, PROGRAM_INDICATOR DESC NULLS LAST, RELIEF_REFINANCE_INDICATOR DESC NULLS LAST, PROPERTY_VALUATION_METHOD DESC NULLS LAST, IO_FLAG DESC NULLS LAST, MORTGAGE_INSURANCE_CANCELLATION DESC NULLS LAST, IS_MISSING_CREDIT_SCORE DESC NULLS LAST, IS_MISSING_DTI DESC NULLS LAST) AS rn
        FROM clean
    ) WHERE rn = 1
),
rep0 AS (
    SELECT p.*, lk.term, lk.upb, lk.ltv,
        CASE WHEN lk.ltv IS NULL OR lk.ltv = 0 THEN NULL ELSE CAST(lk.upb AS DOUBLE) / (CAST(lk.ltv AS DOUBLE) / 100.0) END AS pv
    FROM loan_performance p LEFT JOIN lk ON p.LOAN_SEQUENCE_NUMBER = lk.k
),
rep AS (
    SELECT *,
        coalesce(REMAINING_MONTHS_TO_LEGAL_MATURITY, term - LOAN_AGE) AS rem,
        REMAINING_MONTHS_TO_LEGAL_MATURITY IS NULL AND (term - LOAN_AGE) IS NOT NULL AS imputed,
        coalesce(CASE WHEN ESTIMATED_LTV = 999 THEN NULL ELSE ESTIMATED_LTV END,
                 CASE WHEN pv IS NULL OR pv = 0 THEN NULL ELSE CAST(CURRENT_ACTUAL_UPB AS DOUBLE) / pv * 100.0 END) AS eltv
    FROM rep0
),
bad AS (
    SELECT LOAN_SEQUENCE_NUMBER, count(*) AS panel_rows, count(*) FILTER (WHERE eltv IS NULL) AS null_rows
    FROM rep GROUP BY 1 HAVING count(*) FILTER (WHERE eltv IS NULL) > 0
),
left_loans AS (SELECT * FROM clean c WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.LOAN_SEQUENCE_NUMBER = c.LOAN_SEQUENCE_NUMBER)),
mi_med AS (SELECT median(MI_PERCENTAGE) FILTER (WHERE LTV > 80) AS m FROM left_loans),
final AS (
    SELECT * REPLACE (
        CASE WHEN MSA IS NULL OR trim(MSA) = '' THEN 'RURAL' ELSE trim(MSA) END AS MSA,
        CAST(CASE WHEN MI_PERCENTAGE IS NOT NULL THEN MI_PERCENTAGE WHEN LTV <= 80 THEN 0 WHEN LTV > 80 THEN (SELECT m FROM mi_med) END AS DOUBLE) AS MI_PERCENTAGE
    ) FROM left_loans
),
clean_panel AS (
    SELECT r.LOAN_SEQUENCE_NUMBER,
        CASE WHEN regexp_full_match(trim(r.MONTHLY_REPORTING_PERIOD), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(r.MONTHLY_REPORTING_PERIOD), 1, 4) AS INTEGER), CAST(substr(trim(r.MONTHLY_REPORTING_PERIOD), 5, 2) AS INTEGER), 1) END AS MONTHLY_REPORTING_PERIOD,
        r.CURRENT_ACTUAL_UPB, r.CURRENT_LOAN_DELINQUENCY_STATUS, r.LOAN_AGE,
        CAST(r.rem AS INTEGER) AS REMAINING_MONTHS_TO_LEGAL_MATURITY,
        CASE WHEN r.MODIFICATION_FLAG IS NULL OR trim(r.MODIFICATION_FLAG) = '' THEN 'N' ELSE r.MODIFICATION_FLAG END AS MODIFICATION_FLAG,
        coalesce(CASE WHEN trim(r.ZERO_BALANCE_CODE) = '' THEN NULL WHEN length(trim(r.ZERO_BALANCE_CODE)) = 1 THEN lpad(trim(r.ZERO_BALANCE_CODE), 2, '0') ELSE trim(r.ZERO_BALANCE_CODE) END, '00') AS ZERO_BALANCE_CODE,
        CASE WHEN regexp_full_match(trim(r.ZERO_BALANCE_EFFECTIVE_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(r.ZERO_BALANCE_EFFECTIVE_DATE), 1, 4) AS INTEGER), CAST(substr(trim(r.ZERO_BALANCE_EFFECTIVE_DATE), 5, 2) AS INTEGER), 1) END AS ZERO_BALANCE_EFFECTIVE_DATE,
        r.CURRENT_INTEREST_RATE, r.CURRENT_NON_INTEREST_BEARING_UPB,
        CASE WHEN regexp_full_match(trim(r.DUE_DATE_OF_LAST_PAID_INSTALLMENT), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(r.DUE_DATE_OF_LAST_PAID_INSTALLMENT), 1, 4) AS INTEGER), CAST(substr(trim(r.DUE_DATE_OF_LAST_PAID_INSTALLMENT), 5, 2) AS INTEGER), 1) END AS DUE_DATE_OF_LAST_PAID_INSTALLMENT,
        CASE WHEN r.INTEREST_RATE_STEP_INDICATOR IS NULL OR trim(r.INTEREST_RATE_STEP_INDICATOR) = '' THEN 'N' ELSE r.INTEREST_RATE_STEP_INDICATOR END AS INTEREST_RATE_STEP_INDICATOR,
        r.PAYMENT_DEFERRAL_FLAG,
        CAST(r.eltv AS DOUBLE) AS ESTIMATED_LTV,
        CASE WHEN r.DELINQUENCY_DUE_TO_DISASTER IS NULL OR trim(r.DELINQUENCY_DUE_TO_DISASTER) = '' THEN 'N' ELSE r.DELINQUENCY_DUE_TO_DISASTER END AS DELINQUENCY_DUE_TO_DISASTER,
        CASE WHEN r.BORROWER_ASSISTANCE_STATUS_CODE IS NULL OR trim(r.BORROWER_ASSISTANCE_STATUS_CODE) = '' THEN 'N' ELSE r.BORROWER_ASSISTANCE_STATUS_CODE END AS BORROWER_ASSISTANCE_STATUS_CODE,
        r.INTEREST_BEARING_UPB,
        CASE WHEN regexp_matches(r.SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(r.SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS VINTAGE
    FROM rep r WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.LOAN_SEQUENCE_NUMBER = r.LOAN_SEQUENCE_NUMBER)
)
SELECT * FROM clean_panel
