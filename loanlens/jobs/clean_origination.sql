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
        CAST(CASE WHEN dti_v IS NULL THEN 1 ELSE 0 END AS INTEGER) AS IS_MISSING_DTI
    FROM s
)
SELECT * FROM clean
