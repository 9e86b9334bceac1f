-- Typed loan records: one row per delivered row, text trimmed with empty text as
-- null, YYYYMM months as dates, sentinel codes kept, tagged with the vintage.
SELECT
    CREDIT_SCORE AS CREDIT_SCORE,
    CASE WHEN regexp_full_match(trim(FIRST_PAYMENT_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(FIRST_PAYMENT_DATE), 1, 4) AS INTEGER), CAST(substr(trim(FIRST_PAYMENT_DATE), 5, 2) AS INTEGER), 1) END AS FIRST_PAYMENT_DATE,
    CASE WHEN trim(FIRST_TIME_HOMEBUYER_FLAG) = '' THEN NULL ELSE trim(FIRST_TIME_HOMEBUYER_FLAG) END AS FIRST_TIME_HOMEBUYER_FLAG,
    CASE WHEN regexp_full_match(trim(MATURITY_DATE), '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(trim(MATURITY_DATE), 1, 4) AS INTEGER), CAST(substr(trim(MATURITY_DATE), 5, 2) AS INTEGER), 1) END AS MATURITY_DATE,
    CASE WHEN trim(MSA) = '' THEN NULL ELSE trim(MSA) END AS MSA,
    MI_PERCENTAGE AS MI_PERCENTAGE,
    NUMBER_OF_UNITS AS NUMBER_OF_UNITS,
    CASE WHEN trim(OCCUPANCY_STATUS) = '' THEN NULL ELSE trim(OCCUPANCY_STATUS) END AS OCCUPANCY_STATUS,
    OCLTV AS OCLTV,
    DTI AS DTI,
    CAST(ORIGINAL_UPB AS DOUBLE) AS ORIGINAL_UPB,
    LTV AS LTV,
    ORIGINAL_INTEREST_RATE AS ORIGINAL_INTEREST_RATE,
    CASE WHEN trim(CHANNEL) = '' THEN NULL ELSE trim(CHANNEL) END AS CHANNEL,
    CASE WHEN trim(PPM_FLAG) = '' THEN NULL ELSE trim(PPM_FLAG) END AS PPM_FLAG,
    CASE WHEN trim(PRODUCT_TYPE) = '' THEN NULL ELSE trim(PRODUCT_TYPE) END AS PRODUCT_TYPE,
    CASE WHEN trim(STATE) = '' THEN NULL ELSE trim(STATE) END AS STATE,
    CASE WHEN trim(PROPERTY_TYPE) = '' THEN NULL ELSE trim(PROPERTY_TYPE) END AS PROPERTY_TYPE,
    CASE WHEN trim(POSTAL_CODE) = '' THEN NULL ELSE trim(POSTAL_CODE) END AS POSTAL_CODE,
    CASE WHEN trim(LOAN_SEQUENCE_NUMBER) = '' THEN NULL ELSE trim(LOAN_SEQUENCE_NUMBER) END AS LOAN_SEQUENCE_NUMBER,
    CASE WHEN trim(LOAN_PURPOSE) = '' THEN NULL ELSE trim(LOAN_PURPOSE) END AS LOAN_PURPOSE,
    ORIGINAL_LOAN_TERM AS ORIGINAL_LOAN_TERM,
    NUMBER_OF_BORROWERS AS NUMBER_OF_BORROWERS,
    CASE WHEN trim(SELLER_NAME) = '' THEN NULL ELSE trim(SELLER_NAME) END AS SELLER_NAME,
    CASE WHEN trim(SERVICER_NAME) = '' THEN NULL ELSE trim(SERVICER_NAME) END AS SERVICER_NAME,
    CASE WHEN trim(SUPER_CONFORMING_FLAG) = '' THEN NULL ELSE trim(SUPER_CONFORMING_FLAG) END AS SUPER_CONFORMING_FLAG,
    CASE WHEN trim(PRE_RELIEF_REFI_LOAN_SEQ) = '' THEN NULL ELSE trim(PRE_RELIEF_REFI_LOAN_SEQ) END AS PRE_RELIEF_REFI_LOAN_SEQ,
    CASE WHEN trim(PROGRAM_INDICATOR) = '' THEN NULL ELSE trim(PROGRAM_INDICATOR) END AS PROGRAM_INDICATOR,
    CASE WHEN trim(RELIEF_REFINANCE_INDICATOR) = '' THEN NULL ELSE trim(RELIEF_REFINANCE_INDICATOR) END AS RELIEF_REFINANCE_INDICATOR,
    CASE WHEN trim(PROPERTY_VALUATION_METHOD) = '' THEN NULL ELSE trim(PROPERTY_VALUATION_METHOD) END AS PROPERTY_VALUATION_METHOD,
    CASE WHEN trim(IO_FLAG) = '' THEN NULL ELSE trim(IO_FLAG) END AS IO_FLAG,
    CASE WHEN trim(MORTGAGE_INSURANCE_CANCELLATION) = '' THEN NULL ELSE trim(MORTGAGE_INSURANCE_CANCELLATION) END AS MORTGAGE_INSURANCE_CANCELLATION,
    CASE WHEN regexp_matches(SOURCE_FILE, '_[^_]*\.txt$') THEN regexp_extract(SOURCE_FILE, '_([^_]*)\.txt$', 1) END AS VINTAGE,
    DELIVERED_AT AS DELIVERED_AT
FROM loan_origination
