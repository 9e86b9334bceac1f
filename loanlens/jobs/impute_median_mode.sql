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
SELECT
    coalesce(CREDIT_SCORE, (SELECT median(CREDIT_SCORE) FROM clean)) AS CREDIT_SCORE,
    coalesce(FIRST_TIME_HOMEBUYER_FLAG, (SELECT v FROM (SELECT FIRST_TIME_HOMEBUYER_FLAG AS v, count(*) AS n FROM clean WHERE FIRST_TIME_HOMEBUYER_FLAG IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS FIRST_TIME_HOMEBUYER_FLAG,
    coalesce(MSA, (SELECT v FROM (SELECT MSA AS v, count(*) AS n FROM clean WHERE MSA IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS MSA,
    coalesce(MI_PERCENTAGE, (SELECT median(MI_PERCENTAGE) FROM clean)) AS MI_PERCENTAGE,
    coalesce(NUMBER_OF_UNITS, CAST(trunc((SELECT median(NUMBER_OF_UNITS) FROM clean)) AS INTEGER)) AS NUMBER_OF_UNITS,
    coalesce(OCCUPANCY_STATUS, (SELECT v FROM (SELECT OCCUPANCY_STATUS AS v, count(*) AS n FROM clean WHERE OCCUPANCY_STATUS IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS OCCUPANCY_STATUS,
    coalesce(OCLTV, CAST(trunc((SELECT median(OCLTV) FROM clean)) AS INTEGER)) AS OCLTV,
    coalesce(DTI, (SELECT median(DTI) FROM clean)) AS DTI,
    coalesce(ORIGINAL_UPB, (SELECT median(ORIGINAL_UPB) FROM clean)) AS ORIGINAL_UPB,
    coalesce(LTV, CAST(trunc((SELECT median(LTV) FROM clean)) AS INTEGER)) AS LTV,
    coalesce(ORIGINAL_INTEREST_RATE, (SELECT median(ORIGINAL_INTEREST_RATE) FROM clean)) AS ORIGINAL_INTEREST_RATE,
    coalesce(CHANNEL, (SELECT v FROM (SELECT CHANNEL AS v, count(*) AS n FROM clean WHERE CHANNEL IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS CHANNEL,
    coalesce(PPM_FLAG, (SELECT v FROM (SELECT PPM_FLAG AS v, count(*) AS n FROM clean WHERE PPM_FLAG IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS PPM_FLAG,
    coalesce(PRODUCT_TYPE, (SELECT v FROM (SELECT PRODUCT_TYPE AS v, count(*) AS n FROM clean WHERE PRODUCT_TYPE IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS PRODUCT_TYPE,
    coalesce(STATE, (SELECT v FROM (SELECT STATE AS v, count(*) AS n FROM clean WHERE STATE IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS STATE,
    coalesce(PROPERTY_TYPE, (SELECT v FROM (SELECT PROPERTY_TYPE AS v, count(*) AS n FROM clean WHERE PROPERTY_TYPE IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS PROPERTY_TYPE,
    coalesce(POSTAL_CODE, (SELECT v FROM (SELECT POSTAL_CODE AS v, count(*) AS n FROM clean WHERE POSTAL_CODE IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS POSTAL_CODE,
    coalesce(LOAN_SEQUENCE_NUMBER, (SELECT v FROM (SELECT LOAN_SEQUENCE_NUMBER AS v, count(*) AS n FROM clean WHERE LOAN_SEQUENCE_NUMBER IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS LOAN_SEQUENCE_NUMBER,
    coalesce(LOAN_PURPOSE, (SELECT v FROM (SELECT LOAN_PURPOSE AS v, count(*) AS n FROM clean WHERE LOAN_PURPOSE IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS LOAN_PURPOSE,
    coalesce(ORIGINAL_LOAN_TERM, CAST(trunc((SELECT median(ORIGINAL_LOAN_TERM) FROM clean)) AS INTEGER)) AS ORIGINAL_LOAN_TERM,
    coalesce(NUMBER_OF_BORROWERS, CAST(trunc((SELECT median(NUMBER_OF_BORROWERS) FROM clean)) AS INTEGER)) AS NUMBER_OF_BORROWERS,
    coalesce(SELLER_NAME, (SELECT v FROM (SELECT SELLER_NAME AS v, count(*) AS n FROM clean WHERE SELLER_NAME IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS SELLER_NAME,
    coalesce(SERVICER_NAME, (SELECT v FROM (SELECT SERVICER_NAME AS v, count(*) AS n FROM clean WHERE SERVICER_NAME IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS SERVICER_NAME,
    coalesce(SUPER_CONFORMING_FLAG, (SELECT v FROM (SELECT SUPER_CONFORMING_FLAG AS v, count(*) AS n FROM clean WHERE SUPER_CONFORMING_FLAG IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS SUPER_CONFORMING_FLAG,
    coalesce(PRE_RELIEF_REFI_LOAN_SEQ, (SELECT v FROM (SELECT PRE_RELIEF_REFI_LOAN_SEQ AS v, count(*) AS n FROM clean WHERE PRE_RELIEF_REFI_LOAN_SEQ IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS PRE_RELIEF_REFI_LOAN_SEQ,
    coalesce(PROGRAM_INDICATOR, (SELECT v FROM (SELECT PROGRAM_INDICATOR AS v, count(*) AS n FROM clean WHERE PROGRAM_INDICATOR IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS PROGRAM_INDICATOR,
    coalesce(RELIEF_REFINANCE_INDICATOR, (SELECT v FROM (SELECT RELIEF_REFINANCE_INDICATOR AS v, count(*) AS n FROM clean WHERE RELIEF_REFINANCE_INDICATOR IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS RELIEF_REFINANCE_INDICATOR,
    coalesce(PROPERTY_VALUATION_METHOD, (SELECT v FROM (SELECT PROPERTY_VALUATION_METHOD AS v, count(*) AS n FROM clean WHERE PROPERTY_VALUATION_METHOD IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS PROPERTY_VALUATION_METHOD,
    coalesce(IO_FLAG, (SELECT v FROM (SELECT IO_FLAG AS v, count(*) AS n FROM clean WHERE IO_FLAG IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS IO_FLAG,
    coalesce(MORTGAGE_INSURANCE_CANCELLATION, (SELECT v FROM (SELECT MORTGAGE_INSURANCE_CANCELLATION AS v, count(*) AS n FROM clean WHERE MORTGAGE_INSURANCE_CANCELLATION IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS MORTGAGE_INSURANCE_CANCELLATION,
    coalesce(IS_MISSING_CREDIT_SCORE, CAST(trunc((SELECT median(IS_MISSING_CREDIT_SCORE) FROM clean)) AS INTEGER)) AS IS_MISSING_CREDIT_SCORE,
    coalesce(IS_MISSING_DTI, CAST(trunc((SELECT median(IS_MISSING_DTI) FROM clean)) AS INTEGER)) AS IS_MISSING_DTI
FROM clean
