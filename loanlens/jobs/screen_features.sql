-- Per vintage, coverage, distinct values, mean and sample deviation of each
-- cleaned loan column (mean and deviation for numeric columns only). The cleaned
-- table is the stage-one loan table, stated as in clean_origination.sql.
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
        vintage AS VINTAGE
    FROM s
),
g AS (
    SELECT VINTAGE, count(*) AS _rows, [
        struct_pack(c := 'CREDIT_SCORE', n := count(CREDIT_SCORE), d := count(DISTINCT CREDIT_SCORE), m := avg(CAST(CREDIT_SCORE AS DOUBLE)), s := stddev_samp(CAST(CREDIT_SCORE AS DOUBLE))),
        struct_pack(c := 'FIRST_TIME_HOMEBUYER_FLAG', n := count(FIRST_TIME_HOMEBUYER_FLAG), d := count(DISTINCT FIRST_TIME_HOMEBUYER_FLAG), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'MSA', n := count(MSA), d := count(DISTINCT MSA), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'MI_PERCENTAGE', n := count(MI_PERCENTAGE), d := count(DISTINCT MI_PERCENTAGE), m := avg(CAST(MI_PERCENTAGE AS DOUBLE)), s := stddev_samp(CAST(MI_PERCENTAGE AS DOUBLE))),
        struct_pack(c := 'NUMBER_OF_UNITS', n := count(NUMBER_OF_UNITS), d := count(DISTINCT NUMBER_OF_UNITS), m := avg(CAST(NUMBER_OF_UNITS AS DOUBLE)), s := stddev_samp(CAST(NUMBER_OF_UNITS AS DOUBLE))),
        struct_pack(c := 'OCCUPANCY_STATUS', n := count(OCCUPANCY_STATUS), d := count(DISTINCT OCCUPANCY_STATUS), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'OCLTV', n := count(OCLTV), d := count(DISTINCT OCLTV), m := avg(CAST(OCLTV AS DOUBLE)), s := stddev_samp(CAST(OCLTV AS DOUBLE))),
        struct_pack(c := 'DTI', n := count(DTI), d := count(DISTINCT DTI), m := avg(CAST(DTI AS DOUBLE)), s := stddev_samp(CAST(DTI AS DOUBLE))),
        struct_pack(c := 'ORIGINAL_UPB', n := count(ORIGINAL_UPB), d := count(DISTINCT ORIGINAL_UPB), m := avg(CAST(ORIGINAL_UPB AS DOUBLE)), s := stddev_samp(CAST(ORIGINAL_UPB AS DOUBLE))),
        struct_pack(c := 'LTV', n := count(LTV), d := count(DISTINCT LTV), m := avg(CAST(LTV AS DOUBLE)), s := stddev_samp(CAST(LTV AS DOUBLE))),
        struct_pack(c := 'ORIGINAL_INTEREST_RATE', n := count(ORIGINAL_INTEREST_RATE), d := count(DISTINCT ORIGINAL_INTEREST_RATE), m := avg(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE)), s := stddev_samp(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE))),
        struct_pack(c := 'CHANNEL', n := count(CHANNEL), d := count(DISTINCT CHANNEL), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'PPM_FLAG', n := count(PPM_FLAG), d := count(DISTINCT PPM_FLAG), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'PRODUCT_TYPE', n := count(PRODUCT_TYPE), d := count(DISTINCT PRODUCT_TYPE), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'STATE', n := count(STATE), d := count(DISTINCT STATE), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'PROPERTY_TYPE', n := count(PROPERTY_TYPE), d := count(DISTINCT PROPERTY_TYPE), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'POSTAL_CODE', n := count(POSTAL_CODE), d := count(DISTINCT POSTAL_CODE), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'LOAN_PURPOSE', n := count(LOAN_PURPOSE), d := count(DISTINCT LOAN_PURPOSE), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'ORIGINAL_LOAN_TERM', n := count(ORIGINAL_LOAN_TERM), d := count(DISTINCT ORIGINAL_LOAN_TERM), m := avg(CAST(ORIGINAL_LOAN_TERM AS DOUBLE)), s := stddev_samp(CAST(ORIGINAL_LOAN_TERM AS DOUBLE))),
        struct_pack(c := 'NUMBER_OF_BORROWERS', n := count(NUMBER_OF_BORROWERS), d := count(DISTINCT NUMBER_OF_BORROWERS), m := avg(CAST(NUMBER_OF_BORROWERS AS DOUBLE)), s := stddev_samp(CAST(NUMBER_OF_BORROWERS AS DOUBLE))),
        struct_pack(c := 'SELLER_NAME', n := count(SELLER_NAME), d := count(DISTINCT SELLER_NAME), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'SERVICER_NAME', n := count(SERVICER_NAME), d := count(DISTINCT SERVICER_NAME), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'SUPER_CONFORMING_FLAG', n := count(SUPER_CONFORMING_FLAG), d := count(DISTINCT SUPER_CONFORMING_FLAG), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'PRE_RELIEF_REFI_LOAN_SEQ', n := count(PRE_RELIEF_REFI_LOAN_SEQ), d := count(DISTINCT PRE_RELIEF_REFI_LOAN_SEQ), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'PROGRAM_INDICATOR', n := count(PROGRAM_INDICATOR), d := count(DISTINCT PROGRAM_INDICATOR), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'RELIEF_REFINANCE_INDICATOR', n := count(RELIEF_REFINANCE_INDICATOR), d := count(DISTINCT RELIEF_REFINANCE_INDICATOR), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'PROPERTY_VALUATION_METHOD', n := count(PROPERTY_VALUATION_METHOD), d := count(DISTINCT PROPERTY_VALUATION_METHOD), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'IO_FLAG', n := count(IO_FLAG), d := count(DISTINCT IO_FLAG), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'MORTGAGE_INSURANCE_CANCELLATION', n := count(MORTGAGE_INSURANCE_CANCELLATION), d := count(DISTINCT MORTGAGE_INSURANCE_CANCELLATION), m := CAST(NULL AS DOUBLE), s := CAST(NULL AS DOUBLE)),
        struct_pack(c := 'IS_MISSING_CREDIT_SCORE', n := count(IS_MISSING_CREDIT_SCORE), d := count(DISTINCT IS_MISSING_CREDIT_SCORE), m := avg(CAST(IS_MISSING_CREDIT_SCORE AS DOUBLE)), s := stddev_samp(CAST(IS_MISSING_CREDIT_SCORE AS DOUBLE))),
        struct_pack(c := 'IS_MISSING_DTI', n := count(IS_MISSING_DTI), d := count(DISTINCT IS_MISSING_DTI), m := avg(CAST(IS_MISSING_DTI AS DOUBLE)), s := stddev_samp(CAST(IS_MISSING_DTI AS DOUBLE)))
    ] AS vals
    FROM clean GROUP BY VINTAGE
),
u AS (SELECT VINTAGE, _rows, unnest(vals) AS v FROM g)
SELECT VINTAGE, v.c AS COLUMN_NAME, CAST(v.n AS DOUBLE) / _rows AS COVERAGE, CAST(v.d AS BIGINT) AS "DISTINCT",
    v.m AS MEAN, v.s AS STDDEV
FROM u
