SELECT 'CREDIT_SCORE' AS COLUMN_NAME, CAST(count(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN CREDIT_SCORE = 9999 THEN NULL ELSE CREDIT_SCORE END AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'MI_PERCENTAGE' AS COLUMN_NAME, CAST(count(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN MI_PERCENTAGE = 999 THEN NULL ELSE MI_PERCENTAGE END AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'NUMBER_OF_UNITS' AS COLUMN_NAME, CAST(count(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN NUMBER_OF_UNITS = 99 THEN NULL ELSE NUMBER_OF_UNITS END AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'OCLTV' AS COLUMN_NAME, CAST(count(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN OCLTV = 999 THEN NULL ELSE OCLTV END AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'DTI' AS COLUMN_NAME, CAST(count(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN DTI = 999 THEN NULL ELSE DTI END AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'ORIGINAL_UPB' AS COLUMN_NAME, CAST(count(CAST(ORIGINAL_UPB AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(ORIGINAL_UPB AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(ORIGINAL_UPB AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(ORIGINAL_UPB AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(ORIGINAL_UPB AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(ORIGINAL_UPB AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(ORIGINAL_UPB AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(ORIGINAL_UPB AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'LTV' AS COLUMN_NAME, CAST(count(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'ORIGINAL_INTEREST_RATE' AS COLUMN_NAME, CAST(count(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(ORIGINAL_INTEREST_RATE AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'ORIGINAL_LOAN_TERM' AS COLUMN_NAME, CAST(count(CAST(ORIGINAL_LOAN_TERM AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(ORIGINAL_LOAN_TERM AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(ORIGINAL_LOAN_TERM AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(ORIGINAL_LOAN_TERM AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(ORIGINAL_LOAN_TERM AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(ORIGINAL_LOAN_TERM AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(ORIGINAL_LOAN_TERM AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(ORIGINAL_LOAN_TERM AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
UNION ALL
SELECT 'NUMBER_OF_BORROWERS' AS COLUMN_NAME, CAST(count(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN NUMBER_OF_BORROWERS = 99 THEN NULL ELSE NUMBER_OF_BORROWERS END AS DOUBLE)) AS DOUBLE) AS MAX FROM loan_origination
