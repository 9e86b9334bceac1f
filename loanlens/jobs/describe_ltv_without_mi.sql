SELECT CAST(count(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS BIGINT) AS COUNT, CAST(avg(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS MEAN, CAST(stddev_samp(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS STDDEV, CAST(min(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS MIN, CAST(quantile_cont(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE), 0.25) AS DOUBLE) AS P25, CAST(quantile_cont(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE), 0.5) AS DOUBLE) AS P50, CAST(quantile_cont(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE), 0.75) AS DOUBLE) AS P75, CAST(max(CAST(CASE WHEN LTV = 999 THEN NULL ELSE LTV END AS DOUBLE)) AS DOUBLE) AS MAX
FROM loan_origination WHERE MI_PERCENTAGE IS NULL OR MI_PERCENTAGE = 999
