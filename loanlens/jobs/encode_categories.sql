SELECT LOAN_SEQUENCE_NUMBER,
    CAST(CASE WHEN OCCUPANCY_STATUS = 'P' THEN 1 ELSE 0 END AS INTEGER) AS OCCUPANCY_STATUS_P,
    CAST(CASE WHEN OCCUPANCY_STATUS = 'S' THEN 1 ELSE 0 END AS INTEGER) AS OCCUPANCY_STATUS_S,
    CAST(CASE WHEN OCCUPANCY_STATUS = 'I' THEN 1 ELSE 0 END AS INTEGER) AS OCCUPANCY_STATUS_I,
    CAST(CASE WHEN CHANNEL = 'R' THEN 1 ELSE 0 END AS INTEGER) AS CHANNEL_R,
    CAST(CASE WHEN CHANNEL = 'B' THEN 1 ELSE 0 END AS INTEGER) AS CHANNEL_B,
    CAST(CASE WHEN CHANNEL = 'C' THEN 1 ELSE 0 END AS INTEGER) AS CHANNEL_C,
    CAST(CASE WHEN CHANNEL = 'T' THEN 1 ELSE 0 END AS INTEGER) AS CHANNEL_T,
    CAST(CASE WHEN LOAN_PURPOSE = 'P' THEN 1 ELSE 0 END AS INTEGER) AS LOAN_PURPOSE_P,
    CAST(CASE WHEN LOAN_PURPOSE = 'C' THEN 1 ELSE 0 END AS INTEGER) AS LOAN_PURPOSE_C,
    CAST(CASE WHEN LOAN_PURPOSE = 'N' THEN 1 ELSE 0 END AS INTEGER) AS LOAN_PURPOSE_N,
    CAST(CASE WHEN PROPERTY_TYPE = 'SF' THEN 1 ELSE 0 END AS INTEGER) AS PROPERTY_TYPE_SF,
    CAST(CASE WHEN PROPERTY_TYPE = 'PU' THEN 1 ELSE 0 END AS INTEGER) AS PROPERTY_TYPE_PU,
    CAST(CASE WHEN PROPERTY_TYPE = 'CO' THEN 1 ELSE 0 END AS INTEGER) AS PROPERTY_TYPE_CO,
    CAST(CASE WHEN PROPERTY_TYPE = 'MH' THEN 1 ELSE 0 END AS INTEGER) AS PROPERTY_TYPE_MH,
    CAST(CASE WHEN PROPERTY_TYPE = 'CP' THEN 1 ELSE 0 END AS INTEGER) AS PROPERTY_TYPE_CP,
    CAST(CASE WHEN PRODUCT_TYPE = 'ARM' THEN 1 ELSE 0 END AS INTEGER) AS PRODUCT_TYPE_ARM
FROM loan_origination
