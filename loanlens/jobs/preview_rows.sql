SELECT LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD, DELIVERED_AT, CURRENT_ACTUAL_UPB, CURRENT_LOAN_DELINQUENCY_STATUS
FROM loan_performance
ORDER BY LOAN_SEQUENCE_NUMBER ASC NULLS FIRST, MONTHLY_REPORTING_PERIOD ASC NULLS FIRST, DELIVERED_AT ASC NULLS FIRST, CURRENT_ACTUAL_UPB ASC NULLS FIRST
LIMIT 10
