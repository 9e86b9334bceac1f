WITH delivered AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD, DELIVERED_AT
            ORDER BY CURRENT_ACTUAL_UPB DESC NULLS LAST, CURRENT_LOAN_DELINQUENCY_STATUS DESC NULLS LAST, LOAN_AGE DESC NULLS LAST, REMAINING_MONTHS_TO_LEGAL_MATURITY DESC NULLS LAST, DEFECT_SETTLEMENT_DATE DESC NULLS LAST, MODIFICATION_FLAG DESC NULLS LAST, ZERO_BALANCE_CODE DESC NULLS LAST, ZERO_BALANCE_EFFECTIVE_DATE DESC NULLS LAST, CURRENT_INTEREST_RATE DESC NULLS LAST, CURRENT_NON_INTEREST_BEARING_UPB DESC NULLS LAST, DUE_DATE_OF_LAST_PAID_INSTALLMENT DESC NULLS LAST, MI_RECOVERIES DESC NULLS LAST, NET_SALE_PROCEEDS DESC NULLS LAST, NON_MI_RECOVERIES DESC NULLS LAST, TOTAL_EXPENSES DESC NULLS LAST, LEGAL_COSTS DESC NULLS LAST, MAINTENANCE_AND_PRESERVATION_COSTS DESC NULLS LAST, TAXES_AND_INSURANCE DESC NULLS LAST, MISCELLANEOUS_EXPENSES DESC NULLS LAST, ACTUAL_LOSS_CALCULATION DESC NULLS LAST, CUMULATIVE_MODIFICATION_COST DESC NULLS LAST, INTEREST_RATE_STEP_INDICATOR DESC NULLS LAST, PAYMENT_DEFERRAL_FLAG DESC NULLS LAST, ESTIMATED_LTV DESC NULLS LAST, ZERO_BALANCE_REMOVAL_UPB DESC NULLS LAST, DELINQUENT_ACCRUED_INTEREST DESC NULLS LAST, DELINQUENCY_DUE_TO_DISASTER DESC NULLS LAST, BORROWER_ASSISTANCE_STATUS_CODE DESC NULLS LAST, CURRENT_MONTH_MODIFICATION_COST DESC NULLS LAST, INTEREST_BEARING_UPB DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST
        ) AS _rn
        FROM loan_performance
    ) WHERE _rn = 1
),
compared AS (
    SELECT *, row(CURRENT_ACTUAL_UPB, CURRENT_LOAN_DELINQUENCY_STATUS, LOAN_AGE, REMAINING_MONTHS_TO_LEGAL_MATURITY, DEFECT_SETTLEMENT_DATE, MODIFICATION_FLAG, ZERO_BALANCE_CODE, ZERO_BALANCE_EFFECTIVE_DATE, CURRENT_INTEREST_RATE, CURRENT_NON_INTEREST_BEARING_UPB, DUE_DATE_OF_LAST_PAID_INSTALLMENT, MI_RECOVERIES, NET_SALE_PROCEEDS, NON_MI_RECOVERIES, TOTAL_EXPENSES, LEGAL_COSTS, MAINTENANCE_AND_PRESERVATION_COSTS, TAXES_AND_INSURANCE, MISCELLANEOUS_EXPENSES, ACTUAL_LOSS_CALCULATION, CUMULATIVE_MODIFICATION_COST, INTEREST_RATE_STEP_INDICATOR, PAYMENT_DEFERRAL_FLAG, ESTIMATED_LTV, ZERO_BALANCE_REMOVAL_UPB, DELINQUENT_ACCRUED_INTEREST, DELINQUENCY_DUE_TO_DISASTER, BORROWER_ASSISTANCE_STATUS_CODE, CURRENT_MONTH_MODIFICATION_COST, INTEREST_BEARING_UPB) AS content,
        lag(row(CURRENT_ACTUAL_UPB, CURRENT_LOAN_DELINQUENCY_STATUS, LOAN_AGE, REMAINING_MONTHS_TO_LEGAL_MATURITY, DEFECT_SETTLEMENT_DATE, MODIFICATION_FLAG, ZERO_BALANCE_CODE, ZERO_BALANCE_EFFECTIVE_DATE, CURRENT_INTEREST_RATE, CURRENT_NON_INTEREST_BEARING_UPB, DUE_DATE_OF_LAST_PAID_INSTALLMENT, MI_RECOVERIES, NET_SALE_PROCEEDS, NON_MI_RECOVERIES, TOTAL_EXPENSES, LEGAL_COSTS, MAINTENANCE_AND_PRESERVATION_COSTS, TAXES_AND_INSURANCE, MISCELLANEOUS_EXPENSES, ACTUAL_LOSS_CALCULATION, CUMULATIVE_MODIFICATION_COST, INTEREST_RATE_STEP_INDICATOR, PAYMENT_DEFERRAL_FLAG, ESTIMATED_LTV, ZERO_BALANCE_REMOVAL_UPB, DELINQUENT_ACCRUED_INTEREST, DELINQUENCY_DUE_TO_DISASTER, BORROWER_ASSISTANCE_STATUS_CODE, CURRENT_MONTH_MODIFICATION_COST, INTEREST_BEARING_UPB)) OVER w AS content_before,
        row_number() OVER w AS nth
    FROM delivered WINDOW w AS (PARTITION BY LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD ORDER BY DELIVERED_AT)
)
SELECT LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD,
    CAST(row_number() OVER w AS INTEGER) AS VERSION, DELIVERED_AT AS VALID_FROM, lead(DELIVERED_AT) OVER w AS VALID_TO,
    CURRENT_ACTUAL_UPB, CURRENT_LOAN_DELINQUENCY_STATUS, LOAN_AGE, REMAINING_MONTHS_TO_LEGAL_MATURITY, DEFECT_SETTLEMENT_DATE, MODIFICATION_FLAG, ZERO_BALANCE_CODE, ZERO_BALANCE_EFFECTIVE_DATE, CURRENT_INTEREST_RATE, CURRENT_NON_INTEREST_BEARING_UPB, DUE_DATE_OF_LAST_PAID_INSTALLMENT, MI_RECOVERIES, NET_SALE_PROCEEDS, NON_MI_RECOVERIES, TOTAL_EXPENSES, LEGAL_COSTS, MAINTENANCE_AND_PRESERVATION_COSTS, TAXES_AND_INSURANCE, MISCELLANEOUS_EXPENSES, ACTUAL_LOSS_CALCULATION, CUMULATIVE_MODIFICATION_COST, INTEREST_RATE_STEP_INDICATOR, PAYMENT_DEFERRAL_FLAG, ESTIMATED_LTV, ZERO_BALANCE_REMOVAL_UPB, DELINQUENT_ACCRUED_INTEREST, DELINQUENCY_DUE_TO_DISASTER, BORROWER_ASSISTANCE_STATUS_CODE, CURRENT_MONTH_MODIFICATION_COST, INTEREST_BEARING_UPB
FROM compared WHERE nth = 1 OR content IS DISTINCT FROM content_before
WINDOW w AS (PARTITION BY LOAN_SEQUENCE_NUMBER, MONTHLY_REPORTING_PERIOD ORDER BY DELIVERED_AT)
