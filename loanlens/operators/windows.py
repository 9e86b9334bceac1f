"""Per-loan time-series features over the loan-month panel.

Every feature is a window expression partitioned by loan and ordered by the
integer month index, so a whole feature set computed in one ``select`` plans as
one exchange, one sort and one window operator. Run these on a panel already cut
to one row per loan and month: a loan's window partition then holds at most one
row per calendar month, whatever the size of the table.

Trailing frames count rows: ``n`` means the current row and the ``n`` rows
before it (``n + 1`` rows), and gaps in a history stretch the frame. The label
looks forward in calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.catalog import KEY, PREPAID_EXIT_CODE
from loanlens.functions.codes import default_event, delinquency_level, exit_code
from loanlens.functions.months import month_index

M = "_m"  # integer month index of the row
LEVEL = "DPD_LEVEL"
EVENT = "_event"


def loan_window(key: str = KEY):
    return Window.partitionBy(key).orderBy(M)


def trailing(n: int, key: str = KEY):
    return loan_window(key).rowsBetween(-n, Window.currentRow)


def to_date(key: str = KEY):
    return loan_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_history(key: str = KEY):
    return loan_window(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_time_columns(panel: DataFrame, period: str = "MONTHLY_REPORTING_PERIOD") -> DataFrame:
    """Add the month index, the delinquency level and the default event."""
    return panel.withColumns(
        {
            M: month_index(period),
            LEVEL: delinquency_level("CURRENT_LOAN_DELINQUENCY_STATUS"),
            EVENT: default_event("CURRENT_LOAN_DELINQUENCY_STATUS", "ZERO_BALANCE_CODE"),
        }
    )


def max_dpd(n: int) -> Column:
    """Worst level in the trailing frame; null when every level is null."""
    return F.max(F.col(LEVEL)).over(trailing(n))


def rate_dpd(threshold: int, n: int) -> Column:
    """Share of frame rows at ``threshold`` or worse; a null level is not late."""
    return F.avg(F.when(F.col(LEVEL) >= threshold, 1).otherwise(0)).over(trailing(n)).cast("double")


def months_since_dpd1(n: int) -> Column:
    """Calendar months since the latest late row in the frame; ``n`` when none."""
    last_late = F.max(F.when(F.col(LEVEL) >= 1, F.col(M))).over(trailing(n))
    return F.coalesce(F.col(M) - last_late, F.lit(n)).cast("int")


def trend_dpd(rows_back: int) -> Column:
    """Level now minus the level ``rows_back`` rows earlier; positive is worse."""
    return (F.col(LEVEL) - F.lag(F.col(LEVEL), rows_back).over(loan_window())).cast("int")


def ever(cond: Column) -> Column:
    """1 once ``cond`` has held in any row up to this one, else 0."""
    return F.max(F.when(cond, 1).otherwise(0)).over(to_date()).cast("int")


def running_count(cond: Column) -> Column:
    """Rows so far where ``cond`` holds."""
    return F.sum(F.when(cond, 1).otherwise(0)).over(to_date()).cast("int")


def modified() -> Column:
    """A modification in this month (``Y``); ``P`` marks earlier ones and is not counted."""
    return F.trim(F.col("MODIFICATION_FLAG")) == "Y"


def deferred() -> Column:
    return F.trim(F.col("PAYMENT_DEFERRAL_FLAG")) == "Y"


def assisted() -> Column:
    """In a borrower assistance plan: any code other than blank or ``N``."""
    code = F.trim(F.col("BORROWER_ASSISTANCE_STATUS_CODE"))
    return code.isNotNull() & (code != "") & (code != "N")


def default_label(horizon: int = 12) -> Column:
    """1 if a default event occurs 1 to ``horizon`` calendar months ahead; else 0, also
    for rows without a readable month."""
    ahead = F.max(F.col(EVENT)).over(loan_window().rangeBetween(1, horizon))
    return F.when(F.col(M).isNotNull() & (ahead == 1), 1).otherwise(0)


def label_complete(label: Column, horizon: int = 12) -> Column:
    """1 when the label is settled: it is 1, the history reaches ``horizon`` months
    ahead, or the loan prepays (exit code 01) within the horizon."""
    reaches = F.max(F.col(M)).over(whole_history()) >= F.col(M) + horizon
    prepaid = F.max(F.when(exit_code("ZERO_BALANCE_CODE") == PREPAID_EXIT_CODE, 1).otherwise(0)).over(
        loan_window().rangeBetween(1, horizon)
    )
    return F.when((label == 1) | reaches | (F.coalesce(prepaid, F.lit(0)) == 1), 1).otherwise(0)


def behavioral_columns(n: int = 12) -> dict[str, Column]:
    """The twelve behavioural window features (the amortisation pair excluded)."""
    return {
        f"MAX_DPD_{n}": max_dpd(n),
        f"RATE_DPD1_{n}": rate_dpd(1, n),
        f"RATE_DPD2_{n}": rate_dpd(2, n),
        "MOIS_DEPUIS_DPD1": months_since_dpd1(n),
        "TREND_DPD_3M": trend_dpd(3),
        "TREND_DPD_6M": trend_dpd(6),
        "EVER_MODIFIED": ever(modified()),
        "EVER_DEFERRED": ever(deferred()),
        "NB_MODIFICATIONS": running_count(modified()),
        "EVER_ASSISTANCE": ever(assisted()),
    }


def label_columns(horizon: int = 12) -> dict[str, Column]:
    label = default_label(horizon)
    return {
        f"BEHAVIORAL_DEFAULT_{horizon}M": label,
        "IN_DEFAULT": F.col(EVENT).cast("int"),
        "LABEL_COMPLETE": label_complete(label, horizon),
    }
