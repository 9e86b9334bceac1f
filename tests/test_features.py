"""Window features and the default label on hand-built loan histories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import months, panel
from loanlens.operators import windows as win
from loanlens.plans.behavioral import feature_panel


def _features(df, n=3):
    featured = feature_panel(df).withColumns({**win.behavioral_columns(n), **win.label_columns(12)})
    return featured.orderBy("MONTHLY_REPORTING_PERIOD").collect()


def test_trailing_features_and_label_on_eight_months(spark):
    statuses = ["0", "0", "1", "2", "0", "0", "3", "RA"]
    df = panel(
        spark,
        [
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000001", "MONTHLY_REPORTING_PERIOD": m, "CURRENT_LOAN_DELINQUENCY_STATUS": s}
            for m, s in zip(months("202001", 8), statuses)
        ],
    )
    rows = _features(df)
    assert [r.MAX_DPD_3 for r in rows] == [0, 0, 1, 2, 2, 2, 3, 99]
    assert [round(r.RATE_DPD1_3, 6) for r in rows] == [0, 0, round(1 / 3, 6), 0.5, 0.5, 0.5, 0.5, 0.5]
    assert [r.RATE_DPD2_3 for r in rows] == [0, 0, 0, 0.25, 0.25, 0.25, 0.5, 0.5]
    assert [r.MOIS_DEPUIS_DPD1 for r in rows] == [3, 3, 0, 0, 1, 2, 0, 0]
    assert [r.TREND_DPD_3M for r in rows] == [None, None, None, 2, 0, -1, 1, 99]
    assert [r.BEHAVIORAL_DEFAULT_12M for r in rows] == [1, 1, 1, 1, 1, 1, 1, 0]
    assert [r.IN_DEFAULT for r in rows] == [0, 0, 0, 0, 0, 0, 1, 1]


def test_modification_and_assistance_history(spark):
    flags = ["N", "Y", "P", "Y"]
    codes = [None, "N", "F", "N"]
    df = panel(
        spark,
        [
            {
                "LOAN_SEQUENCE_NUMBER": "F19Q100000002",
                "MONTHLY_REPORTING_PERIOD": m,
                "CURRENT_LOAN_DELINQUENCY_STATUS": "0",
                "MODIFICATION_FLAG": f,
                "BORROWER_ASSISTANCE_STATUS_CODE": c,
            }
            for m, f, c in zip(months("202001", 4), flags, codes)
        ],
    )
    rows = _features(df)
    assert [r.EVER_MODIFIED for r in rows] == [0, 1, 1, 1]
    assert [r.NB_MODIFICATIONS for r in rows] == [0, 1, 1, 2]
    assert [r.EVER_ASSISTANCE for r in rows] == [0, 0, 1, 1]


def test_label_uses_calendar_months_across_gaps(spark):
    df = panel(
        spark,
        [
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000003", "MONTHLY_REPORTING_PERIOD": m, "CURRENT_LOAN_DELINQUENCY_STATUS": s}
            for m, s in (("202001", "0"), ("202002", "0"), ("202102", "3"))
        ],
    )
    rows = _features(df)
    assert [r.BEHAVIORAL_DEFAULT_12M for r in rows] == [0, 1, 0]
    assert [r.LABEL_COMPLETE for r in rows] == [1, 1, 0]


def test_months_since_late_counts_calendar_months(spark):
    df = panel(
        spark,
        [
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000004", "MONTHLY_REPORTING_PERIOD": m, "CURRENT_LOAN_DELINQUENCY_STATUS": s}
            for m, s in (("202001", "1"), ("202009", "0"))
        ],
    )
    rows = _features(df)
    assert [r.MOIS_DEPUIS_DPD1 for r in rows] == [0, 8]


def test_prepayment_settles_the_label(spark):
    df = panel(
        spark,
        [
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000005", "MONTHLY_REPORTING_PERIOD": "202001", "CURRENT_LOAN_DELINQUENCY_STATUS": "0"},
            {
                "LOAN_SEQUENCE_NUMBER": "F19Q100000005",
                "MONTHLY_REPORTING_PERIOD": "202003",
                "CURRENT_LOAN_DELINQUENCY_STATUS": "0",
                "ZERO_BALANCE_CODE": "1",
            },
        ],
    )
    rows = _features(df)
    assert [r.LABEL_COMPLETE for r in rows] == [1, 0]
    assert [r.BEHAVIORAL_DEFAULT_12M for r in rows] == [0, 0]


def test_unknown_status_token_is_not_a_level(spark):
    df = panel(
        spark,
        [
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000006", "MONTHLY_REPORTING_PERIOD": "202001", "CURRENT_LOAN_DELINQUENCY_STATUS": " XX "},
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000006", "MONTHLY_REPORTING_PERIOD": "202002", "CURRENT_LOAN_DELINQUENCY_STATUS": " 2 "},
        ],
    )
    rows = _features(df, n=12)
    assert [r.DPD_LEVEL for r in rows] == [None, 2]
    assert [r.MAX_DPD_12 for r in rows] == [None, 2]


@pytest.mark.parametrize("through", [None, "ZERO_BALANCE_CODE"])
def test_restated_month_keeps_latest_delivery(spark, through):
    import datetime as dt

    df = panel(
        spark,
        [
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000007", "MONTHLY_REPORTING_PERIOD": "202001", "CURRENT_ACTUAL_UPB": 100.0,
             "CURRENT_LOAN_DELINQUENCY_STATUS": "0", "DELIVERED_AT": dt.datetime(2020, 2, 1)},
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000007", "MONTHLY_REPORTING_PERIOD": "202001", "CURRENT_ACTUAL_UPB": 90.0,
             "CURRENT_LOAN_DELINQUENCY_STATUS": "1", "DELIVERED_AT": dt.datetime(2020, 6, 1)},
            {"LOAN_SEQUENCE_NUMBER": "F19Q100000007", "MONTHLY_REPORTING_PERIOD": "202001", "CURRENT_ACTUAL_UPB": 90.0,
             "CURRENT_LOAN_DELINQUENCY_STATUS": "1", "DELIVERED_AT": dt.datetime(2020, 6, 1)},
        ],
    )
    rows = feature_panel(df, through=through).collect()
    assert len(rows) == 1
    assert rows[0].CURRENT_ACTUAL_UPB == 90.0 and rows[0].DPD_LEVEL == 1


def test_features_never_see_later_rows(spark):
    """Rows after a month never change the features of that month."""
    hist = [("202001", "0"), ("202002", "1"), ("202003", "2"), ("202004", "0"), ("202005", "3")]
    full = panel(spark, [{"LOAN_SEQUENCE_NUMBER": "F19Q100000008", "MONTHLY_REPORTING_PERIOD": m,
                          "CURRENT_LOAN_DELINQUENCY_STATUS": s} for m, s in hist])
    cut = full.where(F.col("MONTHLY_REPORTING_PERIOD") <= "202003")
    cols = list(win.behavioral_columns(12))
    a = feature_panel(full).withColumns(win.behavioral_columns(12)).where("MONTHLY_REPORTING_PERIOD <= '2020-03-01'")
    b = feature_panel(cut).withColumns(win.behavioral_columns(12))
    assert sorted(a.select("MONTHLY_REPORTING_PERIOD", *cols).collect()) == sorted(b.select("MONTHLY_REPORTING_PERIOD", *cols).collect())
