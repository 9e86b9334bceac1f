"""Row versions and competing risks on a few made-up loans, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from comparing import assert_same_rows, data_dir
from helpers import panel
from loanlens.jobs import tables
from loanlens.operators.dedupe import cut_panel
from loanlens.plans.behavioral import feature_panel
from loanlens.plans.history import as_known_at, row_history
from loanlens.plans.reports import competing_risk_incidence


def row(loan, month, age, status, **more):
    return {"LOAN_SEQUENCE_NUMBER": loan, "MONTHLY_REPORTING_PERIOD": month, "LOAN_AGE": age, "CURRENT_LOAN_DELINQUENCY_STATUS": status, **more}


def test_versions_of_a_restated_month(spark):
    day = lambda n: dt.datetime(2021, 1, n)
    rows = [
        row("A", "202012", 1, "0", CURRENT_ACTUAL_UPB=90.0, DELIVERED_AT=day(1)),
        row("A", "202012", 1, "0", CURRENT_ACTUAL_UPB=90.0, DELIVERED_AT=day(1)),
        row("A", "202012", 1, "0", CURRENT_ACTUAL_UPB=None, DELIVERED_AT=day(1)),
        row("A", "202012", 1, "0", CURRENT_ACTUAL_UPB=90.0, DELIVERED_AT=day(3), SOURCE_FILE="historical_data_time_2020Q1.txt"),
        row("A", "202012", 1, "1", CURRENT_ACTUAL_UPB=90.0, DELIVERED_AT=day(5)),
        row("A", "202012", 1, "0", CURRENT_ACTUAL_UPB=90.0, DELIVERED_AT=day(7)),
        row("A", "202011", 0, None, DELIVERED_AT=day(7)),
    ]
    history = row_history(panel(spark, rows))
    columns = ["MONTHLY_REPORTING_PERIOD", "VERSION", "VALID_FROM", "VALID_TO", "CURRENT_LOAN_DELINQUENCY_STATUS", "CURRENT_ACTUAL_UPB"]
    assert [tuple(r) for r in history.select(*columns).orderBy(*columns[:2]).collect()] == [
        ("202011", 1, day(7), None, None, None),
        ("202012", 1, day(1), day(5), "0", 90.0),
        ("202012", 2, day(5), day(7), "1", 90.0),
        ("202012", 3, day(7), None, "0", 90.0),
    ]
    known = {n: as_known_at(history, F.lit(day(n))).select("VERSION").orderBy("VERSION").collect() for n in (1, 6, 7)}
    assert {n: [r.VERSION for r in rows] for n, rows in known.items()} == {1: [1], 6: [2], 7: [1, 3]}
    assert as_known_at(history, F.lit(dt.datetime(2020, 12, 31))).count() == 0


def test_the_panel_known_at_a_moment_ignores_later_deliveries(spark):
    deliveries = tables.performance(spark, data_dir("sf0.001"))
    history = row_history(deliveries)
    values = [c for c in history.columns if c not in ("VERSION", "VALID_FROM", "VALID_TO")]
    for moment in ("2015-06-30", "2024-12-31", "2100-01-01"):
        at = F.lit(moment).cast("timestamp")
        then = cut_panel(deliveries.where(F.col("DELIVERED_AT") <= at))
        assert_same_rows(as_known_at(history, at).select(*values).collect(), then.select(*values).collect(), moment)


def test_incidence_with_running_loans(spark):
    rows = [
        row("A", "202001", 1, "0"), row("A", "202002", 2, "3"), row("A", "202003", 3, "0", ZERO_BALANCE_CODE="01"),  # defaults at age 2
        row("B", "202001", 1, "0"),  # runs, seen up to age 1
        row("C", "202001", 1, "0"), row("C", "202003", 3, "0", ZERO_BALANCE_CODE="1"),  # prepays at age 3
        row("D", "202003", 3, "0", ZERO_BALANCE_CODE="03"),  # defaults at age 3
        row("E", "202001", None, "5"),  # no age, left out
    ]
    got = competing_risk_incidence(feature_panel(panel(spark, rows), through=None)).orderBy("AGE").collect()
    assert [(r.AGE, r.AT_RISK, r.DEFAULTS, r.PREPAYMENTS) for r in got] == [(1, 4, 0, 0), (2, 3, 1, 0), (3, 2, 1, 1)]
    shares = [round(v, 9) for r in got for v in (r.REMAINING, r.CUM_DEFAULT, r.CUM_PREPAID)]
    third = 1 / 3
    assert shares == [round(v, 9) for v in (1, 0, 0, 2 * third, third, 0, 0, 2 * third, third)]
