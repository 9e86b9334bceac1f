"""Paths to default on a few made-up loans, with results worked out by hand."""

from __future__ import annotations

from helpers import panel
from loanlens.plans.behavioral import feature_panel
from loanlens.plans.paths import paths_to_default


def row(loan, month, status, **more):
    return {"LOAN_SEQUENCE_NUMBER": loan, "MONTHLY_REPORTING_PERIOD": month, "CURRENT_LOAN_DELINQUENCY_STATUS": status, **more}


def test_signs_count_in_order_and_only_before_the_first_default(spark):
    rows = [
        row("A", "202001", "1"), row("A", "202002", "2", MODIFICATION_FLAG="Y"), row("A", "202003", "3"), row("A", "202004", "1"),
        row("B", "202001", "2"), row("B", "202002", "1"), row("B", "202005", "RA"),
        row("C", "201801", "1"), row("C", "202001", "0"), row("C", "202002", "4"),  # a sign too long ago
        row("D", "202001", "5"),  # nothing known before
        row("E", "202001", "1"), row("E", "202002", "2"),  # no default
    ]
    got = {tuple(r.PATH): (r.LOANS, round(r.SHARE, 6)) for r in paths_to_default(feature_panel(panel(spark, rows)), least_share=0.3).collect()}
    assert got == {
        ("DPD1",): (2, 0.666667), ("DPD2",): (2, 0.666667), ("MODIFIED",): (1, 0.333333),
        ("DPD1", "DPD2"): (1, 0.333333), ("DPD1", "MODIFIED"): (1, 0.333333), ("DPD2", "DPD1"): (1, 0.333333),
    }
