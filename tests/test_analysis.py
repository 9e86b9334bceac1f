"""Returns, nearest loans and location rates on made-up loans, against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from helpers import panel
from loanlens.plans.behavioral import feature_panel
from loanlens.plans.drift import feature_drift
from loanlens.plans.locations import encode_locations
from loanlens.plans.returns import loan_yield, rate_of_return


def value(rate, flows):
    return math.fsum(f / (1 + rate) ** k for k, f in enumerate(flows))


def nearest_rate(flows):
    """The sign change of the value nearest to 0 on a fine grid of rates."""
    grid = np.linspace(-0.95, 3, 79_001)
    values = np.array([value(r, flows) for r in grid])
    changes = np.flatnonzero(np.sign(values[:-1]) != np.sign(values[1:]))
    return min((grid[i] for i in changes), key=abs, default=None)


@pytest.mark.parametrize(
    "flows",
    [[-100, 1, 1, 101], [-100, 10, 20, 30], [-100, 60, 60, -15], [-100, 230, -131], [-100, 250, -160], [-100, -5, 3, 90, 0], [-100, 0, 0, 0]],
)
def test_rate_is_the_one_nearest_to_zero(flows):
    got = rate_of_return(np.arange(len(flows)), np.array(flows, dtype=float))
    expected = nearest_rate(flows)
    assert (got is None) == (expected is None)
    if got is not None:
        assert got == pytest.approx(expected, abs=1e-4)
        assert value(got, flows) == pytest.approx(0, abs=1e-9)


def month(loan, period, balance, **more):
    return {"LOAN_SEQUENCE_NUMBER": loan, "MONTHLY_REPORTING_PERIOD": period, "CURRENT_ACTUAL_UPB": balance, "CURRENT_INTEREST_RATE": 12.0, **more}


def test_loan_yield_follows_interest_gaps_and_losses(spark):
    rows = [
        month("A", "202001", 100.0), month("A", "202002", 50.0), month("A", "202004", 7.0, ZERO_BALANCE_CODE="01"), month("A", "202005", 9.0),
        month("B", "202001", 100.0), month("B", "202002", None), month("B", "202003", 0.0, ZERO_BALANCE_CODE="03", ACTUAL_LOSS_CALCULATION=-52.0),
        month("C", "202001", 100.0, ZERO_BALANCE_CODE="01"),  # one row
        month("D", "202001", 0.0), month("D", "202002", 0.0, ZERO_BALANCE_CODE="01"),  # nothing paid
        month("E", "202001", 100.0), month("E", "202002", 99.0),  # still running
    ]
    got = {r.LOAN_SEQUENCE_NUMBER: (r.EXIT_MONTH.month, r.ANNUAL_YIELD) for r in loan_yield(feature_panel(panel(spark, rows))).collect()}
    assert set(got) == set("ABCD")
    assert got["A"][0] == 4 and value(got["A"][1] / 1200, [-100, 51, 0, 51]) == pytest.approx(0, abs=1e-9)
    assert got["B"] == (3, pytest.approx(1200 * (math.sqrt(0.5) - 1)))  # 100 paid, 50 back two months later
    assert got["C"] == (1, None) and got["D"] == (2, None)


def test_location_rates_leave_out_later_and_own_outcomes(spark):
    schema = "LOAN_SEQUENCE_NUMBER string, STATE string, MSA string, POSTAL_CODE string, _start int, _first int, DEFAULT_24M int"
    rows = [
        ("A", "CA", "1", None, 0, 0, 1), ("B", "CA", "2", "90000", 0, 0, 0), ("C", "NY", "1", None, 0, 2, 0),
        ("D", "CA", "1", None, 24, 24, 1),  # A and B are known, C only two months later
        ("E", "NY", "1", None, 30, 1, 1),  # reported long before it began
        ("F", "TX", None, None, None, None, None),
    ]
    got = {r[0]: tuple(r)[1:] for r in encode_locations(spark.createDataFrame(rows, schema), "DEFAULT_24M", weight=2).collect()}
    assert got["A"] == got["B"] == got["C"] == got["F"] == (None, None, None)
    state = (1 + 2 * 0.5) / (2 + 2)
    assert got["D"] == pytest.approx((state, (1 + 2 * state) / 3, (1 + 2 * state) / 3))
    state = (0 + 2 / 3) / (1 + 2)
    assert got["E"] == pytest.approx((state, 2 * state / 3, 2 * state / 3))


def test_drift_is_null_without_values_and_one_for_disjoint_values(spark):
    rows = [
        ("gone", None, "x", 3, 0), ("gone", None, None, 0, 2), ("far", 5.0, None, 4, 0), ("far", -70_000.0, None, 0, 1),
        ("codes", None, "a", 1, 1), ("codes", None, "b", 1, 0), ("codes", None, None, 2, 0),
    ]
    counts = spark.createDataFrame(rows, "FEATURE string, NUMBER double, TEXT string, TRAIN long, LATER long")
    assert {tuple(r) for r in feature_drift(counts).collect()} == {("gone", 0.0, 1.0, None), ("far", 0.0, 0.0, 1.0), ("codes", 0.5, 0.0, 0.5)}
