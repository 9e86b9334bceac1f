"""Forecast and intervals on a few made-up loans, with results worked out by hand or by a plain resampling."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from helpers import panel
from loanlens.plans.behavioral import feature_panel
from loanlens.plans.forecast import balance_forecast, default_rate_intervals


def row(loan, month, status, balance, **more):
    return {"LOAN_SEQUENCE_NUMBER": loan, "MONTHLY_REPORTING_PERIOD": month, "CURRENT_LOAN_DELINQUENCY_STATUS": status, "CURRENT_ACTUAL_UPB": balance, **more}


def test_forecast_repeats_last_years_moves(spark):
    rows = [
        row("A", "202401", "0", 100.0), row("A", "202402", "0", 90.0),
        row("B", "202401", "0", 100.0), row("B", "202402", "1", 100.0),
        row("C", "202401", "0", 200.0), row("C", "202402", "0", 0.0, ZERO_BALANCE_CODE="01"),
        row("D", "202201", "0", 500.0), row("D", "202202", "9", 500.0),  # too long ago
        row("E", "202401", "2", 70.0),  # goes missing: no move
    ]
    got = {(r.MONTHS_AHEAD, r.STATE): r.BALANCE for r in balance_forecast(feature_panel(panel(spark, rows), through="ZERO_BALANCE_CODE"), months=3).collect()}
    assert len(got) == 4 * 9
    nonzero = lambda ahead: {s: round(b, 6) for (a, s), b in got.items() if a == ahead and b}
    assert nonzero(0) == {"0": 90.0, "1": 100.0}
    # Of 400 held by current loans, 90 stayed current, 100 fell behind, 200 was prepaid and 10 amortised.
    assert nonzero(1) == {"0": 20.25, "1": 122.5, "PREPAID": 45.0, "AMORTISED": 2.25}
    assert all(round(sum(b for (a, _), b in got.items() if a == ahead), 6) == 190 for ahead in range(4))


def test_intervals_match_a_plain_resampling_of_loans(spark):
    rng = random.Random(5)
    rows = []
    for loan in range(1500):
        risky = rng.random() < 0.2
        rows += [(rng.choice(["2019Q1", "2019Q2"]) if loan < 3 else f"2019Q{loan % 2 + 1}", f"L{loan}", int(risky and rng.random() < 0.7)) for _ in range(rng.randint(1, 30))]
    rows += [("quiet", "Q", 0)] * 5 + [(None, "N", 1)]
    table = spark.createDataFrame(rows, "VINTAGE string, LOAN_SEQUENCE_NUMBER string, label int")
    got = {r.VINTAGE: r for r in default_rate_intervals(table, "label").collect()}
    assert set(got) == {"2019Q1", "2019Q2", "ALL", "quiet", None}
    assert (got["quiet"].LOWER, got["quiet"].UPPER, got[None].LOWER, got[None].DEFAULT_RATE) == (0, 0, 1, 1)
    for vintage in ("2019Q1", "ALL"):
        loans = defaultdict(lambda: [0, 0])
        for v, loan, label in rows:
            if vintage in ("ALL", v):
                loans[loan][0] += 1
                loans[loan][1] += label
        n, d = np.array(list(loans.values())).T
        picks = np.random.default_rng(1).integers(0, len(n), (2000, len(n)))
        want = np.quantile(d[picks].sum(axis=1) / n[picks].sum(axis=1), [0.025, 0.975])
        r = got[vintage]
        assert (r.LOANS, r.ROWS, r.DEFAULTS) == (len(n), n.sum(), d.sum())
        assert np.allclose([r.LOWER, r.UPPER], want, atol=0.1 * (want[1] - want[0]))
    again = default_rate_intervals(table.repartition(7), "label").collect()
    assert {r.VINTAGE: r for r in again} == got
