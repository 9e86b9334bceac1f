"""Scorecard bins against their rules on random and hand-made values."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.operators.binning import numeric_bins, scorecard_bins, text_bins

COUNTS = st.lists(st.tuples(st.integers(1, 200), st.floats(0, 1)), min_size=1, max_size=60)


def _values(counts):
    return [{"values": [i], "loans": n, "defaults": int(n * share)} for i, (n, share) in enumerate(counts)]


@settings(max_examples=300, deadline=None)
@given(COUNTS)
def test_numeric_bins_are_large_enough_and_go_one_way(counts):
    values = _values(counts)
    bins = numeric_bins(values, 0.05)
    total = sum(v["loans"] for v in values)
    assert [x for b in bins for x in b["values"]] == list(range(len(values)))
    assert len(bins) == 1 or all(b["loans"] >= 0.05 * total for b in bins)
    rates = [b["defaults"] / b["loans"] for b in bins]
    assert rates == sorted(rates) or rates == sorted(rates, reverse=True)
    prefix, splits = 0, False
    for v in values[:-1]:
        prefix += v["loans"]
        splits |= prefix >= 0.05 * total and total - prefix >= 0.05 * total
    assert (len(bins) > 1) == splits


@settings(max_examples=300, deadline=None)
@given(COUNTS)
def test_text_bins_are_large_enough_and_hold_each_value_once(counts):
    values = _values(counts)
    bins = text_bins(values, 0.05)
    total = sum(v["loans"] for v in values)
    assert sorted(x for b in bins for x in b["values"]) == list(range(len(values)))
    assert len(bins) == 1 or all(b["loans"] >= 0.05 * total for b in bins)
    if max(v["loans"] for v in values) <= 0.95 * total:
        assert len(bins) > 1


def test_weight_of_evidence_of_small_bins(spark):
    rows = [(1.0, "A", 0)] * 6 + [(1.0, "A", 1)] * 2 + [(2.0, None, 1)] * 2 + [(None, None, 0)] * 2
    loans = spark.createDataFrame(rows, "score double, code string, bad int")
    got = {(r.FEATURE, r.BIN): r for r in scorecard_bins(loans, ["score", "code"], "bad").collect()}
    assert {k: (r.LOWER, r.UPPER, r.LEVELS, r.LOANS, r.DEFAULTS) for k, r in got.items()} == {
        ("score", 1): (None, 2.0, None, 8, 2),
        ("score", 2): (2.0, None, None, 2, 2),
        ("score", 3): (None, None, None, 2, 0),
        ("code", 1): (None, None, ["A"], 8, 2),
        ("code", 2): (None, None, None, 4, 2),
    }
    woe = math.log((6 / 8) / (2 / 4))
    assert math.isclose(got["score", 1].WOE, woe) and got["score", 2].WOE is None and got["score", 3].WOE is None
    assert math.isclose(got["score", 2].IV, (6 / 8 - 2 / 4) * woe)
    assert math.isclose(got["code", 1].IV, (6 / 8 - 2 / 4) * woe + (2 / 8 - 2 / 4) * math.log((2 / 8) / (2 / 4)))
