"""Window features and the label against a brute-force computation on random
loan histories (random gaps, unknown tokens and nulls included)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import panel
from loanlens.operators import windows as win
from loanlens.plans.behavioral import feature_panel

N = 3
STATUS = st.sampled_from(["0", "1", "2", "3", "5", "RA", "XX", None])


def _level(s):
    if s is None:
        return None
    if s == "RA":
        return 99
    return int(s) if s.isdigit() else None


def _expected(statuses, month_index):
    levels = [_level(s) for s in statuses]
    events = [1 if (lv is not None and lv >= 3) or s == "RA" else 0 for lv, s in zip(levels, statuses)]
    out = []
    for i, m in enumerate(month_index):
        frame = range(max(0, i - N), i + 1)
        present = [levels[j] for j in frame if levels[j] is not None]
        late = [month_index[j] for j in frame if levels[j] is not None and levels[j] >= 1]
        ahead = [events[j] for j, mj in enumerate(month_index) if m + 1 <= mj <= m + 12]
        label = 1 if any(ahead) else 0
        trend = levels[i] - levels[i - 3] if i >= 3 and levels[i] is not None and levels[i - 3] is not None else None
        out.append(
            (
                max(present) if present else None,
                round(sum(1 for j in frame if levels[j] is not None and levels[j] >= 1) / len(frame), 9),
                m - max(late) if late else N,
                trend,
                label,
                events[i],
                1 if label or month_index[-1] >= m + 12 else 0,
            )
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(statuses=st.lists(STATUS, min_size=1, max_size=14), gaps=st.lists(st.integers(1, 4), min_size=14, max_size=14))
def test_features_match_brute_force(spark, statuses, gaps):
    month_index, m = [], 2020 * 12
    for g in gaps[: len(statuses)]:
        m += g
        month_index.append(m)
    texts = [f"{x // 12:04d}{x % 12 + 1:02d}" for x in month_index]
    # Made-up history of one loan for the test.
    df = panel(spark, [
        {"LOAN_SEQUENCE_NUMBER": "F20Q100000001", "MONTHLY_REPORTING_PERIOD": t, "CURRENT_LOAN_DELINQUENCY_STATUS": s}
        for t, s in zip(texts, statuses)
    ])
    rows = (
        feature_panel(df)
        .withColumns({**win.behavioral_columns(N), **win.label_columns(12)})
        .orderBy("MONTHLY_REPORTING_PERIOD")
        .collect()
    )
    got = [
        (r[f"MAX_DPD_{N}"], round(r[f"RATE_DPD1_{N}"], 9), r.MOIS_DEPUIS_DPD1, r.TREND_DPD_3M,
         r.BEHAVIORAL_DEFAULT_12M, r.IN_DEFAULT, r.LABEL_COMPLETE)
        for r in rows
    ]
    assert got == _expected(statuses, month_index)
