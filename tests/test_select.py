"""Projection and filter utilities."""

from __future__ import annotations

from helpers import months, panel
from loanlens.operators import select as sel
from loanlens.operators.profile import null_profile
from loanlens.plans.behavioral import feature_panel


def test_keep_columns_follows_frame_order_and_dedupes(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c int, a int, b int")
    assert sel.keep_columns(df, ["a", "c", "a", "zz"]).columns == ["c", "a"]


def test_dedupe_column_names_keeps_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    out = sel.dedupe_column_names(df)
    assert out.columns == ["a", "b"] and tuple(out.first()) == (1, 2)


def test_as_of_and_min_history(spark):
    df = panel(spark, [
        {"LOAN_SEQUENCE_NUMBER": "L1", "MONTHLY_REPORTING_PERIOD": m, "CURRENT_LOAN_DELINQUENCY_STATUS": "0"}
        for m in months("202001", 4)
    ] + [{"LOAN_SEQUENCE_NUMBER": "L2", "MONTHLY_REPORTING_PERIOD": "202003", "CURRENT_LOAN_DELINQUENCY_STATUS": "0"}])
    featured = feature_panel(df)
    assert featured.transform(sel.as_of, "202002").count() == 2
    kept = sel.with_min_history(featured, 2).collect()
    assert sorted((r.LOAN_SEQUENCE_NUMBER, r.MONTHLY_REPORTING_PERIOD.month) for r in kept) == [("L1", 2), ("L1", 3), ("L1", 4)]


def test_drop_empty_columns_drops_only_empty_candidates(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, 5)], "a int, b int, c int")
    assert sel.drop_empty_columns(df, ["b", "c", "zz"]).columns == ["a", "c"]


def test_counts_and_union(spark):
    a = spark.createDataFrame([("K1", 1), ("K1", 2), (None, 3)], "LOAN_SEQUENCE_NUMBER string, v int")
    b = spark.createDataFrame([("K2",)], "LOAN_SEQUENCE_NUMBER string")
    both = sel.union_vintages([a, b])
    assert both.count() == 4
    assert sel.count_loans(both).first().LOANS == 2
    assert sel.count_where(a, a.v > 1).first().ROWS == 2
    assert sel.tag_vintage(b, "2019Q1").first().VINTAGE == "2019Q1"


def test_round_metrics_half_to_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.0635,)], "r double")
    assert [r.r for r in sel.round_metrics(df, ["r"]).collect()] == [0.062, 0.064]


def test_order_panel_sorts_within_ranges(spark):
    df = panel(spark, [
        {"LOAN_SEQUENCE_NUMBER": k, "MONTHLY_REPORTING_PERIOD": m}
        for k in ("B", "A") for m in ("202003", "202001", "202002")
    ])
    rows = sel.order_panel(df).collect()
    ordered = [(r.LOAN_SEQUENCE_NUMBER, r.MONTHLY_REPORTING_PERIOD) for r in rows]
    # Range partitions come back in order, each sorted, so the whole is sorted.
    assert ordered == sorted(ordered) and len(ordered) == 6
