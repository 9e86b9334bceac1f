"""Reports and checks on a few made-up loans, with results worked out by hand.

A  falls behind and defaults in its third month, then skips one
B  is repossessed; its second month came with another vintage's file; no loan record
C  defaults at age 7; its later row came with another vintage's file
D  prepays, yet is reported once more
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import loans, panel
from loanlens.jobs import checks, features, pipeline, tables
from loanlens.operators.profile import null_profile

Q1, Q2 = "historical_data_time_2019Q1.txt", "historical_data_time_2019Q2.txt"


def row(loan, month, age, status, balance, ltv=50.0, **more):
    return {
        "LOAN_SEQUENCE_NUMBER": loan, "MONTHLY_REPORTING_PERIOD": month, "LOAN_AGE": age, "SOURCE_FILE": Q1,
        "CURRENT_LOAN_DELINQUENCY_STATUS": status, "CURRENT_ACTUAL_UPB": balance, "ESTIMATED_LTV": ltv, **more,
    }


PANEL = [
    row("A", "202001", 1, "0", 100.0, 999.0),
    row("A", "202002", 2, "1", 90.0),
    row("A", "202003", 3, "3", 90.0),
    row("A", "202005", 5, "0", 80.0, ZERO_BALANCE_CODE=" "),
    row("B", "202001", 1, "0", 50.0, None),
    row("B", "202002", 2, "RA", 50.0, SOURCE_FILE=Q2),
    row("C", "202001", 7, "4", 30.0),
    row("C", "202003", 9, "0", 20.0, SOURCE_FILE=Q2),
    row("D", "202001", 1, "0", 40.0),
    row("D", "202002", 2, "0", 0.0, ZERO_BALANCE_CODE="1", ZERO_BALANCE_EFFECTIVE_DATE="202002", ZERO_BALANCE_REMOVAL_UPB=39.0),
    row("D", "202003", 3, "0", 0.0),
]


def write_tables(spark, rows, loan_rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    panel(spark, rows).write.parquet(f"{folder}/loan_performance.parquet")
    loans(spark, loan_rows).write.parquet(f"{folder}/loan_origination.parquet")
    codes = spark.createDataFrame([("01", "Prepaid"), ("03", "Short sale")], "ZERO_BALANCE_CODE string, DESCRIPTION string")
    codes.write.parquet(f"{folder}/zero_balance_codes.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    records = [
        {"LOAN_SEQUENCE_NUMBER": k, "ORIGINAL_UPB": 200, "LTV": 80, "OCLTV": 80, "ORIGINAL_LOAN_TERM": 360, "STATE": s} for k, s in (("A", "TX"), ("C", "OH"), ("D", "CA"))
    ]
    return write_tables(spark, PANEL, records)


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_default_curves_follow_a_loan_across_vintages(spark, folder):
    got = rows(features.vintage_default_curves(spark, folder), "VINTAGE", "AGE", "LOANS", "DEFAULTED")
    assert got == [
        ("2019Q1", 1, 4, 0), ("2019Q1", 2, 4, 1), ("2019Q1", 3, 4, 2), ("2019Q1", 5, 4, 2), ("2019Q1", 7, 4, 3),
        ("2019Q2", 2, 2, 1), ("2019Q2", 9, 2, 2),
    ]


def test_roll_rates(spark, folder):
    got = rows(features.roll_rate_matrix(spark, folder))
    assert got == [("0", "0", 2, 0.5), ("0", "1", 1, 0.25), ("0", "4+", 1, 0.25), ("1", "3", 1, 1.0)]


def test_continuity(spark, folder):
    got = rows(features.check_panel_continuity(spark, folder))
    assert got == [
        ("A", "GAP", dt.date(2020, 4, 1), 1), ("C", "GAP", dt.date(2020, 2, 1), 1), ("D", "AFTER_EXIT", dt.date(2020, 3, 1), 1),
    ]


def test_exits(spark, folder):
    assert rows(features.exit_summary(spark, folder)) == [("2019Q1", "01", "Prepaid", 1, 39.0)]
    got = rows(pipeline.decode_exit_reason(spark, folder), "LOAN_SEQUENCE_NUMBER", "CODE", "REASON", "EXIT_MONTH")
    assert got == [("A", "", "unknown", None), ("D", "01", "Prepaid", dt.date(2020, 2, 1))]
    assert rows(checks.check_zero_balance(spark, folder), "LOAN_SEQUENCE_NUMBER", "PROBLEM") == [("A", "CODE_WITHOUT_DATE")]


def test_repair_coverage_and_joined_panel(spark, folder):
    assert rows(pipeline.orphan_coverage(spark, folder)) == [("after_repair", 1, 0, 1), ("before_repair", 2, 1, 1)]
    assert rows(pipeline.drop_unrepairable_loans(spark, folder)) == [("B", False, 2, 1)]
    assert rows(pipeline.removal_report(spark, folder)) == [(1, 1, 2, 3, 3, 3)]
    joined = pipeline.join_panel(spark, folder)
    assert rows(joined.groupBy("LOAN_SEQUENCE_NUMBER", "STATE").count()) == [("A", "TX", 4), ("C", "OH", 2), ("D", "CA", 3)]


def test_balances_add_up(spark, folder):
    got = {r.MONTHLY_REPORTING_PERIOD.month: r for r in features.balance_rollforward(spark, folder).collect()}
    figures = {m: tuple(r)[1:9] for m, r in got.items()}
    #     opening, entered, amortised, prepaid, defaulted, other exits, missing, closing
    assert figures == {
        1: (0.0, 220.0, 0.0, 0.0, 0.0, 0.0, 0.0, 220.0),
        2: (220.0, 0.0, 10.0, 40.0, 0.0, 0.0, 30.0, 140.0),
        3: (140.0, 20.0, 0.0, 0.0, 0.0, 0.0, 50.0, 110.0),
        5: (0.0, 80.0, 0.0, 0.0, 0.0, 0.0, 0.0, 80.0),
    }
    assert got[2].PREPAYMENT_RATE == pytest.approx(40 / 220) and got[5].PREPAYMENT_RATE is None


def test_default_rate_and_snapshot(spark):
    months = [f"{2019 + m // 12}{m % 12 + 1:02d}" for m in range(30)]
    good = [row("G", m, i, "0", 100.0) for i, m in enumerate(months)]
    bad = [row("H", m, i, "3" if i == 14 else "1" if i == 13 else "0", 100.0) for i, m in enumerate(months[:15])]
    folder = write_tables(spark, good + bad, [{"LOAN_SEQUENCE_NUMBER": k, "ORIGINAL_UPB": 200, "LTV": 80} for k in "GH"])
    # Settled rows end 12 months before the last month: G 0-17; H 2-13, all before its default.
    got = rows(features.default_rate_by_vintage(spark, folder), "MAX_DPD_12", "ROWS", "DEFAULTS")
    assert got == [(0, 18 + 13, 11), (1, 1, 1)]
    snapshot = {r.LOAN_SEQUENCE_NUMBER: r for r in features.as_of_snapshot(spark, folder, "202002").collect()}
    assert {k: r.MAX_DPD_12 for k, r in snapshot.items()} == {"G": 0, "H": 1}


def test_sellers_compare_with_their_vintages(spark):
    months = [f"{2019 + m // 12}{m % 12 + 1:02d}" for m in range(24)]
    panel_rows = [row(k, m, i, "3" if k in "AC" and i == 5 else "0", 1.0) for k in "ABCD" for i, m in enumerate(months)]
    panel_rows += [row("E", "201901", 0, "0", 1.0)]  # not reported long enough
    q2 = "historical_data_2019Q2.txt"
    folder = write_tables(spark, panel_rows, [
        {"LOAN_SEQUENCE_NUMBER": "A", "SELLER_NAME": " First  Bänk ", "CREDIT_SCORE": 600, "DTI": 50},
        {"LOAN_SEQUENCE_NUMBER": "B", "SELLER_NAME": "FIRST BÄNK", "CREDIT_SCORE": 9999, "DTI": 999},
        {"LOAN_SEQUENCE_NUMBER": "C", "SELLER_NAME": "other", "CREDIT_SCORE": 700, "DTI": 45, "SOURCE_FILE": q2},
        {"LOAN_SEQUENCE_NUMBER": "D", "SELLER_NAME": " ", "DTI": 46},
        {"LOAN_SEQUENCE_NUMBER": "E", "SELLER_NAME": None},
    ])
    third = pytest.approx(1 / 3)
    assert rows(features.seller_quality_report(spark, folder)) == [
        ("FIRST BÄNK", 2, 1, 2, 1, pytest.approx(2 / 3), pytest.approx(1.5)),
        ("OTHER", 1, 0, 1, 1, 1.0, 1.0),
        ("UNKNOWN", 2, 1, 1, 0, third, 0.0),
    ]


def test_empty_table_has_a_null_profile(spark, folder):
    profile = null_profile(tables.performance(spark, folder).limit(0), "panel").collect()
    assert {(r.ROWS, r.NULLS, r.NULL_RATE) for r in profile} == {(0, 0, None)}


def test_a_wrong_file_fails_its_check(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    df = spark.range(5).withColumn("part", F.lit("x"))
    df.write.partitionBy("part").parquet(path)
    pipeline.check_stored(df, path, ("part",))
    for other in (df.limit(3), df.withColumn("id", df.id.cast("string")), df.withColumn("more", F.lit(1))):
        with pytest.raises(RuntimeError):
            pipeline.check_stored(other, path, ("part",))
