"""Loan cleaning, imputation and panel repair on hand-built records."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import loans, panel
from loanlens.functions.amortization import scheduled_upb
from loanlens.operators import impute as imp
from loanlens.plans import origination as loan_plan


def _by_key(rows):
    return {r.LOAN_SEQUENCE_NUMBER: r for r in rows}


def test_ltv_cross_fill(spark):
    df = loans(spark, [
        {"LOAN_SEQUENCE_NUMBER": "A", "LTV": 80, "OCLTV": 999},
        {"LOAN_SEQUENCE_NUMBER": "B", "LTV": 999, "OCLTV": 90},
        {"LOAN_SEQUENCE_NUMBER": "C", "LTV": 999, "OCLTV": 999},
    ])
    rows = _by_key(loan_plan.clean_origination(df).collect())
    assert (rows["A"].LTV, rows["A"].OCLTV) == (80, 80)
    assert (rows["B"].LTV, rows["B"].OCLTV) == (90, 90)
    assert (rows["C"].LTV, rows["C"].OCLTV) == (None, None)


def test_segment_median_fills_only_missing_scores(spark):
    df = loans(spark, [
        {"LOAN_SEQUENCE_NUMBER": "A", "CREDIT_SCORE": 700, "PROPERTY_TYPE": "SF"},
        {"LOAN_SEQUENCE_NUMBER": "B", "CREDIT_SCORE": 705, "PROPERTY_TYPE": "SF"},
        {"LOAN_SEQUENCE_NUMBER": "C", "CREDIT_SCORE": 9999, "PROPERTY_TYPE": "SF"},
        # A segment whose only score is missing stays missing.
        {"LOAN_SEQUENCE_NUMBER": "D", "CREDIT_SCORE": 9999, "PROPERTY_TYPE": "CO"},
        # '99' is the missing property type; the null type is its own segment.
        {"LOAN_SEQUENCE_NUMBER": "E", "CREDIT_SCORE": 640, "PROPERTY_TYPE": "99"},
        {"LOAN_SEQUENCE_NUMBER": "F", "CREDIT_SCORE": 9999, "PROPERTY_TYPE": "99"},
    ])
    rows = _by_key(loan_plan.clean_origination(df).collect())
    assert [rows[k].CREDIT_SCORE for k in "ABC"] == [700.0, 705.0, 702.5]
    assert [rows[k].IS_MISSING_CREDIT_SCORE for k in "ABC"] == [0, 0, 1]
    assert rows["D"].CREDIT_SCORE is None and rows["D"].IS_MISSING_CREDIT_SCORE == 1
    assert rows["E"].PROPERTY_TYPE is None and rows["F"].CREDIT_SCORE == 640.0


def test_flags_and_borrowers_filled(spark):
    df = loans(spark, [{"LOAN_SEQUENCE_NUMBER": "A", "NUMBER_OF_BORROWERS": 99, "SUPER_CONFORMING_FLAG": " "}])
    row = loan_plan.clean_origination(df).first()
    assert row.NUMBER_OF_BORROWERS == 1
    assert row.SUPER_CONFORMING_FLAG == "N" and row.RELIEF_REFINANCE_INDICATOR == "N"


def test_rural_msa_keeps_codes_as_text(spark):
    df = loans(spark, [{"LOAN_SEQUENCE_NUMBER": "A", "MSA": "06980"}, {"LOAN_SEQUENCE_NUMBER": "B"}])
    rows = _by_key(imp.fill_rural_msa(df).collect())
    assert rows["A"].MSA == "06980" and rows["B"].MSA == "RURAL"


def test_insurance_rule(spark):
    df = loans(spark, [
        {"LOAN_SEQUENCE_NUMBER": "A", "LTV": 80, "MI_PERCENTAGE": None},
        {"LOAN_SEQUENCE_NUMBER": "B", "LTV": 90, "MI_PERCENTAGE": 0},
        {"LOAN_SEQUENCE_NUMBER": "C", "LTV": 95, "MI_PERCENTAGE": 25},
        {"LOAN_SEQUENCE_NUMBER": "D", "LTV": 85, "MI_PERCENTAGE": None},
        {"LOAN_SEQUENCE_NUMBER": "E", "LTV": None, "MI_PERCENTAGE": None},
    ])
    rows = _by_key(imp.impute_mi_by_ltv(df).collect())
    assert [rows[k].MI_PERCENTAGE for k in "ABCDE"] == [0.0, 0.0, 25.0, 12.5, None]


def test_mode_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "C string")
    filled = imp.impute_median_mode(df, [], ["C"]).collect()
    assert sorted(r.C for r in filled) == ["a", "a", "a", "b", "b"]


def test_rare_values_pooled_exactly(spark):
    df = spark.createDataFrame([("X",), ("X",), ("X ",), (None,)], "SELLER_NAME string")
    out = sorted((r.SELLER_NAME or "") for r in imp.group_rare_categories(df, ["SELLER_NAME"], min_count=2).collect())
    assert out == ["", "OTHER", "X", "X"]


def test_scheduled_balance(spark):
    df = spark.createDataFrame([(200000.0, 6.0, 360, 12), (200000.0, 0.0, 360, 12), (200000.0, 6.0, 0, 12)], "u double, r double, n int, a int")
    got = [r.s for r in df.select(scheduled_upb("u", "r", "n", "a").alias("s")).collect()]
    assert got[0] == pytest.approx(197543.98, abs=0.01)
    assert got[1] == pytest.approx(193333.33, abs=0.01)
    assert got[2] is None


def test_a_median_between_whole_numbers_is_rounded_down_in_integer_columns(spark):
    df = spark.createDataFrame([(3, 3.0), (4, 4.0), (None, None)], "I int, D double")
    filled = imp.impute_median_mode(df, ["I", "D"], []).collect()
    assert sorted((r.I, r.D) for r in filled) == [(3, 3.0), (3, 3.5), (4, 4.0)]
