"""Models checked on held-out (later) periods, and approximate profiles checked
against exact brute-force counts."""

from __future__ import annotations

import os

import duckdb
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from comparing import data_dir
from loanlens.jobs import features, profiling


def _auc(df, label: str) -> float:
    scored = df.withColumn(label, F.col(label).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="PD", labelCol=label).evaluate(scored)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("loan_origination", "loan_performance"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_approx_active_loans_close_to_exact_counts(spark):
    d = data_dir("sf0.01")
    got = {str(r.MONTHLY_REPORTING_PERIOD)[:7].replace("-", ""): r.LOANS for r in profiling.approx_active_loans_by_month(spark, d).collect()}
    exact = dict(_duck(d, "SELECT trim(MONTHLY_REPORTING_PERIOD), count(DISTINCT LOAN_SEQUENCE_NUMBER) FROM loan_performance GROUP BY 1"))
    exact = {k: v for k, v in exact.items() if k in got}
    assert len(exact) == len(got)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(1, 0.03 * n), month


def test_approx_quartiles_fall_within_the_rank_error(spark):
    d = data_dir("sf0.01")
    got = profiling.approx_quantiles_by_vintage(spark, d).where(F.col("COLUMN_NAME") == "CREDIT_SCORE").collect()
    values = _duck(
        d,
        "SELECT regexp_extract(SOURCE_FILE, '_([^_]*)\\.txt$', 1), CAST(CREDIT_SCORE AS DOUBLE) FROM loan_origination "
        "WHERE CREDIT_SCORE IS NOT NULL AND CREDIT_SCORE <> 9999",
    )
    by_vintage: dict[str, list[float]] = {}
    for v, s in values:
        by_vintage.setdefault(v, []).append(s)
    assert got
    for r in got:
        xs = sorted(by_vintage.get(r.VINTAGE, []))
        assert r.COUNT == len(xs)
        for p, q in ((0.25, r.P25), (0.5, r.P50), (0.75, r.P75)):
            if not xs:
                assert q is None
                continue
            # The answer is a data value whose rank is within n/10000 (+1) of p * n.
            assert q in xs
            below, at_most = sum(x < q for x in xs), sum(x <= q for x in xs)
            slack = len(xs) / 10000 + 1
            assert below - slack <= p * len(xs) <= at_most + slack
