"""File round trips, the incremental panel store, and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from comparing import data_dir
from helpers import LOAN_SCHEMA, loans, panel
from loanlens.catalog import ORIGINATION_COLUMNS, PERFORMANCE_COLUMNS
from loanlens.jobs import features, tables
from loanlens.plans import behavioral as beh
from loanlens.plans.upsert import BATCH, StoredPanel, latest_rows, load_new_batches, with_batch
from loanlens.sources.files import read_origination_files, read_performance_files, read_stage_csv, write_pipe_files, write_stage_csv
from loanlens.sources.typed import load_origination, load_performance


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_pipe_files_load_with_types_and_leading_zeros(spark):
    src = loans(spark, [
        {"LOAN_SEQUENCE_NUMBER": "F19Q100000001", "MSA": "06980", "POSTAL_CODE": "01200", "CREDIT_SCORE": 700,
         "FIRST_PAYMENT_DATE": "201903", "ORIGINAL_UPB": 250000, "CHANNEL": " R "},
        {"LOAN_SEQUENCE_NUMBER": "F19Q100000002", "FIRST_PAYMENT_DATE": "2019-3", "CREDIT_SCORE": 9999},
    ])
    path = _tmp()
    write_pipe_files(src, path, ORIGINATION_COLUMNS)
    typed = {r.LOAN_SEQUENCE_NUMBER: r for r in load_origination(read_origination_files(spark, path)).collect()}
    a, b = typed["F19Q100000001"], typed["F19Q100000002"]
    assert (a.MSA, a.POSTAL_CODE, a.CREDIT_SCORE, a.ORIGINAL_UPB, a.CHANNEL) == ("06980", "01200", 700, 250000.0, "R")
    assert a.FIRST_PAYMENT_DATE == dt.date(2019, 3, 1) and b.FIRST_PAYMENT_DATE is None
    assert b.CREDIT_SCORE == 9999 and b.MSA is None
    assert a.VINTAGE == "2019Q1"


def test_pipe_files_of_the_panel(spark):
    src = panel(spark, [
        {"LOAN_SEQUENCE_NUMBER": "F19Q100000001", "MONTHLY_REPORTING_PERIOD": "201905", "CURRENT_ACTUAL_UPB": 99.5, "ZERO_BALANCE_CODE": "01"},
        {"LOAN_SEQUENCE_NUMBER": "F19Q100000001", "MONTHLY_REPORTING_PERIOD": "201906", "NET_SALE_PROCEEDS": "U"},
    ])
    path = _tmp()
    write_pipe_files(src, path, PERFORMANCE_COLUMNS)
    rows = sorted(load_performance(read_performance_files(spark, path)).collect(), key=lambda r: r.MONTHLY_REPORTING_PERIOD)
    assert [r.MONTHLY_REPORTING_PERIOD for r in rows] == [dt.date(2019, 5, 1), dt.date(2019, 6, 1)]
    assert (rows[0].CURRENT_ACTUAL_UPB, rows[0].ZERO_BALANCE_CODE, rows[1].CURRENT_ACTUAL_UPB) == (99.5, "01", None)


def test_stage_csv_round_trip_keeps_nulls_and_codes(spark):
    df = spark.createDataFrame(
        [("00120", None, 1.5, dt.date(2020, 1, 1)), ("", "x,y", None, None), (" lead", "trail ", 2.0, None)], "code string, t string, v double, d date"
    )
    back = write_stage_csv(df, os.path.join(_tmp(), "stage"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_stage_csv_reader_drops_a_row_index(spark):
    path = os.path.join(_tmp(), "indexed")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write(",code,v\n0,00120,1.5\n1,00130,\n")
    back = read_stage_csv(spark, path, spark.createDataFrame([], "code string, v double").schema)
    assert [tuple(r) for r in back.orderBy("code").collect()] == [("00120", 1.5), ("00130", None)]


def _rows(df):
    return sorted(df.collect(), key=str)


def test_stored_panel_ignores_batch_split_and_repeats(spark):
    deliveries = tables.performance(spark, data_dir("sf0.001"))
    expected = _rows(latest_rows(deliveries))
    store = load_new_batches(StoredPanel(spark, _tmp(), deliveries.schema), deliveries, "month")
    assert _rows(store.read()) == expected
    # In reverse order, and with one batch applied twice.
    store = StoredPanel(spark, _tmp(), deliveries.schema)
    batches = with_batch(deliveries)
    for years in ("BATCH >= '2020'", "BATCH BETWEEN '2010' AND '2019'", "BATCH < '2010'", "BATCH = '2015'"):
        store.apply(batches.where(years))
    assert _rows(store.read()) == expected
    assert store.deliveries().count() == deliveries.count()


def test_a_stopped_load_is_completed_by_the_next(spark):
    deliveries = tables.performance(spark, data_dir("sf0.001"))
    expected = _rows(latest_rows(deliveries))
    batches = with_batch(deliveries)
    store = StoredPanel(spark, _tmp(), deliveries.schema)
    store.apply(batches.where("BATCH < '2012'"))
    # Stopped while months were rewritten, and before the batch was recorded.
    store.update_months(batches.where("BATCH = '2012' AND MONTHLY_REPORTING_PERIOD LIKE '%1'"))
    # Stopped after one of two batches was recorded.
    store.update_months(batches.where("BATCH IN ('2013', '2014')"))
    store.record(batches.where("BATCH = '2013'"))
    load_new_batches(store, deliveries)
    assert _rows(store.read()) == expected
    assert store.deliveries().count() == deliveries.count()
    # Nothing is left to do, so no month is written again.
    files = set(store.read().inputFiles())
    assert set(load_new_batches(store, deliveries).read().inputFiles()) == files


def test_prefix_cut_equals_full_cut(spark):
    raw = tables.performance(spark, data_dir("odd"))
    cols = ["LOAN_SEQUENCE_NUMBER", "MONTHLY_REPORTING_PERIOD", "CURRENT_ACTUAL_UPB", "CURRENT_LOAN_DELINQUENCY_STATUS", "ZERO_BALANCE_CODE"]
    full = beh.feature_panel(raw).select(*cols)
    pruned = beh.feature_panel(raw, through="ZERO_BALANCE_CODE").select(*cols)
    assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_features_plan_as_one_window_without_python(spark):
    plan = _plan(features.behavioral_dataset(spark, data_dir("sf0.001")))
    assert plan.count("Window [") + plan.count("Window(") <= 2
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    pruned = _plan(features.max_dpd(spark, data_dir("sf0.001")))
    schemas = [part.split(">")[0] for part in pruned.split("ReadSchema: struct<")[1:]]
    assert schemas and all("NET_SALE_PROCEEDS" not in s and "CURRENT_LOAN_DELINQUENCY_STATUS" in s for s in schemas)


def test_behavioral_dataset_one_row_per_loan_month(spark):
    data = features.behavioral_dataset(spark, data_dir("odd"))
    assert data.count() == data.select("LOAN_SEQUENCE_NUMBER", "MONTHLY_REPORTING_PERIOD").distinct().count()


def test_loan_schema_has_all_fields():
    assert [f.name for f in LOAN_SCHEMA.fields][:32] == list(ORIGINATION_COLUMNS)


def test_cut_does_not_depend_on_partitioning_or_order(spark):
    raw = tables.performance(spark, data_dir("odd"))
    base = beh.feature_panel(raw)
    shuffled = beh.feature_panel(raw.repartition(7, F.rand(11)).orderBy(F.rand(5)))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_stream_in_byte_sized_batches_equals_batch_cut(spark):
    from loanlens.streaming.ingest import start_panel_ingest, stored_panel

    deliveries = tables.performance(spark, data_dir("sf0.001"))
    landing = _tmp() + "/landing"
    batches = with_batch(deliveries)
    for year in sorted(r[0] for r in batches.select(BATCH).distinct().collect()):
        batches.where(F.col(BATCH) == year).drop(BATCH).write.mode("append").parquet(landing)
    store = _tmp()
    start_panel_ingest(spark, landing, deliveries.schema, store, _tmp(), bytes_per_batch=64 * 1024).awaitTermination()
    cols = ["LOAN_SEQUENCE_NUMBER", "MONTHLY_REPORTING_PERIOD", "DELIVERED_AT", "CURRENT_ACTUAL_UPB"]
    got = stored_panel(spark, store, deliveries.schema).select(*cols)
    want = latest_rows(deliveries).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_same_rows_compares_multisets(spark):
    from loanlens.operators.quality import same_rows

    schema = "K int, S string, V double"
    rows = [(1, "x", None), (1, "x", None), (2, None, 1.5), (3, "", 0.0)]
    base = spark.createDataFrame(rows, schema)
    assert same_rows(base, spark.createDataFrame(list(reversed(rows)), schema))
    # One repeat fewer, or one row more, is a difference.
    assert not same_rows(base, spark.createDataFrame(rows[1:], schema))
    assert not same_rows(base, spark.createDataFrame([*rows, (2, None, 1.5)], schema))
    # Null and empty text stay apart.
    assert not same_rows(base, spark.createDataFrame([*rows[:3], (3, None, 0.0)], schema))
    # Types of the read-back are cast to the written ones first.
    as_text = spark.createDataFrame([(str(k), s, None if v is None else str(v)) for k, s, v in rows], "K string, S string, V string")
    assert same_rows(base, as_text)


def test_same_rows_moves_no_rows_and_sees_where_nulls_lie(spark, monkeypatch):
    from loanlens.operators.quality import same_rows

    left = spark.createDataFrame([("a", None), ("b", "c")], "X string, Y string")
    assert not same_rows(left, spark.createDataFrame([(None, "a"), ("b", "c")], "X string, Y string"))
    assert not same_rows(left, spark.createDataFrame([("b", None), ("a", "c")], "X string, Y string"))
    # Grouping by whole rows would send every row through a shuffle.
    grouped_by, group_by = [], type(left).groupBy
    monkeypatch.setattr(type(left), "groupBy", lambda df, *columns: grouped_by.extend(columns) or group_by(df, *columns))
    assert same_rows(left, left) and not grouped_by


def test_export_stage_tables_reads_back_what_it_wrote(spark):
    from loanlens.catalog import CLEAN_LOAN_COLUMNS, CLEAN_PANEL_COLUMNS
    from loanlens.jobs import pipeline

    d = data_dir("sf0.001")
    report = {(r.TABLE_NAME, r.FORMAT): r for r in pipeline.export_stage_tables(spark, d).collect()}
    assert set(report) == {("loans", "csv"), ("loans", "parquet"), ("panel", "csv"), ("panel", "parquet")}
    assert all(r.MATCHES for r in report.values())
    panel_rows = pipeline.clean_performance(spark, d).count()
    assert report[("panel", "csv")].ROWS == report[("panel", "parquet")].ROWS == panel_rows
    assert report[("panel", "parquet")].COLUMNS == len(CLEAN_PANEL_COLUMNS)
    assert report[("loans", "csv")].COLUMNS == len(CLEAN_LOAN_COLUMNS)
