"""The jobs and the pipeline on the delivered tables, clean and odd."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from loanlens.llm import jobs

JOBS = {
    jobs.mix_documents: "documents", jobs.pack_documents: "documents", jobs.shard_documents: "documents",
    jobs.group_near_documents: "documents", jobs.remove_repeated_passages: "documents", jobs.score_documents: "documents",
    jobs.apply_quality_rules: "documents", jobs.extract_pages: "pages", jobs.group_near_vectors: "embeddings",
    jobs.judge_pages: "pages", jobs.find_exact_duplicates: "documents",
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_every_row_gets_a_result(spark, job, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = spark.read.parquet(f"{folder}/{JOBS[job]}.parquet")
    result = job(spark, folder)
    key = result.columns[0]
    assert result.select(key).distinct().count() == table.select(key).distinct().count()
    if job is not jobs.pack_documents:
        assert result.count() == table.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_stages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.dtypes, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == ids


def test_pipeline_accepts_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
