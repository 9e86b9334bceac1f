"""The text operators run on the delivered tables.

Each job takes ``(spark, tables_dir)``, reads ``documents``, ``pages``, ``embeddings`` or
``labels`` from ``<tables_dir>/<name>.parquet``, and returns one row per document, page
or vector (packing: per piece).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    embeddings,
    exact_index,
    filter_audit,
    html_text,
    mixing,
    packing,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    source_divergence,
    suffixes,
    url_filter,
)
from loanlens.llm.tables import written
from loanlens.sources.files import read_table

# Hosts and paths with a fixed verdict; the longest that fits a URL decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Failure conditions of the audited text filters; E is a text that a smaller id has too.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_symbols > 0",
}


def token_ranks() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_table(read_table(spark, tables_dir, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, token_ranks(), capacity=2048, end_id=0)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard (of 16) and slot of every document; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, ["doc_id"], shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because a string of 100 bytes occurs earlier."""
    left = suffixes.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out")
    stats = written(quality_model.with_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit_quality(written(stats.join(labels, "doc_id"), "labelled-statistics"))
    scored = quality_model.score_quality(stats.select("*", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict of the line rules for every document."""
    judged = quality_rules.apply_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors; one vector of each group is kept."""
    found = embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL lists for every web page."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def audit_text_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per source, in every order, and what labelled documents go with it."""
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good_lost"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic_lost")
    )
    counts = filter_audit.text_counts(read_table(spark, tables_dir, "documents")).join(labels, "doc_id", "left")
    counts = counts.fillna(0, ["good_lost", "toxic_lost"]).withColumnRenamed("source", "part")
    docs = written(counts.withColumn("row", F.monotonically_increasing_id()), "text-counts")
    failing = {name: docs.where(condition) for name, condition in TEXT_FILTERS.items()}
    failing["E"] = filter_audit.repeated_texts(docs)
    return filter_audit.audit_filters(docs, failing, "part", ["good_lost", "toxic_lost"], "row")


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and their typical terms."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"), least_docs=30, top=50)


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document; the greatest ``doc_id`` stays."""
    found = exact_index.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
