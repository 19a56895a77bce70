"""The corpus operators applied to whole tables, with results in digests that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigledger.llm import (byte_bpe, divergence, language, ngram_join, packing, personal_data, quality, repeats, token_counts,
                           toxicity, warc)
from rigledger.plans.workspace import run_dir


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that every machine holds at `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which training batch takes each document?  Byte-level sequences in 16 length buckets of least padding."""
    docs = _documents(spark, sf_dir).select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_tokens"))
    return packing.pack(docs, "n_tokens")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where does each document hold personal data?"""
    found = personal_data.redact(_documents(spark, sf_dir).select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("exact", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), _digest(joined("exact")).alias("base_sha256"), joined("spans").alias("spans"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens has each document, and does it exceed a context of 4,096?"""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_path("piece_bpe_32k.model")).drop("text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are fit for training?"""
    return quality.assess(_documents(spark, sf_dir).select("doc_id", "text")).drop("text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without the passages that recur in the corpus?"""
    cut = repeats.remove_repeats(_documents(spark, sf_dir).select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def byte_level_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which byte-level BPE tokens has each document, and do they decode to it?"""
    trip = byte_bpe.round_trip("text", tokenizer_path("byte_bpe_50k.tiktoken"))
    return _documents(spark, sf_dir).select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which language is each document in, judged by trees that never saw a fifth of them?"""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = language.learn(docs.filter("not held_out"))
    return language.identify(docs.drop("lang"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return ngram_join.ngram_classes(_documents(spark, sf_dir))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What do the deduplicated web archives of the pages hold?"""
    path = run_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return warc.read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are toxic, and how many of their sentences, judged by a model that never saw a fifth of the labels?"""
    docs = _documents(spark, sf_dir).select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("offending").cast("long").alias("n_offending"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which sources write unlike the others of their language, and in which words?"""
    return divergence.source_divergence(_documents(spark, sf_dir))
