"""Runnable jobs over the document tables of one data folder.

Each job takes ``(spark, data_dir)``, applies one operator of this package to
the whole table, and returns a row for each document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.llm import (
    decontamination, exact_dedup, html_text, language, line_dedup, packing, pseudo_likelihood, quality_rules,
    sharding, simhash, tables, toxicity)

END_OF_TEXT = 2
SEQUENCE_TOKENS = 4096
SHARDS = 24
SIMHASH_WORDS = 3
SIMHASH_BITS = 2
REPEATED_LINE_DOCS = 10
BENCHMARK_WORDS = 10


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens with a steady mixture of sources."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    pieces = packing.pack(docs, tokenizer_file(), END_OF_TEXT, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs, SIMHASH_WORDS, SIMHASH_BITS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, decided against a new digest index."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    index = exact_dedup.DigestIndex(spark, session.new_output_dir(spark, "digest-index"))
    return exact_dedup.deduplicate(docs, index)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return (sharding.shard_by_bytes(docs, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines found in ten documents or more."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return (line_dedup.drop_repeated_lines(docs, REPEATED_LINE_DOCS)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten words or more of a benchmark item."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, tables.read(spark, data_dir, "benchmark"), BENCHMARK_WORDS)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page."""
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url", "html")
    text = html_text.with_main_text(pages)
    return text.select("page_id", "url", F.col("main_text").alias("text"),
                       F.char_length("main_text").cast("long").alias("n_chars"))


def _fold(folds: int) -> Column:
    """A fixed share of the documents for each of ``folds`` numbers from 0."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of the documents."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_evidence(docs, toxicity_model(docs, tables.read(spark, data_dir, "labels")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents outside fold 0 of 5."""
    return toxicity.fit(docs, labels.where(_fold(5) != 0))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(_fold(4) != 2))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable the words of each document are from both sides."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return pseudo_likelihood.with_pseudo_likelihood(docs).select(
        "doc_id", "n_words", "log_likelihood", "mean_log_likelihood")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by the votes of all quality rules together."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    measured = tables.stored(quality_rules.with_measures(docs).drop("text"), "text-measures")
    return quality_rules.with_verdict(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
