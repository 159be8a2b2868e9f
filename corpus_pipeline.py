"""From raw documents to training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, jobs, line_dedup, packing, simhash, tables, toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the labels' toxicity model rejects."""
    tables.prepare(spark)
    model = jobs.toxicity_model(docs.select("doc_id", "text"), tables.read(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the lines that ten documents or more share, and counts the characters anew."""
    tables.prepare(spark)
    kept = line_dedup.drop_repeated_lines(docs, jobs.REPEATED_LINE_DOCS)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    tables.prepare(spark)
    return simhash.keep_one_of_each_group(docs, jobs.SIMHASH_WORDS, jobs.SIMHASH_BITS)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark text."""
    benchmark = tables.read(spark, data_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, jobs.BENCHMARK_WORDS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into training sequences: pieces of documents with their token ids."""
    tables.prepare(spark)
    rows = docs.select("doc_id", "text", "source")
    return packing.pack(rows, jobs.tokenizer_file(), jobs.END_OF_TEXT, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stored before the next."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
