"""The corpus operators over the tables of a folder: functions of ``(spark, tables_dir)``.

Tables are read as ``<name>.parquet``. Tokenizer files lie in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from billrun.llm import (decontamination, fingerprints, language, packing, privacy, quality, resampling,
                         secret_scan, similarity, spelling, token_counts, warc)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into training sequences of 4096."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.identify_languages(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similarity.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, and which exceed a context of 4096."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Credentials in every document, each distinct content scanned once; with ``ledger_dir``, once over all runs."""
    documents = read_table(spark, tables_dir, "documents")
    return secret_scan.scan_into_ledger(documents, ledger_dir) if ledger_dir else secret_scan.scan_secrets(documents)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether it is fit for training."""
    return quality.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back, equal payloads stored once."""
    return warc.archive_pages(spark, read_table(spark, tables_dir, "pages"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return privacy.private_spans_by_document(read_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents drawn by likeness to the benchmark texts, with every document's score."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of documents with almost equal ones."""
    return fingerprints.fingerprint_groups(read_table(spark, tables_dir, "documents"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary of the documents, with the usual form of words spelled almost like it."""
    return spelling.spelling_variants(read_table(spark, tables_dir, "documents"))
