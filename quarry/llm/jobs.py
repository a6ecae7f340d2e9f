"""Corpus jobs over the tables of a data folder, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.collocations import collocations
from quarry.llm.decontamination import contamination_report
from quarry.llm.exact_dedup import copy_groups
from quarry.llm.language_id import identify_languages
from quarry.llm.mixing import mix_report
from quarry.llm.packing import pack_documents
from quarry.llm.quality_classifier import quality_scores
from quarry.llm.quality_rules import quality_rules
from quarry.llm.secrets import secrets_report
from quarry.llm.simhash import simhash_report
from quarry.llm.substring_dedup import repeated_passages_report
from quarry.llm.token_files import token_file_report
from quarry.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes of each document."""
    return mix_report(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of identical texts and the copy that stays."""
    return copy_groups(read_table(spark, folder, "documents"))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token file written from the corpus, as read back."""
    return token_file_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from ``labels``."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what stays."""
    return repeated_passages_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token pieces lie in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document."""
    return secrets_report(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the labelled ones."""
    return identify_languages(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash_report(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark word for word."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
