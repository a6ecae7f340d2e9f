"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``. Each
stage's result is written as Parquet to the shared working folder and read back,
so a lost executor repeats at most one stage. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.exact_dedup import drop_copies
from quarry.llm.mixing import mix_sources
from quarry.llm.packing import pack_documents
from quarry.llm.quality_classifier import keep_good
from quarry.llm.simhash import drop_near_copies
from quarry.session import work_dir
from quarry.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier accepts, learned from the folder's ``labels``."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near-duplicates by SimHash."""
    return drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mix of sources; a document may be taken up to three times."""
    return mix_sources(docs)


def packed_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each token piece lies in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources", mixed_documents),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, stage.__name__)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
