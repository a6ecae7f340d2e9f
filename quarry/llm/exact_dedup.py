"""Exact de-duplication by skew-safe combining.

Copies are combined in three steps, each of which compares whole texts, not only
their digests: inside every task before anything is shuffled (Spark's partial
aggregation), then by digest and salt, which spreads one text's copies over
several tasks, and last by digest over the salts' winners. A text that makes up
a third of the table costs one row per task and then one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def combine_copies(rows: DataFrame, first: Column, again: Column, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: (digest, text, winner, group_size).

    ``rows`` has text and salt; ``first`` picks the winner among rows and
    ``again`` among the winners of the salts (column ``winner``).
    """
    salted = rows.withColumn("salt", F.pmod(F.col("salt"), F.lit(salts)).cast("int"))
    local = salted.groupBy("digest", "salt", "text").agg(first.alias("winner"), F.count(F.lit(1)).alias("n"))
    return local.groupBy("digest", "text").agg(again.alias("winner"), F.sum("n").alias("group_size"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Which copy of each document stays: (doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    Texts are equal when identical; NULL counts as the empty text. The largest
    doc_id of equal texts stays (a NULL doc_id only if all are NULL). Rows that
    repeat the doc_id that stays are all marked kept.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), _digest(text).alias("digest"))
    salted = rows.withColumn("salt", F.xxhash64("doc_id"))
    groups = combine_copies(salted, F.max("doc_id"), F.max("winner")).select(
        "digest", F.col("winner").alias("keep_id"), "group_size"
    )
    # A popular digest makes a skewed join partition, which Spark splits at run time.
    return rows.select("doc_id", F.col("digest").alias("text_sha256")).join(
        groups.withColumnRenamed("digest", "text_sha256"), "text_sha256"
    ).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest doc_id.

    NULL and the empty text count as equal. Rows that agree in text and doc_id
    are decided by a hash of all their columns, so exactly one stays.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        text.alias("text"), _digest(text).alias("digest"), F.xxhash64("doc_id", *others).alias("salt"),
        F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"].isNull(), *others).alias("tie"),
                 docs["text"].isNull().alias("no_text"), F.struct(*others).alias("rest")).alias("row"),
    )
    order = F.struct("row.id", "row.tie")
    won = F.struct("winner.id", "winner.tie")
    kept = combine_copies(rows, F.max_by("row", order), F.max_by("winner", won))
    back = {c: F.col("winner.rest")[c] for c in others}
    back["text"] = F.when(~F.col("winner.no_text"), F.col("text"))
    return kept.select(*[back[c].alias(c) for c in docs.columns])
