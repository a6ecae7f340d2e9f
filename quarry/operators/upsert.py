"""Merging a batch of changed rows into a table by key.

For each key of the batch that carries exactly one distinct row, that row
replaces every target row of the key (or is inserted). A key with several
distinct batch rows is ambiguous: none of them is applied and they are
returned as rejected. Target keys absent from the batch are kept unchanged.
Applying the same batch twice gives the same table.

Everything is keyed joins: the batch is reduced to one count per key, the
single-row keys are removed from the target with an anti join and appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(target: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(merged table, rejected batch rows) for ``batch`` applied to ``target``."""
    batch_rows = batch.distinct()
    per_key = batch_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    tagged = batch_rows.join(per_key, key, "inner")
    apply = tagged.filter(F.col("_n") == 1).drop("_n")
    rejected = tagged.filter(F.col("_n") > 1).drop("_n").withColumn(
        "reason", F.lit("several distinct batch rows for the key")
    )
    kept = target.join(apply.select(key), key, "left_anti")
    return kept.unionByName(apply), rejected
