"""Quality counters gathered in the same pass as a query, and quarantine.

``count_with_observed`` attaches aggregate metrics to the scan with
``DataFrame.observe`` *before* a filter, then runs the filtered count as a
full aggregate. The metrics are therefore computed once, over every row, by
the same job that produces the count: no second scan, and no double counting
when a task is retried (the metrics come from the committed aggregate, unlike
accumulators updated inside transformations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def count_with_observed(df: DataFrame, metrics: dict[str, Column], keep: Column,
                        count_name: str = "kept") -> dict[str, int]:
    """Count rows satisfying ``keep`` and, in the same pass, ``metrics`` over all rows."""
    obs = Observation("quality")
    observed = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
    kept = observed.filter(keep).agg(F.count(F.lit(1)).alias(count_name)).collect()[0][count_name]
    result = dict(obs.get)
    result[count_name] = kept
    return result


def split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``reason`` is NULL, other rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad
