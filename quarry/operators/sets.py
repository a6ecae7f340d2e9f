"""Set operators and sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*parts: DataFrame) -> DataFrame:
    """Rows of all parts by column name, duplicates kept (SQL ``UNION ALL``)."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs; NULL equals NULL.

    Each side is made distinct before the intersection so that a value that
    repeats millions of times is shuffled once per task, not once per row.
    """
    return a.distinct().intersect(b.distinct())


def sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row repeated k times, k drawn from a Poisson law of mean ``fraction``.

    The same seed gives the same sample for the same input and partition layout.
    """
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)
