"""Exact medians of groups of any size.

Equal values are counted first. Values are then dealt into narrow ranges, and the
counts of the ranges tell where the middle of a group lies, so only the values of
that range are put in order. No task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges are about a thousandth of their values wide.
RANGES_PER_E = 1000


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, n, median) of the positive ``value`` in every group of ``keys``; the mean of the middle two if n is even.

    Rows without a value or with a NULL key are left out.
    """
    counted = rows.filter(F.col(value).isNotNull()).dropna(subset=keys).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_range", F.floor(F.log(F.col("_value")) * RANGES_PER_E))
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)
    middle = ranges.withColumns({"n": F.sum("_size").over(group), "_before": F.coalesce(F.sum("_size").over(earlier), F.lit(0))}).filter(
        (F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low)).drop("_size")
    inside = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(middle, [*keys, "_range"]).withColumn("_last", F.col("_before") + F.sum("_n").over(inside))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("_n") < rank) & (F.col("_last") >= rank), F.col("_value")))

    return ranked.groupBy(*keys, "n").agg(((at(low) + at(high)) / 2).alias("median"))
