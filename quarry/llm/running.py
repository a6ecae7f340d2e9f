"""Running totals inside large groups without gathering a group in one task.

Rows are ordered inside their group by a hash. The hash range is cut into about
sqrt(rows) buckets, so a group of any size is summed in two levels: buckets
inside the group, rows inside the bucket. No window ever holds more than about
sqrt(rows) rows, also when one group has most of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(hashed: Column, buckets: int) -> Column:
    """Bucket 0 .. buckets-1 of a signed 64-bit hash; larger hashes never get smaller buckets."""
    fraction = hashed.cast("double") / F.lit(2.0**64) + F.lit(0.5)
    return F.least(F.floor(fraction * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def running_totals(rows: DataFrame, group: str, hashed: str, value: str, total_rows: int,
                   out: str = "before") -> DataFrame:
    """``rows`` with ``out`` = sum of ``value`` over the rows of the same group with a smaller ``hashed``.

    Rows that share group and hash are added in any order. ``group`` must not
    be NULL. ``total_rows`` is the number of rows (it sets the number of buckets).
    """
    buckets = max(1, math.ceil(math.sqrt(max(total_rows, 1))))
    placed = rows.withColumn("_bucket", hash_bucket(F.col(hashed), buckets))
    totals = placed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    joined = placed.join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_of")))
    within = Window.partitionBy(group, "_bucket").orderBy(hashed).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return joined.withColumn(out, before).drop("_bucket", "_group", "_of", "_start")
