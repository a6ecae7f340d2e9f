"""Ordering operators: top-k with positions, and positions over a whole table.

``top_k`` keeps only k rows, so Spark plans it as a per-partition top-k plus a
final merge (``TakeOrderedAndProject``); the position is numbered over those k
rows only.

``with_position`` numbers every row of a large result 1..n in a total order
without moving all rows into one task: the rows are range-partitioned and
sorted, the sorted table is checkpointed (which also cuts lineage, so the
numbering is computed against one fixed layout), the row count of each
partition is read (one small number per partition), and each row's position
is its partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def top_k(df: DataFrame, k: int, order: list[Column], position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their position 1..k.

    ``order`` must be a total order (end it with a unique column) so that the
    k rows and their positions are deterministic.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """All rows of ``df`` in ``order`` with a gap-free position 1..n (bigint).

    The result is returned in position order: partition i holds positions
    before those of partition i+1 and rows are sorted inside each partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    sizes = ordered.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    per_partition = {row["pid"]: row["count"] for row in sizes}
    n_parts = ordered.rdd.getNumPartitions()
    counts = [per_partition.get(i, 0) for i in range(n_parts)]
    offsets = [0] + list(accumulate(counts))[:-1]
    pid = F.spark_partition_id()
    # monotonically_increasing_id() = partition index * 2^33 + row index in partition
    index_in_partition = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), pid + 1)
    return ordered.withColumn(position_col, offset + index_in_partition + F.lit(1)).sortWithinPartitions(position_col)
