"""Connected components of a graph of links, by alternating star contraction.

Every round links the larger neighbours of each node to its smallest neighbour
(large star), then its smaller neighbours (small star), until only stars are
left: each node linked to the smallest node of its component (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Only minima are
aggregated, so a node with very many links costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    A link from a node to itself, or with a NULL end, links nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    signature = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = stars.agg(*signature).first()
    while seen[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = stars.agg(*signature).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.toDF("node", "component").union(roots)
