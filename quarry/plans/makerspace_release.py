"""A makerspace table that can be published: no contact data, and nobody recognisable by place and size.

A makerspace keeps its postcode district if at least ``k`` makerspaces share district and size. The others only
keep their region, if at least ``k`` of them share region and size, and are withheld if not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.postcodes import district_of_clean
from quarry.operators.lookup import broadcast_if_small
from quarry.plans.makerspaces import postcode_lookup
from quarry.session import ensure_checkpoint_dir
from quarry.sinks import write_table
from quarry.sources.tables import read_table

RELEASED_COLUMNS = ["district", "region", "size_cluster", "cost_per_month", "materials_shop"]


def _filled(column: str) -> Column:
    return F.when(F.col(column) != "", F.col(column))


def _in_large_groups(rows: DataFrame, keys: list[str], k: int, name: str) -> DataFrame:
    """``rows`` with ``name``: whether at least ``k`` rows share ``keys``, NULL being equal to NULL."""
    large = rows.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k)
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    marked = rows.join(broadcast_if_small(large), same, "left").withColumn(name, F.col("_n").isNotNull())
    return marked.drop("_n", *[f"_{key}" for key in keys])


def makerspace_levels(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every distinct makerspace with the released columns and its ``level``: district, region or withheld."""
    ensure_checkpoint_dir(spark)
    known = broadcast_if_small(postcode_lookup(spark, folder).select(F.col("postcode").alias("district"), "region"))
    spaces = read_table(spark, folder, "makerspaces").distinct().withColumn("_district", district_of_clean("postcode")).select(
        F.col("_district").alias("district"), _filled("size_cluster").alias("size_cluster"), "cost_per_month", "materials_shop")
    placed = spaces.join(known.withColumn("_known", F.lit(True)), "district", "left").select(
        F.when(F.col("_known"), F.col("district")).alias("district"), _filled("region").alias("region"), "size_cluster", "cost_per_month", "materials_shop")
    exact = _in_large_groups(placed, ["district", "size_cluster"], k, "exact").withColumn(
        "exact", F.col("exact") & F.col("district").isNotNull()).checkpoint()
    others = exact.filter(~F.col("exact")).withColumn("district", F.lit(None).cast("string"))
    wide = _in_large_groups(others, ["region", "size_cluster"], k, "wide")
    return exact.filter("exact").select(*RELEASED_COLUMNS, F.lit("district").alias("level")).union(
        wide.select(*RELEASED_COLUMNS, F.when(F.col("wide"), "region").otherwise("withheld").alias("level")))


def makerspaces_public_release(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The makerspaces that can be published, without names, contacts and postcodes."""
    return makerspace_levels(spark, folder, k).filter("level <> 'withheld'").select(*RELEASED_COLUMNS)


def publish_makerspaces(spark: SparkSession, folder: str, table_path: str, k: int = 5) -> dict[str, int]:
    """Write the release table (replaced on rerun); returns how many makerspaces each level has."""
    levels = makerspace_levels(spark, folder, k).checkpoint()
    write_table(levels.filter("level <> 'withheld'").select(*RELEASED_COLUMNS), table_path)
    counts = {row["level"]: row["n"] for row in levels.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {level: counts.get(level, 0) for level in ("district", "region", "withheld")}
