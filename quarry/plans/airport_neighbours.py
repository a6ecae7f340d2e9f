"""Airports near each other: alternates for a closed airport, and groups of airports in one area.

Both use the rows of the airport table with coordinates on the globe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import usable_position
from quarry.operators.nearest import nearest_points
from quarry.plans.airports import airports
from quarry.plans.geo_clusters import LINK_KM, link_points
from quarry.session import ensure_checkpoint_dir


def _placed_airports(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    placed = airports(spark, folder).filter(usable_position(F.col("latitude"), F.col("longitude")))
    return placed.select("id", "name", "latitude", "longitude").checkpoint()


def alternate_airports(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other airports of every airport, nearest first, with their great-circle distance."""
    placed = _placed_airports(spark, folder)
    names = placed.select(F.col("id").alias("alternate_id"), F.col("name").alias("alternate_name"))
    near = nearest_points(placed, k).withColumnRenamed("near_id", "alternate_id")
    return near.join(names, "alternate_id").select("id", "position", "alternate_id", "alternate_name", "distance_km")


def airport_groups(spark: SparkSession, folder: str, link_km: float = LINK_KM) -> DataFrame:
    """Every airport with its group (the smallest id in it) and the group's size; steps of at most ``link_km`` join a group."""
    grouped = link_points(_placed_airports(spark, folder), link_km).select("id", "cluster").checkpoint()
    sizes = grouped.groupBy("cluster").agg(F.count(F.lit(1)).alias("airports"))
    return grouped.join(sizes, "cluster").select("id", "cluster", "airports")
